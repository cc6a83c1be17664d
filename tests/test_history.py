"""Attribute history, restated rebalances and reconciled collections, on stored and made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chartdex.operators import history
from chartdex.plans import collection, index
from chartdex.plans import history as jobs
from chartdex.sources.tables import SCHEMAS, read_table


def day(n):
    return dt.date(2026, 1, n)


def test_versions_carry_unknown_values_and_end_before_the_next(spark):
    rows = [(1, day(1), "A", None, None, None), (1, day(2), "A", "dev", None, None), (1, day(5), "A", None, None, None),
            (1, day(6), "a", "dev", True, 5), (1, day(9), "A", "dev", None, None), (2, day(3), "B", None, None, None)]
    df = spark.createDataFrame(rows, "entity_id long, snapshot_date date, name string, developer string, paid_access boolean, paid_access_price long")
    found = [tuple(r) for r in history.attribute_versions(df).orderBy("entity_id", "valid_from").collect()]
    assert found == [
        (1, day(1), day(1), False, "A", None, None, None, 1), (1, day(2), day(5), False, "A", "dev", None, None, 2),
        (1, day(6), day(8), False, "a", "dev", True, 5, 1), (1, day(9), None, True, "A", "dev", True, 5, 1),
        (2, day(3), None, True, "B", None, None, None, 1)]


def test_published_members_come_from_the_rows_landed_by_then(spark, small, out_dir):
    panel = read_table(spark, small, "game_days")
    dates = [(dt.date(2025, 12, 15), dt.datetime(2025, 12, 15, 7)), (dt.date(2025, 12, 15), dt.datetime(2025, 12, 20, 7)),
             (dt.date(2026, 1, 12), dt.datetime(2026, 1, 12, 6, 30)), (dt.date(2026, 1, 20), dt.datetime(2025, 11, 1))]
    os.symlink(os.path.join(small, "game_days.parquet"), os.path.join(out_dir, "game_days.parquet"))
    spark.createDataFrame(dates, SCHEMAS["rebalance_days"]).write.parquet(os.path.join(out_dir, "rebalance_days.parquet"))
    found = jobs.rebalance_restatement(spark, out_dir).collect()
    for date, asked in dates:
        calendar = spark.createDataFrame([(date,)], "rebalance_date date")
        known = os.path.join(out_dir, f"known-{date}-{asked:%d%H}")
        os.mkdir(known)
        panel.where(F.col("landed_at") <= F.lit(asked)).write.parquet(os.path.join(known, "game_days.parquet"))
        for root, kind in ((known, "published"), (small, "restated")):
            want = {r["entity_id"]: (r["rank"], round(r["weight"], 9)) for r in index.IndexRun(spark, root, calendar=calendar).membership.collect()}
            got = {r["entity_id"]: (r[f"{kind}_rank"], round(r[f"{kind}_weight"], 9)) for r in found
                   if (r["rebalance_date"], r["requested_at"]) == (date, asked) and r[f"{kind}_rank"] is not None}
            assert got == want, (date, asked, kind)
    assert any(r["published_rank"] != r["restated_rank"] for r in found if r["requested_at"] == dates[0][1])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reconciled_days_equal_a_loop(spark, request, folder):
    root = request.getfixturevalue(folder)
    collected = {(r["snapshot_date"], r["entity_id"]): (r["name"], r["developer"]) for r in collection.Collection(spark, root).pruned.collect()}
    stored = {(r["snapshot_date"], r["entity_id"]): (r["name"], r["developer"]) for r in index.IndexRun(spark, root).snapshots.collect()}
    found = {r["snapshot_date"]: tuple(r)[1:] for r in jobs.collection_reconciliation(spark, root).collect()}
    assert sorted(found) == collection.landed_days(spark, root)
    for date, counts in found.items():
        a, b = ({k[1]: v for k, v in side.items() if k[0] == date} for side in (collected, stored))
        both = a.keys() & b.keys()
        assert counts == (len(a), len(b), len(a.keys() - b.keys()), len(b.keys() - a.keys()),
                          sum(a[e][0] != b[e][0] for e in both), sum(a[e][1] != b[e][1] for e in both))
