"""The daily job over landed days, and single rebalances over stored history."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from chartdex.operators import snapshots
from chartdex.plans import collection, daily, index
from chartdex.sources.tables import read_table

TABLES = ("game_days", "responses", "favorite_cache", "offer_cache", "rebalance_days")


def rows(df, *order):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def short(spark, data_dir, tmp_path_factory):
    """The smallest tables with the responses of the last four landed days, of which the third has no chart."""
    small, root = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        shutil.copy(os.path.join(small, f"{name}.parquet"), root)
    days = collection.landed_days(spark, small)[-4:]
    kept = spark.read.parquet(os.path.join(small, "responses.parquet")).where(F.col("snapshot_date").isin(days))
    kept = kept.where((F.col("snapshot_date") != days[2]) | (F.col("kind") != "chart")).toPandas()
    spark.createDataFrame(kept, read_table(spark, small, "responses").schema).write.mode("overwrite").parquet(os.path.join(root, "responses.parquet") + ".new")
    os.remove(os.path.join(root, "responses.parquet"))
    os.rename(os.path.join(root, "responses.parquet.new"), os.path.join(root, "responses.parquet"))
    return root, days


@pytest.fixture(scope="module")
def whole(spark, short, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("whole"))
    return rows(daily.landed_days_run(spark, short[0], out), "rebalance_date", "rank"), out


def test_a_day_depends_on_no_later_day(spark, short, whole):
    root, days = short
    history = snapshots.dedupe_snapshots(read_table(spark, root, "game_days").where(F.col("snapshot_date") < F.lit(days[0])))
    collected = collection.Collection(spark, root).pruned.drop("sort_id").distinct()
    panel = history.drop("landed_at").unionByName(collected, allowMissingColumns=True).where(F.col("snapshot_date") <= F.lit(days[1]))
    priced = index.revenue.with_estimated_revenue(panel)
    run = index.IndexRun(spark, root, priced=priced, calendar=spark.createDataFrame([(days[1],)], "rebalance_date date"))
    want = run.membership.join(run.ranked.drop("rank"), ["rebalance_date", "entity_id"]).join(priced, ["entity_id", "snapshot_date"]).select(
        "rebalance_date", "rank", "entity_id", "snapshot_date", "name", F.col("avg_ccu").cast("long"), "edr_raw", "edr_7d_mean", "score", "weight")
    found = [r for r in whole[0] if r[0] == days[1]]
    assert found == rows(want, "rank") and math.isclose(sum(r[-1] for r in found), 1.0, abs_tol=1e-6)


def test_failed_days_are_reported_and_files_written(spark, short, whole):
    days, (found, out) = short[1], whole
    assert {r[0] for r in found} == {days[0], days[1], days[3]}
    assert [r["snapshot_date"] for r in daily.failed_days(spark, out).collect()] == [days[2]]
    for name in ("enriched", "pruned", "attributes", "snapshots", "features", "membership", "reports", "constituents/csv", "constituents/json",
                 "index_level/csv", "index_level/json"):
        assert os.listdir(os.path.join(out, name)), name


def test_running_again_changes_nothing_and_days_may_land_in_turn(spark, short, whole, out_dir):
    root, days = short
    found, out = whole
    assert daily.due_days(spark, root, out) == []
    assert rows(daily.landed_days_run(spark, root, out), "rebalance_date", "rank") == found
    early = os.path.join(out_dir, "tables")
    os.mkdir(early)
    for name in TABLES:
        if name != "responses":
            shutil.copy(os.path.join(root, f"{name}.parquet"), early)
    responses, landing = read_table(spark, root, "responses"), os.path.join(early, "responses.parquet")
    responses.where(F.col("snapshot_date") <= F.lit(days[1])).write.parquet(landing)
    store = os.path.join(out_dir, "store")
    daily.landed_days_run(spark, early, store)
    responses.where(F.col("snapshot_date") > F.lit(days[1])).write.mode("append").parquet(landing)
    spark.catalog.refreshByPath(landing)
    assert daily.due_days(spark, early, store) == days[2:]
    assert rows(daily.landed_days_run(spark, early, store), "rebalance_date", "rank") == found


def test_one_date_over_stored_history(spark, small, out_dir):
    full = index.IndexRun(spark, small)
    dates = [r[0] for r in full.membership.select("rebalance_date").distinct().orderBy("rebalance_date").collect()]
    level = rows(full.levels(), "date")
    assert rows(daily.index_run_on_date(spark, small, str(dates[3])), "date") == level
    run_in_turn = [daily.rebalance_on(spark, small, str(d), out_dir) for d in dates]
    assert rows(run_in_turn[-1], "date") == level
    stored = index.membership_store(spark, os.path.join(out_dir, "membership"))
    assert rows(stored, "rebalance_date", "rank") == rows(full.membership, "rebalance_date", "rank")
