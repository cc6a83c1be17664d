"""Jobs over stored tables: the index from run files, chart turnover, cached offer statistics, daily rebalancing."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from chartdex.plans import collection, index
from chartdex.streaming.snapshot_stream import snapshot_rows


def test_run_files_without_a_member_are_an_error(spark, small, out_dir):
    spark.read.parquet(os.path.join(small, "run_files.parquet")).limit(0).write.parquet(os.path.join(out_dir, "run_files.parquet"))
    spark.read.parquet(os.path.join(small, "rebalance_days.parquet")).write.parquet(os.path.join(out_dir, "rebalance_days.parquet"))
    with pytest.raises(ValueError, match="empty"):
        index.run_files_index(spark, out_dir)


def test_chart_turnover_compares_collected_days(spark, small):
    charts: dict = {}
    for r in collection.chart_rank(spark, small).collect():
        charts.setdefault(r["sort_id"], {}).setdefault(r["snapshot_date"], set()).add(r["entity_id"])
    want = set()
    for chart, days in charts.items():
        before, games_before = None, set()
        for day, games in sorted(days.items()):
            want.add((chart, day, before, len(games), len(games - games_before), len(games_before - games)))
            before, games_before = day, games
    columns = ["sort_id", "snapshot_date", "previous_date", "size", "entered", "left"]
    assert want and {tuple(r) for r in collection.chart_churn(spark, small).select(*columns).collect()} == want


def test_revenue_from_cached_offer_statistics(spark, odd):
    rows = {(r["snapshot_date"], r["entity_id"]): r for r in index.dedupe_snapshots(spark, odd).collect()}
    found = index.edr_with_offer_stats(spark, odd).collect()
    assert len(found) == len(rows) > 0
    engagement = {(r["snapshot_date"], r["entity_id"]): r["engagement_score"] for r in index.engagement_score(spark, odd).collect()}
    for r in found:
        key = r["snapshot_date"], r["entity_id"]
        players, count, price = (float(rows[key][c] or 0) for c in ("players", "pass_count", "avg_pass_price"))
        share = min(0.05, max(0.001, 0.01 * math.log(1 + count)))
        assert (r["monetization_count"], r["median_price"]) == (count, price)
        want = max(0.0, 20 * players * share * max(0.0, price) + 0.02 * 20 * players * engagement[key])
        assert math.isclose(r["edr_raw"], want, rel_tol=1e-9, abs_tol=1e-9)


def test_daily_rebalancing_weighs_each_day_by_its_own_members(spark, small):
    panel = index.dedupe_snapshots(spark, small)
    calendar = panel.select(F.col("snapshot_date").alias("rebalance_date")).distinct()
    run = index.IndexRun(spark, small, calendar=calendar)
    weights = {(r["rebalance_date"], r["entity_id"]): r["weight"] for r in run.membership.collect()}
    want: dict = {}
    for r in run.returns.collect():
        weight = weights.get((r["snapshot_date"], r["entity_id"]))
        if weight is not None:
            want[r["snapshot_date"]] = want.get(r["snapshot_date"], 0.0) + weight * (r["log_ret"] or 0.0)
    found = {r["date"]: r["daily_log_return"] for r in index.daily_rebalance_level(spark, small).collect()}
    assert found.keys() == want.keys() and all(math.isclose(found[d], want[d], rel_tol=1e-9, abs_tol=1e-9) for d in want)
