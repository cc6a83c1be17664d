"""Jobs over the whole panel move only the columns and days that they need."""

from __future__ import annotations

import os
import re

from chartdex.functions.ranking import percent_rank_table
from chartdex.operators import keywords, rebalance, revenue, rolling, snapshots
from chartdex.plans import daily
from chartdex.plans.analysis import selection_backtest
from chartdex.plans.exports import publish_exports
from chartdex.plans.history import rebalance_restatement
from chartdex.plans.index import IndexRun, ranked_universe
from chartdex.plans.keywords import keyword_trends
from chartdex.sources.tables import read_table


def columns_read(df):
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return {c for k in range(leaves.size()) for c in leaves.apply(k).requiredSchema().fieldNames()}


def test_features_and_keywords_leave_other_columns_unread(spark, small):
    features = columns_read(IndexRun(spark, small, materialize=False).features)
    assert "players" in features and not features & {"name", "developer"}
    assert columns_read(keyword_trends(spark, small)) == {"snapshot_date", "entity_id", "name", "players", "landed_at"}


def test_scores_carry_only_what_a_ranking_returns(spark, small, monkeypatch):
    seen = []
    real = rebalance.ordered_position
    monkeypatch.setattr(rebalance, "ordered_position", lambda df, *a, **k: seen.append(df.columns) or real(df, *a, **k))
    ranked = ranked_universe(spark, small)
    assert set(seen[-1]) == set(ranked.columns) - {"rank"} | {"_score12"}


def test_percentiles_deal_their_values_once(spark):
    rows = spark.range(40).selectExpr("id", "id % 2 as g", "id % 9 as v")
    plan = percent_rank_table(rows, ["g"], "v", "id", "p")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(g#\d+L?, v#", plan)) == 1


def test_a_ranking_writes_features_of_as_of_rows_only(spark, small, monkeypatch):
    seen = []
    real = IndexRun._cut
    monkeypatch.setattr(IndexRun, "_cut", lambda self, df: seen.append(df.columns) or real(self, df))
    run = IndexRun(spark, small)
    games = run.ranked.select("rebalance_date", "entity_id")
    assert games.count() == games.distinct().count() > 0
    assert all("rebalance_date" in columns for columns in seen)


def test_a_restatement_copies_no_titles(spark, small, monkeypatch):
    seen = []
    real = snapshots.dedupe_snapshots
    monkeypatch.setattr(snapshots, "dedupe_snapshots", lambda df, *a, **k: seen.append(df.columns) or real(df, *a, **k))
    rebalance_restatement(spark, small)
    assert len(seen) >= 2 and not any("name" in columns for columns in seen)


def test_exports_count_keywords_of_published_days_only(spark, small, out_dir, monkeypatch):
    seen = set()
    real = keywords.keyword_counts

    def noted(days, *args):
        seen.update(r[0] for r in days.select("snapshot_date").distinct().collect())
        return real(days, *args)

    monkeypatch.setattr(keywords, "keyword_counts", noted)
    publish_exports(spark, small, out_dir, ["parquet"])
    lists = spark.read.parquet(os.path.join(out_dir, "keywords", "parquet"))
    assert seen == {r[0] for r in lists.select("snapshot_date").distinct().collect()}


def test_priced_snapshots_shuffle_no_offer_lists(spark, small):
    priced = revenue.priced_snapshots(read_table(spark, small, "game_days"))
    plan = priced._jdf.queryExecution().optimizedPlan().toString().splitlines()
    shuffled = next(k for k, line in enumerate(plan) if "Repartition" in line)
    assert not any("game_passes" in line for line in plan[:shuffled])
    assert "edr_raw" in priced.columns and "name" in priced.columns


def test_a_date_and_the_calendar_before_it_are_ranked_together(spark, small, monkeypatch):
    seen = []
    real = rolling.rolling_features
    monkeypatch.setattr(rolling, "rolling_features", lambda *a, **k: seen.append(1) or real(*a, **k))
    assert not daily.index_run_on_date(spark, small).isEmpty()
    assert len(seen) == 1


def test_a_backtest_needs_returns_of_members_only(spark, small, monkeypatch):
    seen = []
    real = IndexRun.returns_of
    monkeypatch.setattr(IndexRun, "returns_of", lambda self, members: seen.append(1) or real(self, members))
    monkeypatch.delattr(IndexRun, "returns")
    assert {r["rule"] for r in selection_backtest(spark, small).collect()} == {"top", "buffered"}
    assert len(seen) == 1
    run = IndexRun(spark, small)
    game = run.panel.agg({"entity_id": "min"}).first()[0]
    found = run.returns_of(spark.createDataFrame([(game,)], "entity_id long"))
    assert {r["entity_id"] for r in found.collect()} == {game}
