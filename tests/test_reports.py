"""Scores, report tables and the level chain on small made-up frames."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartdex.functions.ranking import join_percentiles, percent_rank_table
from chartdex.operators import levels, rebalance, reports
from chartdex.params import RebalanceParams

MEMBERS = "rebalance_date DATE, entity_id BIGINT, rank INT, weight DOUBLE"
FEATURES = ("rebalance_date DATE, entity_id BIGINT, snapshot_date DATE, edr_raw DOUBLE, edr_7d_mean DOUBLE, edr_mom DOUBLE, "
            "edr_14d_vol DOUBLE, coverage_7d DOUBLE")


def day(n: int) -> dt.date:
    return dt.date(2025, 11, n)


def members(spark, games: dict[int, list[int]]):
    """Members of each date in rank order, with equal weights."""
    return spark.createDataFrame([(day(d), g, k + 1, 1 / len(ids)) for d, ids in games.items() for k, g in enumerate(ids)], MEMBERS)


def test_equal_values_share_their_average_percentile(spark):
    rows = spark.createDataFrame([("a", 10, 1), ("a", 20, 2), ("a", 20, 3), ("a", 30, 4), ("b", 5, 5)], "g STRING, v INT, id INT")
    found = {(r["g"], r["v"]): r["p"] for r in percent_rank_table(rows, ["g"], "v", "id", "p").collect()}
    assert found == {("a", 10): 0.25, ("a", 20): 0.625, ("a", 30): 1.0, ("b", 5): 1.0}


def test_rows_of_common_and_rare_values_get_their_percentile(spark):
    values = [(i, None if i < 5 else 0.0 if i < 1500 else float(i)) for i in range(3000)]
    rows = spark.createDataFrame([("a", i, v) for i, v in values], "g STRING, id INT, v DOUBLE")
    table = percent_rank_table(rows, ["g"], "v", "id", "p").persist()
    assert {r["v"] for r in table.where("p_common").collect()} == {None, 0.0}
    found = {r["id"]: r["p"] for r in join_percentiles(rows, table, ["g", "v"], "p", "id").collect()}
    want = pd.Series({i: -1.0 if v is None else v for i, v in values}).rank(pct=True)
    assert found == pytest.approx(want.to_dict())


def test_score_and_rank_match_pandas(spark):
    params = RebalanceParams(w_level=0.5, w_momentum=0.3, w_risk=-0.2)
    values = [(1, 9.0, None, 1.0, 0.0), (2, 1.0, 5.0, None, 0.3), (3, 1.0, 5.0, 0.0, 0.3), (4, 1.0, 7.0, 2.0, None), (5, 0.0, 0.5, 1.0, 0.1)]
    rows = spark.createDataFrame([(day(3), e, day(3), raw, mean, mom, vol, 1.0) for e, raw, mean, mom, vol in values], FEATURES)
    got = {r["entity_id"]: (r["score"], r["rank"]) for r in rebalance.score_universe(rows, params).collect()}
    want = pd.DataFrame(values, columns=["id", "raw", "mean", "mom", "vol"]).set_index("id").astype(float)
    level = want["mean"].fillna(want["raw"])
    score = (0.5 * level.rank(pct=True) + 0.3 * want["mom"].fillna(0).rank(pct=True) - 0.2 * want["vol"].fillna(0).rank(pct=True))
    order = sorted(score.index, key=lambda e: (-round(score[e], 12), e))
    assert {e: s for e, (s, _) in got.items()} == pytest.approx(score.to_dict())
    assert {e: r for e, (_, r) in got.items()} == {e: k + 1 for k, e in enumerate(order)}


def test_thin_and_stale_games_are_not_ranked(spark):
    asof = spark.createDataFrame([(day(20), 1, day(20)), (day(20), 2, day(20)), (day(20), 3, day(5))],
                                 "rebalance_date DATE, entity_id BIGINT, snapshot_date DATE")
    features = spark.createDataFrame([(1, day(20), 0.9), (2, day(20), 0.1), (3, day(5), 0.9)],
                                     "entity_id BIGINT, snapshot_date DATE, coverage_7d DOUBLE")

    def kept(**limits):
        return {r["entity_id"] for r in rebalance.eligible_rows(asof, features, RebalanceParams(**limits)).collect()}

    assert kept(min_coverage_7d=0.5) == {1, 3}
    assert kept(min_coverage_7d=0.5, max_staleness_days=7) == {1}
    assert kept(min_coverage_7d=0.1, max_staleness_days=15) == {1, 2, 3}


def test_constituents_show_the_snapshot_they_were_ranked_by(spark):
    ranked = spark.createDataFrame([(day(10), 1, day(8), 0.7, 5.0, 1.1, 0.2, 1.0)],
                                   "rebalance_date DATE, entity_id BIGINT, snapshot_date DATE, score DOUBLE, edr_7d_mean DOUBLE, "
                                   "edr_mom DOUBLE, edr_14d_vol DOUBLE, coverage_7d DOUBLE")
    shown = ("avg_ccu", "visits", "favorites", "likes", "monetization_count", "median_price", "price_dispersion", "engagement_score", "edr_raw")
    rows = spark.createDataFrame([(1, day(8), "Then"), (1, day(10), "Later")], "entity_id BIGINT, snapshot_date DATE, name STRING")
    rows = rows.withColumn("developer", F.lit("Dev")).withColumns({c: F.lit(1.0) for c in shown})
    (row,) = reports.constituent_table(members(spark, {10: [1]}), ranked, rows).collect()
    assert (row["name"], row["score"], row["weight"], row["rank"]) == ("Then", 0.7, 1.0, 1)


def test_concentration_and_pages_follow_the_ranks(spark):
    rows = [(day(3), 100 - k, k + 1, (12 - k) / 78) for k in range(12)]
    index = spark.createDataFrame(rows, MEMBERS)
    (row,) = reports.concentration_summary(index).collect()
    assert row["n_members"] == 12
    assert (row["top5_weight"], row["top10_weight"]) == pytest.approx((50 / 78, 75 / 78))
    table = index.withColumns({"name": F.lit("x"), "edr_7d_mean": F.lit(1.0), "edr_mom": F.lit(1.0)})
    found = {r["entity_id"]: (r["position"], r["page"]) for r in reports.top_constituents(table).collect()}
    assert found == {100 - k: (k + 1, 1 if k < 10 else 2) for k in range(12)}


def test_missing_values_are_counted_by_column(spark):
    rows = spark.createDataFrame([(day(3), None, 1.0), (day(3), 2.0, float("nan")), (day(3), 3.0, 1.0)],
                                 "rebalance_date DATE, monetization_count DOUBLE, edr_7d_mean DOUBLE")
    found = {r["column_name"]: (r["missing"], r["total"]) for r in reports.data_quality_summary(rows).collect()}
    assert found == {"monetization_count": (1, 3), "edr_7d_mean": (1, 3), "score": (3, 3)}


def test_entrants_and_exits_compare_with_the_date_before(spark):
    index = members(spark, {3: [1, 2], 10: [2, 3, 4], 17: [1, 4]})
    entered = {(r["rebalance_date"], r["entity_id"], r["rank"]) for r in reports.index_entrants(index).collect()}
    assert entered == {(day(10), 3, 2), (day(10), 4, 3), (day(17), 1, 1)}
    left = {(r["rebalance_date"], r["entity_id"], r["prior_date"], r["prior_rank"]) for r in reports.index_exits(index).collect()}
    assert left == {(day(10), 1, day(3), 1), (day(17), 2, day(10), 1), (day(17), 3, day(10), 2)}
    assert [r["entity_id"] for r in reports.index_entrants(index, 1).orderBy("rebalance_date").collect()] == [3, 1]
    dates = [(r["rebalance_date"], r["position"]) for r in reports.available_dates(index).orderBy("position").collect()]
    assert dates == [(day(17), 1), (day(10), 2), (day(3), 3)]


def test_a_publication_is_found_by_its_date(spark):
    index = members(spark, {3: [1], 10: [2]})
    table = index.withColumns({c: F.lit("x") for c in ("name", "developer")} | {c: F.lit(1.0) for c in ("score", "edr_7d_mean", "edr_mom")})

    def published(text):
        return [r["entity_id"] for r in reports.published_on_date(table, index, text).collect()]

    assert (published(None), published("2025-11-03"), published("2025-11-04")) == ([2], [1], [])
    with pytest.raises(ValueError):
        published("3 Nov 2025")


def test_numbers_as_text(spark):
    rows = spark.createDataFrame([(1_234_567.0,), (1_500.0,), (999.0,), (-2_500.0,), (None,)], "v DOUBLE")
    found = rows.select(reports.number_text(F.col("v"), 2), reports.percent_text(F.col("v") / 1e7)).collect()
    assert [r[0] for r in found] == ["1.23M", "1.50K", "999.00", "-2.50K", "0.00"]
    assert [r[1] for r in found][::4] == ["12.35%", "0.00%"]


def test_level_is_chained_from_the_weighted_returns(spark):
    rows = spark.createDataFrame([(day(3), 0.6, 0.1), (day(3), 0.4, -0.05), (day(4), 0.5, -0.2)],
                                 "snapshot_date DATE, weight DOUBLE, log_ret DOUBLE")
    found = levels.index_level(levels.daily_index_return(rows)).orderBy("date").collect()
    assert [r["index_level"] for r in found] == pytest.approx([1000 * math.exp(0.04), 1000 * math.exp(-0.06)])
    assert [r["daily_return"] for r in found] == pytest.approx([math.exp(0.04) - 1, math.exp(-0.1) - 1])
    assert [r["coverage"] for r in found] == pytest.approx([1.0, 0.5])


def test_strict_weights_were_decided_before_the_day(spark):
    days = spark.createDataFrame([(day(d),) for d in (3, 4, 5)], "snapshot_date DATE")
    dates = spark.createDataFrame([(day(4),)], "rebalance_date DATE")
    assert {tuple(r) for r in levels.effective_rebalance(days, dates).collect()} == {(day(d), day(4)) for d in (3, 4, 5)}
    assert {tuple(r) for r in levels.effective_rebalance(days, dates, strict=True).collect()} == {(day(5), day(4))}


def test_headline_compares_the_last_two_days(spark):
    rows = [(day(3), 1000.0, 0.0, 0.9), (day(5), 990.0, -0.1, 0.8), (day(4), 1100.0, 0.1, 0.7)]
    series = spark.createDataFrame(rows, "date DATE, index_level DOUBLE, daily_return DOUBLE, coverage DOUBLE")
    (row,) = reports.index_headline(series).collect()
    assert (row["min_level"], row["max_level"], row["level_range"]) == (990.0, 1100.0, 110.0)
    assert (row["previous_level"], row["change"], row["last_coverage"], row["points"]) == (1100.0, -110.0, 0.8, 3)
    assert row["change_pct"] == pytest.approx(-10.0)
    (first,) = reports.index_headline(series.where(F.col("date") == day(3))).collect()
    assert (first["previous_level"], first["change_pct"]) == (0.0, 0.0)
