"""Rebalance rules on small made-up frames: as-of rows, weights in force, top-N and buffered selection."""

from __future__ import annotations

import datetime as dt

import pytest

from chartdex.operators import levels, rebalance
from chartdex.params import RebalanceParams


def day(n: int) -> dt.date:
    return dt.date(2025, 11, n)


def ranked_rows(spark, ranks: dict[int, list[int]], mean: float = 1.0):
    """Games of each date in rank order."""
    rows = [(day(d), game, k + 1, mean * (k + 1)) for d, games in ranks.items() for k, game in enumerate(games)]
    return spark.createDataFrame(rows, "rebalance_date DATE, entity_id BIGINT, rank INT, edr_7d_mean DOUBLE")


def test_last_snapshot_on_or_before_each_date(spark):
    keys = spark.createDataFrame([(1, day(3)), (1, day(5)), (2, day(6))], "entity_id BIGINT, snapshot_date DATE")
    calendar = spark.createDataFrame([(day(2),), (day(4),), (day(5),), (day(9),)], "rebalance_date DATE")
    found = {tuple(r) for r in rebalance.latest_as_of(keys, calendar).collect()}
    assert found == {(day(4), 1, day(3)), (day(5), 1, day(5)), (day(9), 1, day(5)), (day(9), 2, day(6))}
    assert rebalance.latest_as_of(keys, calendar.limit(0)).count() == 0


def test_returns_carry_the_weight_in_force_and_non_finite_values_count_as_zero(spark):
    returns = spark.createDataFrame([(1, day(3), 0.5), (2, day(3), 0.1), (1, day(4), float("nan"))],
                                    "entity_id BIGINT, snapshot_date DATE, log_ret DOUBLE")
    effective = spark.createDataFrame([(day(3), day(1)), (day(4), day(4))], "snapshot_date DATE, rebalance_date DATE")
    members = spark.createDataFrame([(day(1), 1, 0.7), (day(4), 1, 0.2)], "rebalance_date DATE, entity_id BIGINT, weight DOUBLE")
    found = {tuple(r) for r in levels.member_returns(returns, effective, members).collect()}
    assert found == {(day(3), 1, day(1), 0.7, 0.5), (day(4), 1, day(4), 0.2, 0.0)}


def test_members_stay_to_the_exit_rank_and_newcomers_need_the_entry_rank(spark):
    params = RebalanceParams(n_constituents=3, enter_rank=2, exit_rank=4)
    ranked = ranked_rows(spark, {3: [1, 4, 5], 10: [1, 2, 3, 4, 5]})
    chosen = rebalance.select_buffered(ranked, params).collect()
    assert {r["entity_id"] for r in chosen if r["rebalance_date"] == day(3)} == {1, 4, 5}
    assert {r["entity_id"] for r in chosen if r["rebalance_date"] == day(10)} == {1, 2, 4}


def test_weights_follow_the_revenue_mean_of_the_top_ranks_only(spark):
    params = RebalanceParams(n_constituents=2)
    found = {r["entity_id"]: r["weight"] for r in rebalance.select_top_n(ranked_rows(spark, {3: [7, 8, 9]}), params).collect()}
    assert found == pytest.approx({7: 1 / 3, 8: 2 / 3})
    even = rebalance.select_top_n(ranked_rows(spark, {3: [7, 8, 9]}, mean=-1.0), params).collect()
    assert [r["weight"] for r in even] == [0.5, 0.5]
