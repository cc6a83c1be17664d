"""Selection rules compared, returns attributed, level histories and dashboard texts."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from chartdex.functions.numbers import fixed_text, short_text
from chartdex.operators import analysis
from chartdex.plans import analysis as jobs
from chartdex.plans.index import IndexRun


@pytest.mark.parametrize("places", [0, 2, 3])
def test_text_rounds_the_exact_value(spark, places):
    values = [0.0, 1.125, 1.005, 0.5, 1.5, 2.675, 0.0005, 0.00049999, 999.995, -1.005, -0.001, 123456.789, 0.1 + 0.2, 1e14 + 0.5, 0.9999, 7.0]
    values += [i / 997 for i in range(300)] + [i + 0.005 for i in range(100)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    found = rows.select("v", fixed_text(rows["v"], places).alias("t")).collect()
    for r in found:
        exact = abs(Decimal(r["v"])).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
        assert r["t"] == ("-" if r["v"] < 0 else "") + f"{exact:f}", r["v"]


def test_the_unit_is_chosen_before_rounding(spark):
    rows = spark.createDataFrame([(999_999.0,), (999.5,), (2.5e9,), (1e6,), (12.0,)], "v double")
    assert [r[0] for r in rows.select(short_text(rows["v"])).collect()] == ["1000.00K", "1000", "2.50B", "1.00M", "12"]


def test_turnover_counts_games_of_both_dates(spark):
    days = [dt.date(2026, 1, d) for d in (5, 12, 19)]
    rows = [(days[0], 1, 0.5), (days[0], 2, 0.5), (days[1], 2, 0.25), (days[1], 3, 0.75), (days[2], 2, 0.25), (days[2], 3, 0.75)]
    found = analysis.member_changes(spark.createDataFrame(rows, "rebalance_date date, entity_id long, weight double"))
    assert [tuple(r)[1:] for r in found.orderBy("rebalance_date").collect()] == [(2, None, None, None), (2, 1, 1, 0.75), (2, 0, 0, 0.0)]


def test_rules_and_attribution_end_at_the_index_level(spark, small):
    level = IndexRun(spark, small).levels().orderBy("date").collect()
    last = level[-1]["index_level"]
    rows = jobs.selection_backtest(spark, small).orderBy("rule", "rebalance_date").collect()
    assert {r["rule"] for r in rows} == {"top", "buffered"} and all(0 <= (r["turnover"] or 0) <= 1 for r in rows)
    assert math.isclose([r for r in rows if r["rule"] == "top"][-1]["level_end"], last, rel_tol=1e-9)
    parts = jobs.return_attribution(spark, small).collect()
    assert math.isclose(1000 * math.exp(sum(r["contribution"] for r in parts)), last, rel_tol=1e-9)
    period = defaultdict(float)
    for r in parts:
        period[r["rebalance_date"]] += r["contribution"]
    assert all(math.isclose(r["period_log_return"], period[r["rebalance_date"]], abs_tol=1e-12) for r in parts)

    published = jobs.published_level_history(spark, small).orderBy("date").collect()
    want = [(r["date"], round(r["index_level"], 9)) for r in level if r["date"] <= dt.date(2026, 1, 12)]
    assert [(r["date"], round(r["index_level"], 9)) for r in published] == want
    assert {r["publication_date"] for r in published} == {dt.date(2026, 1, 12)}
    assert jobs.published_level_history(spark, small, "2026-01-13").count() == 0
    with pytest.raises(ValueError):
        jobs.published_level_history(spark, small, "12.01.2026")
