"""From memberships and per-game log returns to the chained index level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartdex.functions.columns import is_finite
from chartdex.params import IndexParams

LEVEL_COLUMNS = ["date", "index_level", "daily_return", "daily_log_return", "coverage"]


def effective_rebalance(snapshot_dates: DataFrame, rebalance_dates: DataFrame, strict: bool = False) -> DataFrame:
    """Map each snapshot date to the rebalance whose weights apply to it.

    Default: the greatest rebalance date <= the snapshot date, and dates before
    the first rebalance borrow the first one. ``strict``: the greatest date
    strictly earlier, and dates without one are left out. Both inputs are
    distinct date lists (bounded by the calendar, not by the number of games).
    """
    s = snapshot_dates.select("snapshot_date").distinct()
    r = rebalance_dates.select("rebalance_date").distinct()
    cond = (r["rebalance_date"] < s["snapshot_date"]) if strict else (r["rebalance_date"] <= s["snapshot_date"])
    best = s.join(r, cond, "left").groupBy("snapshot_date").agg(F.max("rebalance_date").alias("rebalance_date"))
    if not strict:
        first = r.select(F.min("rebalance_date")).scalar()
        best = best.withColumn("rebalance_date", F.coalesce(F.col("rebalance_date"), first))
    return best.where(F.col("rebalance_date").isNotNull())


def member_returns(returns: DataFrame, effective: DataFrame, membership: DataFrame) -> DataFrame:
    """Each member's log return on each snapshot date, with the weight in force.

    ``effective`` has one row per calendar day and is broadcast, so the returns
    are not dealt by date. ``membership`` has at most N rows per rebalance;
    adaptive execution broadcasts it when its measured size allows.
    """
    joined = (returns.select("entity_id", "snapshot_date", "log_ret")
              .join(F.broadcast(effective), "snapshot_date")
              .join(membership.select("rebalance_date", "entity_id", "weight"), ["rebalance_date", "entity_id"]))
    return joined.select("snapshot_date", "entity_id", "rebalance_date",
                         _finite_or_zero("weight").alias("weight"), _finite_or_zero("log_ret").alias("log_ret"))


def _finite_or_zero(c: str):
    return F.when(is_finite(F.col(c)), F.col(c)).otherwise(F.lit(0.0))


def daily_index_return(members: DataFrame) -> DataFrame:
    """Per date: sum of weight * log_ret, exp of it minus 1, and the weight covered."""
    daily = members.groupBy("snapshot_date").agg(
        F.sum(F.col("weight") * F.col("log_ret")).alias("daily_log_return"),
        F.sum("weight").alias("coverage"))
    return daily.select(
        F.col("snapshot_date").alias("date"), "daily_log_return",
        (F.exp("daily_log_return") - F.lit(1.0)).alias("daily_return"), "coverage")


def index_level(daily: DataFrame, params: IndexParams = IndexParams()) -> DataFrame:
    """Chain daily log returns from the base level.

    The input has one row per calendar day, so the running sum over the whole
    series is a window without a partition on a table bounded by the number of
    days; earlier levels never depend on later data.
    """
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn(
        "index_level", F.lit(params.base_level) * F.exp(F.sum("daily_log_return").over(running))
    ).select(*LEVEL_COLUMNS)
