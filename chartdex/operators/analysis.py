"""Index members compared over time, explained and put into words. All tables here have at most N members per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartdex.functions.numbers import fixed_text, short_text
from chartdex.params import IndexParams


def member_changes(members: DataFrame) -> DataFrame:
    """Per rebalance: members, and entrants, exits and turnover since the one before (null on the first).

    Turnover is half the sum of all weight changes; a game that is absent weighs nothing.
    """
    dates = members.select("rebalance_date").distinct().select(
        "rebalance_date", F.lead("rebalance_date").over(Window.orderBy("rebalance_date")).alias("_next"))
    now = members.select("rebalance_date", "entity_id", F.col("weight").alias("_now"), F.lit(None).cast("double").alias("_was"))
    was = members.join(F.broadcast(dates), "rebalance_date").where("_next is not null").select(
        F.col("_next").alias("rebalance_date"), "entity_id", F.lit(None).cast("double").alias("_now"), F.col("weight").alias("_was"))
    games = now.unionByName(was).groupBy("rebalance_date", "entity_id").agg(F.max("_now").alias("_now"), F.max("_was").alias("_was"))
    moved = F.abs(F.coalesce("_now", F.lit(0.0)) - F.coalesce("_was", F.lit(0.0)))
    later = F.count("_was") > 0
    return games.groupBy("rebalance_date").agg(
        F.count("_now").alias("members"), F.when(later, F.count_if(F.col("_was").isNull())).alias("entrants"),
        F.when(later, F.count_if(F.col("_now").isNull())).alias("exits"), F.when(later, F.sum(moved) / 2).alias("turnover"))


def backtest(members: DataFrame, returns: DataFrame, params: IndexParams = IndexParams()) -> DataFrame:
    """Member changes with each rebalance's log return and the index level at its end."""
    periods = returns.groupBy("rebalance_date").agg(F.sum(F.col("weight") * F.col("log_ret")).alias("log_return"))
    rows = member_changes(members).join(periods, "rebalance_date", "left").na.fill(0.0, ["log_return"])
    total = F.sum("log_return").over(Window.orderBy("rebalance_date").rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("level_end", F.lit(params.base_level) * F.exp(total))


def attribution(membership: DataFrame, returns: DataFrame, names: DataFrame) -> DataFrame:
    """Each member's days in force and its part of the log return of its rebalance."""
    key = ["rebalance_date", "entity_id"]
    parts = returns.groupBy(*key).agg(F.count(F.lit(1)).alias("days"), F.sum(F.col("weight") * F.col("log_ret")).alias("contribution"))
    rows = membership.join(names, key, "left").join(parts, key, "left").na.fill(0, ["days"]).na.fill(0.0, ["contribution"])
    whole = F.sum("contribution").over(Window.partitionBy("rebalance_date"))
    return rows.select(*key, "rank", "name", "weight", "days", "contribution", whole.alias("period_log_return"))


def dashboard_columns(constituents: DataFrame) -> DataFrame:
    """Short texts for rank, weight, score, revenue, momentum, audience and visits, and whether momentum is up."""
    def number(column: str):
        value = F.coalesce(F.col(column).cast("double"), F.lit(0.0))
        return F.round(value, 9) if column in ("score", "weight", "edr_7d_mean", "edr_mom") else value

    return constituents.select(
        "rebalance_date", "entity_id", F.concat(F.lit("#"), F.col("rank").cast("string")).alias("rank_text"),
        F.concat(fixed_text(number("weight") * 100, 2), F.lit("%")).alias("weight_text"), fixed_text(number("score"), 3).alias("score_text"),
        F.concat(F.lit("$"), short_text(number("edr_7d_mean"))).alias("revenue_text"),
        F.concat(fixed_text(number("edr_mom"), 2), F.lit("x")).alias("momentum_text"), (number("edr_mom") >= 1).alias("momentum_up"),
        short_text(number("avg_ccu")).alias("audience_text"), short_text(number("visits")).alias("visits_text"))
