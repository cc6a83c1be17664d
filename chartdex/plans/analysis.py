"""Jobs that explain the index: selection rules compared, returns attributed, histories and numbers as published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.operators import analysis, levels, rebalance, reports
from chartdex.plans.exports import level_history_by_date
from chartdex.plans.index import IndexRun
from chartdex.session import checkpointed


def selection_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Plain against buffered selection: members, changes, turnover and level at each rebalance."""
    run = IndexRun(spark, root)
    days = checkpointed(run.panel.select("snapshot_date").distinct())
    rules = {"top": run.membership, "buffered": rebalance.select_buffered(run.ranked, run.rebalance_params)}
    rules = {rule: checkpointed(members.select("rebalance_date", "entity_id", "weight")) for rule, members in rules.items()}
    returns = checkpointed(run.returns_of(rules["top"].union(rules["buffered"])).select("entity_id", "snapshot_date", "log_ret"))
    found = None
    for rule, members in rules.items():
        in_force = levels.member_returns(returns, levels.effective_rebalance(days, members), members)
        rows = analysis.backtest(members, in_force, run.index_params).select(F.lit(rule).alias("rule"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found


def return_attribution(spark: SparkSession, root: str) -> DataFrame:
    """How much each member added to the index return while its rebalance was in force."""
    run = IndexRun(spark, root)
    names = reports.constituent_table(run.membership, run.ranked, run.member_snapshots).select("rebalance_date", "entity_id", "name")
    return analysis.attribution(run.membership, run.member_returns(), names)


def published_level_history(spark: SparkSession, root: str, day: str | None = "2026-01-12") -> DataFrame:
    """The level series up to one publication, or up to the newest; a date without a publication has no rows."""
    wanted = reports.parse_publication_date(day)
    run = IndexRun(spark, root)
    target = F.lit(wanted) if wanted else run.membership.select(F.max("rebalance_date")).scalar()
    series = level_history_by_date(run.levels(), run.membership.where(F.col("rebalance_date") == target))
    return series.withColumnRenamed("rebalance_date", "publication_date")


def dashboard_columns(spark: SparkSession, root: str) -> DataFrame:
    """The constituents' numbers as the dashboard words them."""
    run = IndexRun(spark, root)
    return analysis.dashboard_columns(reports.constituent_table(run.membership, run.ranked, run.member_snapshots))
