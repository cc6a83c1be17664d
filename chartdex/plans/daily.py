"""The daily job: collect landed days, extend the snapshot history, rebalance, publish.

All days that are due run together. A day's features and ranks use only rows
up to that day, so the result is the same as running day after day, with one
pass over the panel instead of one per day.

A run keeps its tables under one folder, each with one folder per date:

- ``chart_rejects``, ``ranked``, ``enriched``, ``pruned``: the collected days
- ``attributes``: versions of the refreshed attribute caches
- ``snapshots``, ``features``: the priced panel and its rolling features
- ``membership``: the index members of every rebalance date
- ``constituents``, ``index_level``: published as CSV, JSON Lines and Parquet
- ``reports``: the report of each rebalance
- ``days``: the outcome of each landed day, written last
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartdex.operators import reports, revenue, snapshots
from chartdex.operators.reports import parse_publication_date
from chartdex.plans.collection import DAY_SCHEMA, Collection, collect_days, upsert_attributes
from chartdex.plans.index import IndexRun, membership_store, update_membership_history
from chartdex.session import checkpointed, scratch_folder
from chartdex.sinks import writers
from chartdex.sources.tables import read_if_exists, read_table

#: The members that a run returns; their publication has the other columns of the constituent table too.
MEMBER_SCHEMA = ("rebalance_date DATE, rank INT, entity_id BIGINT, snapshot_date DATE, name STRING, players BIGINT, edr_raw DOUBLE, "
                 "edr_7d_mean DOUBLE, score DOUBLE, weight DOUBLE")


def _publish(run: IndexRun, history: DataFrame, dates: list[dt.date], out: str) -> DataFrame:
    """Publish the run's members, each date's report, and the level chained from the whole ``history``; returns the level."""
    constituents = reports.constituent_table(run.membership, run.ranked, run.member_snapshots)
    as_of = run.ranked.select("rebalance_date", "entity_id", "snapshot_date")
    listed = constituents.join(as_of, ["rebalance_date", "entity_id"]).withColumn("players", F.col("avg_ccu").cast("bigint"))
    writers.replace_in_formats(listed, os.path.join(out, "constituents"), writers.SUPPORTED_FORMATS, "rebalance_date", dates)
    report = reports.weekly_report(history, constituents).where(F.col("rebalance_date").isin(dates))
    writers.replace_partitions(report, os.path.join(out, "reports"), ["rebalance_date"], replaced=dates)
    level = run.over(history).levels()
    written = writers.write_multi_format(level, os.path.join(out, "index_level"), writers.SUPPORTED_FORMATS)
    return run.spark.read.schema(level.schema).parquet(written["parquet"])


def _one_day(spark: SparkSession, day: str) -> DataFrame:
    return spark.createDataFrame([(parse_publication_date(day),)], "rebalance_date DATE")


def _rebalance(run: IndexRun, day: str, out: str) -> DataFrame:
    history = update_membership_history(run, os.path.join(out, "membership"))
    return _publish(run, history, [parse_publication_date(day)], out)


def rebalance_on(spark: SparkSession, root: str, day: str, out: str) -> DataFrame:
    """Rebalance one date over the stored history under ``out`` and return the level chained from all of it.

    The date's earlier members are replaced; other dates stay as they are. A
    date on which no game is eligible has no members. A history without any members is an error.
    """
    return _rebalance(IndexRun(spark, root, calendar=_one_day(spark, day)), day, out)


def index_run_on_date(spark: SparkSession, root: str, day: str = "2026-01-14", out: str | None = None) -> DataFrame:
    """The index level after rebalancing one date.

    Without ``out`` the history starts with the members of the requested calendar.
    These dates and ``day`` are ranked together, with one pass over the panel.
    """
    if out is not None:
        return rebalance_on(spark, root, day, out)
    out, date = scratch_folder(spark, "index-on-date"), _one_day(spark, day)
    requested = IndexRun(spark, root).calendar
    run = IndexRun(spark, root, calendar=requested.union(date).distinct())
    update_membership_history(run.on(requested), os.path.join(out, "membership"))
    return _rebalance(run.on(date), day, out)


def due_days(spark: SparkSession, root: str, out: str) -> list[dt.date]:
    """Landed days to run: from the first day whose responses changed since it last ran, as later days build on it."""
    landed = read_table(spark, root, "responses").groupBy("snapshot_date").count()
    ran = read_if_exists(spark, os.path.join(out, "days"), DAY_SCHEMA).select("snapshot_date", "responses")
    counts = landed.join(ran, "snapshot_date", "left").collect()  # one row per day
    changed = [r["snapshot_date"] for r in counts if r["count"] != r["responses"]]
    return sorted(r["snapshot_date"] for r in counts if changed and r["snapshot_date"] >= min(changed))


def _store_by_day(df: DataFrame, path: str, due: list[dt.date], done: list[dt.date]) -> DataFrame:
    """Replace the folders of the due days, of which the done ones have rows, and read the whole table."""
    writers.replace_partitions(df.hint("rebalance", F.col("snapshot_date")), path, ["snapshot_date"], replaced=due, present=done)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _priced_rows(spark: SparkSession, root: str, collected: Collection, first_run: bool) -> DataFrame:
    """The collected snapshots with estimated revenue; for the first run also the history before them."""
    # A game on several charts has equal rows on each.
    rows = collected.pruned.drop("sort_id").dropDuplicates(["snapshot_date", "entity_id"])
    history = read_table(spark, root, "game_days").where(F.col("snapshot_date") < F.lit(collected.days[0]) if first_run else F.lit(False))
    # Collected rows have no offer lists; typed empty ones let them be priced like the history.
    offers = {c: F.lit(None).cast(history.schema[c].dataType) for c in ("game_passes", "dev_products")}
    priced = revenue.with_estimated_revenue(rows.withColumns(offers)).drop(*offers)
    return revenue.priced_snapshots(history).drop("landed_at").unionByName(priced, allowMissingColumns=True)


def landed_days_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every landed day that is due and return the members of all landed days.

    Each day with a ranked chart is a rebalance date. A day without one is
    reported as failed in ``days`` and runs again when more of its responses
    have landed; the other days go on without it. A run that stops half-way
    leaves its days due. Running again without new responses changes nothing.
    """
    out = out or scratch_folder(spark, "landed-days")
    store = os.path.join(out, "membership")
    due = due_days(spark, root, out)
    if due:
        first_run = read_if_exists(spark, os.path.join(out, "days"), DAY_SCHEMA).isEmpty()
        if first_run:
            update_membership_history(IndexRun(spark, root), store)
        collected = Collection(spark, root, days=due)
        outcome = checkpointed(collect_days(collected, out))
        upsert_attributes(spark, root, os.path.join(out, "attributes"))
        done = [r[0] for r in outcome.where("status = 'done'").select("snapshot_date").collect()]
        panel = _store_by_day(_priced_rows(spark, root, collected, first_run), os.path.join(out, "snapshots"), due, done)
        features = IndexRun(spark, root, priced=panel, materialize=False).features
        fresh = features if first_run else features.where(F.col("snapshot_date") >= F.lit(due[0]))
        features = _store_by_day(fresh, os.path.join(out, "features"), due, done)
        calendar = outcome.where("status = 'done'").select(F.col("snapshot_date").alias("rebalance_date"))
        run = IndexRun(spark, root, priced=panel, features=features, calendar=calendar)
        _publish(run, update_membership_history(run, store), due, out)
        writers.replace_partitions(outcome, os.path.join(out, "days"), ["snapshot_date"])
    published = spark.read.schema(MEMBER_SCHEMA).parquet(os.path.join(out, "constituents", "parquet"))
    return published.select(*StructType.fromDDL(MEMBER_SCHEMA).names)


def failed_days(spark: SparkSession, out: str) -> DataFrame:
    """The landed days of a run folder that yielded no chart."""
    return read_if_exists(spark, os.path.join(out, "days"), DAY_SCHEMA).where("status = 'failed'")
