"""Published files: one result in several formats, and the per-date export set.

Every dataset is computed once (persisted) and written by Spark in each
format, with date folders as partition directories (``rebalance_date=...``),
so a date's files are written by many tasks and a rerun of one date can
replace only that folder. Each job returns a manifest built by reading the
written files back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.operators import keywords, reports, revenue, snapshots
from chartdex.params import KeywordParams
from chartdex.plans.index import IndexRun
from chartdex.session import checkpointed, scratch_folder
from chartdex.sinks import writers
from chartdex.sources.tables import read_table

MANIFEST_SCHEMA = "dataset STRING, format STRING, path STRING, rows BIGINT"

#: Formats written by default: the spreadsheet, line-delimited JSON and columnar copies.
DEFAULT_FORMATS = (" CSV", "json ", "Parquet")


def _manifest(spark: SparkSession, dataset: str, written: dict[str, str], schema) -> DataFrame:
    """One row per written format, with the row count read back from the files."""
    parts = []
    for fmt, path in written.items():
        back = writers.read_back(spark, path, fmt, schema)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(dataset).alias("dataset"), F.lit(fmt).alias("format"), F.lit(path).alias("path"), "rows"))
    if not parts:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def export_multi_format(spark: SparkSession, root: str, formats=DEFAULT_FORMATS,
                        out: str | None = None) -> DataFrame:
    """Write the estimated daily revenue panel once per requested format.

    Format names are trimmed and lower-cased; an unknown name fails the job
    before anything is written. The offer arrays are left out because CSV
    holds no nested values. Files are partitioned by snapshot date.
    """
    names = writers.normalize_formats(formats)
    out = out or scratch_folder(spark, "export")
    # Landed rows are priced first, so that titles and offers take no part in the shuffle.
    landed = revenue.with_estimated_revenue(read_table(spark, root, "game_days")).select("landed_at", *revenue.EDR_COLUMNS)
    panel = snapshots.dedupe_snapshots(landed, revenue.EDR_COLUMNS)
    written = writers.write_multi_format(panel, out, names, partition_by=["snapshot_date"])
    return _manifest(spark, "estimated_daily_revenue", written, panel.schema)


def level_history_by_date(levels: DataFrame, publish_dates: DataFrame) -> DataFrame:
    """For each publish date, the level series up to that date (as the day's file shows it).

    Both sides have one row per day, so the range join is bounded by the
    calendar (days times publish dates), never by the number of games.
    """
    dates = publish_dates.select("rebalance_date").distinct()
    return F.broadcast(dates).join(levels, levels["date"] <= dates["rebalance_date"]).select(
        "rebalance_date", *levels.columns)


def publish_exports(spark: SparkSession, root: str, out: str | None = None, formats=DEFAULT_FORMATS,
                    params: KeywordParams = KeywordParams()) -> DataFrame:
    """Per rebalance date: constituents, the level history so far and the keyword
    lists of the newest snapshot day on or before the date, in every format.

    ``out`` receives ``constituents/``, ``index_level/`` and ``keywords/``,
    each with one folder per format holding one ``rebalance_date=`` folder per
    date. Returns the manifest of written files.
    """
    names = writers.normalize_formats(formats)
    out = out or scratch_folder(spark, "publish")
    run = IndexRun(spark, root)
    constituents = reports.constituent_table(run.membership, run.ranked, run.member_snapshots)
    dates = checkpointed(run.membership.select("rebalance_date").distinct())
    history = level_history_by_date(run.levels(), dates)

    # Keyword lists of each date's newest snapshot day: the keywords of these
    # days are counted once, then mapped to publish dates.
    panel = read_table(spark, root, "game_days")
    day_of = checkpointed(dates.join(panel.select("snapshot_date").distinct(), F.col("snapshot_date") <= F.col("rebalance_date"))
                          .groupBy("rebalance_date").agg(F.max("snapshot_date").alias("snapshot_date")))
    days = snapshots.dedupe_snapshots(panel.join(F.broadcast(day_of), "snapshot_date", "left_semi"), ["name", "players"])
    counts = keywords.keyword_counts(days, ["snapshot_date"], params)
    per_day = keywords.rank_keywords(keywords.suppress_dominated_unigrams(counts, params, ["snapshot_date"]), ["snapshot_date"])
    keyword_lists = per_day.join(F.broadcast(day_of), "snapshot_date")

    manifests = []
    for dataset, df in (("constituents", constituents), ("index_level", history), ("keywords", keyword_lists)):
        written = writers.write_multi_format(df, os.path.join(out, dataset), names, partition_by=["rebalance_date"])
        manifests.append(_manifest(spark, dataset, written, df.schema))
    result = manifests[0]
    for m in manifests[1:]:
        result = result.unionByName(m)
    return result
