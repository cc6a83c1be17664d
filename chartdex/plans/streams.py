"""Streaming jobs run as scheduled incremental passes (trigger availableNow).

The stored table serves as the landing place, be it one file or a folder of part
files; every new Parquet file of it is picked up once. Outputs and checkpoints go to ``out``
(default: a new folder under the session's checkpoint root); rerunning with
the same ``out`` resumes where the previous run stopped.
"""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.session import scratch_folder
from chartdex.sources import run_files
from chartdex.sources.tables import read_table, table_path
from chartdex.streaming import feature_stream as features
from chartdex.streaming import response_stream as responses
from chartdex.streaming import snapshot_stream as snapshots


def _landing(root: str, name: str) -> str:
    """The table's path as a pattern, as a stream takes no plain path of a single file."""
    return table_path(root, name) + "*"


def snapshot_ingest_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest landed run files into date-partitioned snapshots with revenue."""
    out = out or scratch_folder(spark, "snapshot-stream")
    snapshots.run_ingest(spark, _landing(root, "run_files"), out)
    return snapshots.read_snapshots(spark, out)


def feature_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Advance per-game rolling features from streamed snapshot rows."""
    out = out or scratch_folder(spark, "feature-stream")
    features.start_feature_stream(spark, _landing(root, "game_days"), out).awaitTermination()
    return features.publish_features(spark, out)


def response_ingest_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten landed responses into the collection tables, quarantining bad ones.

    Returns rows per stored table and snapshot date; the tables themselves
    are under ``out``/tables.
    """
    out = out or scratch_folder(spark, "response-stream")
    responses.start_response_stream(spark, _landing(root, "responses"), out).awaitTermination()
    return responses.ingest_summary(spark, out)


#: The check takes the landed run files in so many batches and stops the stream so often before the end.
BATCHES, STOPS = 8, 2


def _ingest_with_stops(spark: SparkSession, landing: str, out: str) -> None:
    """Ingest ``landing`` in batches, stopping the streams in the middle of their work before the last run."""
    per_batch = math.ceil(len(spark.read.parquet(landing).inputFiles()) / BATCHES)
    for _ in range(STOPS):
        queries = snapshots.start_ingest(spark, landing, out, files_per_batch=per_batch, available_now=False)
        while not all(q.recentProgress for q in queries):
            for q in queries:
                if q.exception():
                    raise q.exception()
            time.sleep(0.05)
        for q in queries:
            q.stop()
    snapshots.run_ingest(spark, landing, out, files_per_batch=per_batch)


def compare_with_files(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Per snapshot date, the rows a snapshot stream stored against the records and the one-per-game panel of its files."""
    day = "snapshot_date"
    records = run_files.read_json_envelopes(files).groupBy(day).agg(F.count(F.lit(1)).alias("source_records"))
    rows = stored.groupBy(day).agg(F.count(F.lit(1)).alias("stored_rows"))
    panel = run_files.run_snapshot_panel(files).select(day, "entity_id", "path", F.coalesce("players", F.lit(0.0)).alias("players"))
    # Per stored game and date the (path, audience) pairs, so that each panel game meets one row.
    games = stored.where("entity_id is not null").groupBy(day, "entity_id").agg(
        F.collect_set(F.struct("path", F.coalesce("avg_ccu", F.lit(0.0)).alias("players"))).alias("found"))
    both = panel.join(games, [day, "entity_id"], "full")
    missing = F.col("path").isNotNull() & ~F.coalesce(F.array_contains("found", F.struct("path", "players")), F.lit(False))
    compared = both.groupBy(day).agg(F.count("path").alias("panel_games"), F.count_if(missing).alias("missing_games"),
                                     F.count_if(F.col("path").isNull()).alias("extra_games"))
    counts = records.join(rows, day, "full").join(compared, day, "left").na.fill(0)
    good = (F.col("stored_rows") == F.col("source_records")) & (F.col("missing_games") == 0) & (F.col("extra_games") == 0)
    return counts.select(day, "source_records", "stored_rows", "panel_games", "missing_games", "extra_games", good.alias("ok"))


def stream_dedupe_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whether the snapshot stream stores every record once although it is stopped and restarted with files outstanding.

    The run files land again as several part files under ``out``, as a stream takes one whole file at a time.
    A batch has a part file for every core, so that its documents are parsed side by side.
    """
    out = out or scratch_folder(spark, "stream-check")
    files, landing = run_files.spread_files(read_table(spark, root, "run_files")), os.path.join(out, "landing")
    files.repartition(BATCHES * spark.sparkContext.defaultParallelism).write.parquet(landing)
    _ingest_with_stops(spark, landing, out)
    return compare_with_files(snapshots.read_snapshots(spark, out), files)
