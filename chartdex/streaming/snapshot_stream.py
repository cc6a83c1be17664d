"""Stream landed run files into date-partitioned snapshot storage with revenue.

Every run file is one row, so records, the file-level key choices and the
revenue model are row-local expressions: the stream needs no state. Spark's
file sink commits each micro-batch in its metadata log, so a stop and restart
resumes after the last committed batch with each record written exactly once.
A late file simply lands in its own date partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chartdex.operators.revenue import revenue_from_inputs
from chartdex.sources import run_files
from chartdex.sources.tables import SCHEMAS

SNAPSHOT_COLUMNS = ["path", "snapshot_date", "entity_id", "avg_ccu", "monetization_count", "edr_raw"]


def snapshot_rows(files: DataFrame) -> DataFrame:
    """Run files (batch or stream) -> one row per record with estimated revenue."""
    inputs = run_files.record_revenue_inputs(run_files.run_records(files))
    return revenue_from_inputs(inputs).select(*SNAPSHOT_COLUMNS)


def start_ingest(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                 files_per_batch: int | None = None, available_now: bool = True):
    """Start the two streaming queries (snapshots and rejects) over ``landing``.

    ``out`` receives ``snapshots/`` (partitioned by snapshot_date), ``rejects/``
    and their checkpoints under ``_checkpoints/``.
    """
    reader = spark.readStream.schema(SCHEMAS["run_files"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.parquet(landing)
    snaps = (snapshot_rows(files).writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(out, "_checkpoints", "snapshots"))
             .partitionBy("snapshot_date"))
    rejects = (run_files.run_file_rejects(files).writeStream.format("parquet")
               .option("checkpointLocation", os.path.join(out, "_checkpoints", "rejects")))
    if available_now:
        snaps, rejects = snaps.trigger(availableNow=True), rejects.trigger(availableNow=True)
    return (snaps.start(os.path.join(out, "snapshots")), rejects.start(os.path.join(out, "rejects")))


def run_ingest(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
               files_per_batch: int | None = None) -> None:
    """Process everything landed so far, then stop (a scheduled incremental run)."""
    for q in start_ingest(spark, landing, out, glob, files_per_batch):
        q.awaitTermination()


def read_snapshots(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "snapshots")).select(*SNAPSHOT_COLUMNS)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "rejects"))

