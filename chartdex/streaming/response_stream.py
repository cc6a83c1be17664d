"""Stream landed API responses into the flattened collection tables.

Each micro-batch is handled in ``foreachBatch``:

1. its rows are stored under ``landed/batch_id=N`` (overwritten, never
   appended, so a batch replayed after a crash writes the same files again);
2. failed (non-200) and malformed (missing or unparsable body) responses are
   copied with their reason under ``quarantine/batch_id=N``;
3. only the snapshot dates the batch touched are re-flattened from all
   landed responses of those dates and replaced in
   each table with a dynamic partition overwrite.

Step 3 is why the tables equal a batch flattening of everything landed,
whatever order or batch split the responses arrived in: "newest response
wins" and the pooling of offer pages are decided over all responses of a
day, not per batch. Failed per-game responses stay in the landed store
because the favourite table records them as a flagged zero.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.sinks import writers
from chartdex.sources import responses as R
from chartdex.sources.tables import SCHEMAS


def _chart_ids(responses: DataFrame) -> DataFrame:
    return R.extract_chart_ids(R.chart_pages(responses))


def _details(responses: DataFrame) -> DataFrame:
    return R.flatten_details(responses).select(*R.DETAIL_COLUMNS)


def _favorites(responses: DataFrame) -> DataFrame:
    return R.flatten_favorites(responses).select("snapshot_date", "entity_id", "favorites_count", "fetch_ok")


#: Flattened table name -> builder over landed responses (each keyed by snapshot_date).
TABLES = {
    "chart_ids": _chart_ids,
    "details": _details,
    "votes": R.flatten_votes,
    "favorites": _favorites,
    "offers": R.offer_stats,
    "places": R.flatten_place_price,
}

QUARANTINE_COLUMNS = ["snapshot_date", "kind", "request_id", "target_id", "page", "fetched_at", "status", "reason"]


def quarantine_reason(status: F.Column, body: F.Column) -> F.Column:
    """Why a response cannot be used as data: its HTTP status, or its body."""
    return (F.when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
            .when(body.isNull(), F.lit("no_body"))
            .when(F.try_parse_json(body).isNull(), F.lit("malformed_json")))


def quarantined(responses: DataFrame) -> DataFrame:
    tagged = responses.withColumn("reason", quarantine_reason(F.col("status"), F.col("body")))
    return tagged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def landed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["responses"] + ", batch_id BIGINT").parquet(os.path.join(out, "landed"))


def _process_batch(out: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            batch.write.mode("overwrite").parquet(os.path.join(out, "landed", f"batch_id={batch_id}"))
            quarantined(batch).write.mode("overwrite").parquet(
                os.path.join(out, "quarantine", f"batch_id={batch_id}"))
            touched = batch.select("snapshot_date").distinct()
        finally:
            batch.unpersist()
        # All landed responses of the touched days; days are few next to rows,
        # so the semi-join's right side is small.
        days = landed(spark, out).drop("batch_id").join(F.broadcast(touched), "snapshot_date", "left_semi")
        days = days.persist()
        try:
            for name, build in TABLES.items():
                writers.replace_partitions(build(days), os.path.join(out, "tables", name), ["snapshot_date"])
        finally:
            days.unpersist()
    return process


def start_response_stream(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                          files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream over Parquet files of responses landing in ``landing``."""
    reader = spark.readStream.schema(SCHEMAS["responses"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream
              .option("checkpointLocation", os.path.join(out, "_checkpoint"))
              .foreachBatch(_process_batch(out)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_flat(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One flattened table as stored by the stream (its schema comes from the builder,
    so a table that has no rows yet still reads)."""
    schema = TABLES[name](spark.createDataFrame([], SCHEMAS["responses"])).schema
    return spark.read.schema(schema).parquet(os.path.join(out, "tables", name))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "quarantine")).select(*QUARANTINE_COLUMNS)


def ingest_summary(spark: SparkSession, out: str) -> DataFrame:
    """Rows per stored table and snapshot date, quarantine included."""
    parts = [read_flat(spark, out, name).groupBy("snapshot_date").count().withColumn("table", F.lit(name))
             for name in TABLES]
    parts.append(read_quarantine(spark, out).groupBy("snapshot_date").count().withColumn("table", F.lit("quarantine")))
    out_df = parts[0]
    for part in parts[1:]:
        out_df = out_df.unionByName(part)
    return out_df.select("table", "snapshot_date", F.col("count").alias("rows"))
