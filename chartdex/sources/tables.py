"""Typed access to the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

#: Schemas of the stored tables, in Spark DDL.
SCHEMAS = {
    "game_days": (
        "snapshot_date DATE, entity_id BIGINT, name STRING, developer STRING, age_days BIGINT, "
        "players BIGINT, visits BIGINT, favorites BIGINT, likes BIGINT, dislikes BIGINT, "
        "paid_access BOOLEAN, paid_access_price BIGINT, pass_count BIGINT, avg_pass_price BIGINT, "
        "game_passes ARRAY<STRUCT<price: STRING>>, dev_products ARRAY<STRUCT<price: STRING>>, "
        "landed_at TIMESTAMP"
    ),
    "run_files": "path STRING, landed_at TIMESTAMP, content STRING",
    "responses": (
        "snapshot_date DATE, kind STRING, request_id BIGINT, target_id BIGINT, page INT, "
        "fetched_at TIMESTAMP, status INT, body STRING"
    ),
    "favorite_cache": "entity_id BIGINT, fetched_at TIMESTAMP, favorites_count BIGINT",
    "offer_cache": "entity_id BIGINT, fetched_at TIMESTAMP, pass_count BIGINT, avg_pass_price BIGINT",
    "rebalance_days": "rebalance_date DATE, requested_at TIMESTAMP",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference pass)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read stored history; a missing table reads as an empty frame of its schema."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
