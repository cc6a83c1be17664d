"""Helpers that the text operators share: table access, word arrays, small staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.session import checkpoint_root, scratch_folder
from chartdex.sources.tables import table_path

#: Words are runs of anything but a space, tab, line feed, vertical tab, form feed or carriage return.
WORD_BREAK = r"[ \t-\r]+"
SHINGLE_WORDS = 5
#: Spark then removes a query's shuffle files when the query ends, not when the driver happens to collect its garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of ``root``; the folder may be in any store that Spark reads."""
    return spark.read.parquet(table_path(root, name))


def words(text: Column) -> Column:
    """The lower-cased words of a text; null and blank texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def with_shingles(df: DataFrame, text: str, out: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """Add hashes of all runs of ``size`` words, in text order; a shorter text is one run, an empty one has none.

    The word array is a column of its own, so that it is made once per row and not once per run.
    """
    w = F.col("_words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, size)))
    return df.withColumn("_words", words(F.col(text))).withColumn(
        out, F.when(F.size(w) > 0, runs).otherwise(F.array().cast("array<bigint>"))).drop("_words")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later plans then know its real size, which decides whether a join may
    broadcast it, and a lost executor re-reads files instead of recomputing.
    The shuffle files behind the table go once it is written, so the disk
    holds those of one step at a time.
    """
    path, conf = scratch_folder(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, "false")
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared folder; its files go when the result is no longer referenced."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
