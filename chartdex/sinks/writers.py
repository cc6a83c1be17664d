"""Writing results.

CSV quotes a field holding a comma, quote or newline and doubles inner quotes
(``escape='"'``; Spark's default escape is a backslash). JSON Lines keeps null
fields and writes ISO dates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUPPORTED_FORMATS = ("csv", "json", "parquet")

#: Text is written and read as it is: white space at its ends stays.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def normalize_formats(formats) -> list[str]:
    """Trim and lower-case format names; an unknown name is an error."""
    out = []
    for raw in formats:
        name = str(raw).strip().lower()
        if name not in SUPPORTED_FORMATS:
            raise ValueError(f"unknown output format: {raw!r}")
        if name not in out:
            out.append(name)
    return out


def _writer(df: DataFrame, fmt: str, mode: str, partition_by):
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    elif fmt == "json":
        w = w.option("ignoreNullFields", False)
    return w


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, mode: str = "overwrite") -> str:
    """Write one dataset; ``partition_by`` folders per value (e.g. per date).

    Rows are brought together by folder first, large folders over several
    tasks, so that not every task writes a file into every folder.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    _writer(df, fmt, mode, partition_by).format(fmt).save(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", replaced=(), present=None) -> str:
    """Overwrite the partitions present in ``df``, and those of ``replaced``.

    ``replaced`` lists the values of a single partition column that the run is
    responsible for: one without new rows is overwritten by no rows. ``present``
    names the values that ``df`` has, where the caller knows them.
    """
    if replaced:
        (column,) = partition_by
        if present is None:
            present = [r[0] for r in df.select(column).distinct().collect()]  # one row per partition
        present = {str(v) for v in present}
        nothing = df.drop(column).limit(0)
        for value in sorted({str(v) for v in replaced} - present):
            _writer(nothing, fmt, "overwrite", None).format(fmt).save(os.path.join(path, f"{column}={value}"))
    (_writer(df, fmt, "overwrite", partition_by)
     .option("partitionOverwriteMode", "dynamic").format(fmt).save(path))
    return path


def write_multi_format(df: DataFrame, base_path: str, formats, partition_by=None) -> dict[str, str]:
    """Write one result once per requested format under ``base_path``/<format>.

    The result is brought together by folder and persisted first, so the formats share one computation and one shuffle.
    """
    names = normalize_formats(formats)
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    cached = df.persist()
    try:
        paths = {f: os.path.join(base_path, f) for f in names}
        for f, path in paths.items():
            _writer(cached, f, "overwrite", partition_by).format(f).save(path)
        return paths
    finally:
        cached.unpersist()


def replace_in_formats(df: DataFrame, base_path: str, formats, column: str, replaced) -> dict[str, str]:
    """Replace the folders of ``replaced`` values in each format's copy of a table; other folders stay."""
    cached = df.persist()
    try:
        present = [r[0] for r in cached.select(column).distinct().collect()]  # one row per folder
        return {f: replace_partitions(cached, os.path.join(base_path, f), [column], f, replaced, present)
                for f in normalize_formats(formats)}
    finally:
        cached.unpersist()


def read_back(spark, path: str, fmt: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS, multiLine=True)
        if schema is None:
            reader = reader.option("inferSchema", True)
    return reader.format(fmt).load(path)
