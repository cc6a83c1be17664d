"""Exports: format names are normalized, unknown ones rejected, and every
format reads back to the same rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chartdex.plans import exports
from chartdex.sinks import writers


def test_format_names_trimmed_lowered_and_checked():
    assert writers.normalize_formats([" CSV", "json ", "Parquet", "csv"]) == ["csv", "json", "parquet"]
    with pytest.raises(ValueError):
        writers.normalize_formats(["csv", "xlsx"])


def test_unknown_format_fails_before_writing(spark, small, out_dir):
    target = os.path.join(out_dir, "never")
    with pytest.raises(ValueError):
        exports.export_multi_format(spark, small, ["parquet", " tsv "], out=target)
    assert not os.path.exists(target)


def test_each_format_reads_back_the_same_rows(spark, small, out_dir):
    manifest = exports.export_multi_format(spark, small, [" CSV", "JSON", "parquet "], out=out_dir)
    rows = {r["format"]: r for r in manifest.collect()}
    assert set(rows) == {"csv", "json", "parquet"}
    parquet = spark.read.parquet(rows["parquet"]["path"])
    cols = sorted(parquet.columns)
    for fmt in ("csv", "json"):
        back = writers.read_back(spark, rows[fmt]["path"], fmt, parquet.schema).select(*cols)
        assert back.exceptAll(parquet.select(*cols)).count() == 0, fmt
        assert parquet.select(*cols).exceptAll(back).count() == 0, fmt
    assert len({r["rows"] for r in rows.values()}) == 1


def test_publish_exports_level_history_grows_by_date(spark, small, out_dir):
    manifest = exports.publish_exports(spark, small, out=out_dir, formats=["parquet"])
    paths = {r["dataset"]: r["path"] for r in manifest.collect()}
    history = spark.read.parquet(paths["index_level"])
    per_date = history.groupBy("rebalance_date").agg(F.max("date").alias("last"), F.count("*").alias("n"))
    assert per_date.filter(F.col("last") > F.col("rebalance_date")).count() == 0
    ordered = [r["n"] for r in per_date.orderBy("rebalance_date").collect()]
    assert ordered == sorted(ordered)
    constituents = spark.read.parquet(paths["constituents"])
    assert constituents.groupBy("rebalance_date").count().filter(F.col("count") > 100).count() == 0
