"""Reruns, whole reports, tables stored as folders, and text that comes back as written. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chartdex.operators.reports import index_entrants, weekly_report
from chartdex.plans import collection, streams
from chartdex.sinks import writers


def test_a_rerun_without_rows_clears_its_date(spark, out_dir):
    rows = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 2)], "day string, n int").withColumn("day", F.col("day").cast("date"))
    writers.replace_partitions(rows, out_dir, ["day"])
    writers.replace_partitions(rows.where("n = 0"), out_dir, ["day"], replaced=["2026-01-02"])
    assert [r["n"] for r in spark.read.schema("n int, day date").parquet(out_dir).collect()] == [1]


def test_csv_text_comes_back_equal(spark, out_dir):
    texts = [" Pet Sim ", 'say "hi"', "two\nlines", "a,b", "tab\t"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    writers.write_table(df, out_dir, "csv")
    assert [r["t"] for r in writers.read_back(spark, out_dir, "csv", df.schema).orderBy("i").collect()] == texts


def test_the_report_lists_every_entrant_and_exit(spark):
    days = [dt.date(2026, 1, 5), dt.date(2026, 1, 12)]
    members = spark.createDataFrame([(d, 100 * k + i, i + 1, 1 / 30) for k, d in enumerate(days) for i in range(30)],
                                    "rebalance_date date, entity_id long, rank int, weight double")
    details = members.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("name", "string"), ("developer", "string"), ("score", "double"), ("edr", "double"), ("edr_7d_mean", "double"),
        ("edr_mom", "double"), ("edr_vol", "double"), ("visits", "long"), ("favorites", "long"), ("players", "long"))])
    row = weekly_report(members, details).where(F.col("rebalance_date") == days[1]).first()
    assert len(row["entrants"]) == len(row["exits"]) == 30
    assert index_entrants(members).count() == 25


def test_a_broken_newest_chart_is_reported_and_the_day_before_collected(spark, small, out_dir):
    rows = spark.read.parquet(os.path.join(small, "responses.parquet"))
    before, last = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())[-2:]
    # Made-up fault: the newest day's first chart pages hold no games.
    empty = F.when((F.col("snapshot_date") == last) & (F.col("kind") == "chart"), F.regexp_replace("body", "(?i)universe_?id", "other")).otherwise(F.col("body"))
    root = os.path.join(out_dir, "tables")
    rows.withColumn("body", empty).write.parquet(os.path.join(root, "responses.parquet"))
    for name in ("favorite_cache", "offer_cache"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    out = os.path.join(out_dir, "out")
    found = collection.daily_collection(spark, root, out=out)
    assert {r["snapshot_date"] for r in found.select("snapshot_date").distinct().collect()} == {before}
    days = {r["snapshot_date"]: r["status"] for r in spark.read.parquet(os.path.join(out, "days")).collect()}
    assert days == {last: "failed", before: "done"}
    assert {r["snapshot_date"] for r in spark.read.parquet(os.path.join(out, "chart_rejects")).collect()} >= {last}
    with pytest.raises(ValueError, match=str(last)):
        collection.daily_collection(spark, root, day=str(last))


def test_a_table_of_part_files_streams_like_a_single_file(spark, small, out_dir):
    files = spark.read.parquet(os.path.join(small, "run_files.parquet"))
    files.repartition(3).write.parquet(os.path.join(out_dir, "run_files.parquet"))
    whole, parts = streams.snapshot_ingest_stream(spark, small), streams.snapshot_ingest_stream(spark, out_dir)
    assert parts.count() == whole.count() > 0
    assert parts.exceptAll(whole).count() == 0
