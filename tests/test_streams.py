"""Streams: files landing in any order and a stop between runs give the batch result."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartdex.operators import rolling
from chartdex.plans import streams
from chartdex.plans.index import IndexRun
from chartdex.sources.tables import SCHEMAS, read_table
from chartdex.streaming import feature_stream, snapshot_stream


def land(folder: str, parts: list[DataFrame]) -> None:
    """Append each part as its own file, in order, as a collector would land them."""
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)


def test_feature_stream_out_of_order_equals_batch(spark, small, out_dir):
    panel = read_table(spark, small, "game_days")
    dates = sorted(r[0] for r in panel.select("snapshot_date").distinct().collect())
    first_landed = panel.groupBy("snapshot_date", "entity_id").agg(F.min("landed_at").alias("_first"))
    tagged = panel.join(first_landed, ["snapshot_date", "entity_id"]).withColumn(
        "_late", F.col("landed_at") > F.col("_first")).drop("_first").cache()
    on_time = tagged.filter(~F.col("_late")).drop("_late")
    # Land the newest days first, then the older ones, then the re-landed corrections.
    newest = [on_time.filter(F.col("snapshot_date") == F.lit(d)) for d in reversed(dates[-2:])]
    rest = [on_time.filter(F.col("snapshot_date") < F.lit(dates[-2])),
            tagged.filter(F.col("_late")).drop("_late")]
    landing, out = os.path.join(out_dir, "landing"), os.path.join(out_dir, "out")
    land(landing, newest)
    feature_stream.start_feature_stream(spark, landing, out, files_per_batch=1).awaitTermination()
    # Stop, more files land, restart on the same checkpoint.
    land(landing, rest)
    feature_stream.start_feature_stream(spark, landing, out, files_per_batch=1).awaitTermination()
    got = feature_stream.publish_features(spark, out).toPandas()
    expected = IndexRun(spark, small, materialize=False).features.toPandas()
    key = ["entity_id", "snapshot_date"]
    got, expected = got.sort_values(key).reset_index(drop=True), expected.sort_values(key).reset_index(drop=True)
    assert len(got) == len(expected)
    assert (got["entity_id"].values == expected["entity_id"].values).all()
    for c in rolling.FEATURE_COLUMNS[2:]:
        assert np.allclose(got[c].astype(float), expected[c].astype(float), rtol=1e-9, atol=1e-9), c


def test_a_batch_rewrites_features_from_the_first_changed_day_without_python(spark):
    def row(day, landed, edr, batch):
        return (dt.date(2026, 1, day), dt.datetime(2026, 1, landed), 1.0, edr, dt.datetime(2026, 2, batch))

    history = [row(1, 1, 10.0, 1), row(2, 2, 20.0, 1), row(4, 4, 40.0, 1), row(3, 5, 30.0, 2), row(4, 6, 50.0, 2)]
    schema = ("entity_id long, history array<struct<snapshot_date: date, landed_at: timestamp, avg_ccu: double, edr_raw: double, "
              "batch_at: timestamp>>")
    found = feature_stream.changed_features(spark.createDataFrame([(7, history)], schema))
    rows = found.orderBy("snapshot_date").collect()
    assert [(r["snapshot_date"].day, r["edr_raw"], r["edr_7d_mean"]) for r in rows] == [(3, 30.0, 20.0), (4, 50.0, 27.5)]
    plan = feature_stream.changed_features(feature_stream.game_histories(spark.createDataFrame([], SCHEMAS["game_days"])))
    plan = plan._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan


def test_a_publication_writes_only_the_dates_of_new_batches(spark, out_dir):
    def batch(number, day, *games):
        rows = [(g, day, *[float(number)] * 9) for g in games]
        names = ", ".join(f"{c} double" for c in rolling.FEATURE_COLUMNS[2:])
        df = spark.createDataFrame(rows, f"entity_id long, day string, {names}").withColumn("snapshot_date", F.col("day").cast("date"))
        df.drop("day").write.partitionBy("snapshot_date").parquet(os.path.join(out_dir, "log", f"batch_id={number}"))

    def files():
        root = os.path.join(out_dir, "features")
        return {d: set(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if "=" in d}

    batch(0, "2026-01-01", 1, 2)
    batch(1, "2026-01-02", 1)
    feature_stream.publish_features(spark, out_dir)
    before = files()
    batch(2, "2026-01-02", 2)
    rows = feature_stream.publish_features(spark, out_dir).orderBy("snapshot_date", "entity_id").collect()
    assert [(r["snapshot_date"].day, r["entity_id"], r["edr_raw"]) for r in rows] == [(1, 1, 0.0), (1, 2, 0.0), (2, 1, 1.0), (2, 2, 2.0)]
    after = files()
    assert before["snapshot_date=2026-01-01"] == after["snapshot_date=2026-01-01"]
    assert before["snapshot_date=2026-01-02"] != after["snapshot_date=2026-01-02"]
    feature_stream.publish_features(spark, out_dir)
    assert files() == after


def test_response_stream_split_and_restart_equals_batch(spark, small, out_dir):
    from chartdex.streaming import response_stream

    responses = read_table(spark, small, "responses").cache()
    last = responses.agg(F.max("snapshot_date")).first()[0]
    # The last day lands first in two halves (a refetch may arrive in the later
    # half), then every earlier day after a restart.
    parts_first = [responses.filter((F.col("snapshot_date") == F.lit(last)) & (F.col("request_id") % 2 == k))
                   for k in (0, 1)]
    parts_later = [responses.filter(F.col("snapshot_date") < F.lit(last))]
    landing, out = os.path.join(out_dir, "landing"), os.path.join(out_dir, "out")
    land(landing, parts_first)
    response_stream.start_response_stream(spark, landing, out, files_per_batch=1).awaitTermination()
    land(landing, parts_later)
    response_stream.start_response_stream(spark, landing, out, files_per_batch=1).awaitTermination()

    for name, build in response_stream.TABLES.items():
        streamed = response_stream.read_flat(spark, out, name)
        batch = build(responses).select(*streamed.columns)
        assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect())), name

    quarantine = response_stream.read_quarantine(spark, out)
    bad = responses.filter((F.col("status") != 200) | F.col("body").isNull()
                           | F.try_parse_json("body").isNull())
    assert quarantine.count() == bad.count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_restarts_with_files_outstanding_lose_and_repeat_nothing(spark, request, folder, out_dir):
    root = request.getfixturevalue(folder)
    found = streams.stream_dedupe_check(spark, root, out_dir).collect()
    assert found and all(r["ok"] for r in found)
    batches = [f for f in os.listdir(os.path.join(out_dir, "_checkpoints", "snapshots", "commits")) if f.isdigit()]
    assert len(batches) >= 3


def test_the_check_counts_lost_repeated_and_foreign_rows(spark, small):
    files = spark.read.parquet(os.path.join(small, "run_files.parquet"))
    stored = snapshot_stream.snapshot_rows(files)
    first = stored.agg({"snapshot_date": "min"}).first()[0]
    on_day = stored.where(stored.snapshot_date == first)
    lost = on_day.where("entity_id is not null").agg({"entity_id": "min"}).first()[0]
    changed = on_day.where(f"entity_id is null or entity_id <> {lost}").union(on_day.limit(1).selectExpr(
        "path", "snapshot_date", "-5L", "avg_ccu", "monetization_count", "edr_raw"))
    row = streams.compare_with_files(changed, files).where(f"snapshot_date = '{first}'").first()
    assert (row["missing_games"], row["extra_games"], row["ok"]) == (1, 1, False)
