"""Advance rolling revenue features per game as snapshot days stream in.

Revenue is computed per row. Per game, Spark's state store keeps the rows
landed so far as (snapshot_date, landed_at, edr_raw, avg_ccu) - bounded by the
number of collected days and their corrections. A micro-batch adds its rows to
the histories of its games; the batch features of these histories (a later
``landed_at`` replaces the row of its day) are then written from each game's
earliest changed day onward. An out-of-order day therefore rewrites every
later feature of its game, and nothing is dropped for being late.

Emitted rows are appended per batch under ``log/batch_id=N`` (a replayed batch
overwrites its own folder); the feature table keeps, per (game, day), the row
of the latest batch and is written partitioned by snapshot_date.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.operators.revenue import ESTIMATES, with_estimated_revenue
from chartdex.operators.rolling import FEATURE_COLUMNS, rolling_features
from chartdex.operators.snapshots import cluster_by_entity, dedupe_snapshots
from chartdex.params import RollingParams
from chartdex.sinks import writers
from chartdex.sources.tables import SCHEMAS, read_if_exists


def _windows(x: np.ndarray, w: int) -> np.ndarray:
    """Row i holds x[i-w+1 .. i], NaN-padded before the first value."""
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([np.full(w - 1, np.nan), x]), w)


def _window_stats(x: np.ndarray, w: int):
    """Count, mean and sample standard deviation (two-pass) of each trailing window."""
    win = _windows(x, w)
    valid = ~np.isnan(win)
    n = valid.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = np.where(valid, win, 0.0).sum(axis=1) / n
        dev = np.where(valid, win - mean[:, None], 0.0)
        std = np.sqrt((dev * dev).sum(axis=1) / (n - 1))
    return n, mean, std


def _ema(x: np.ndarray, span: int) -> np.ndarray:
    """e0 = x0, ei = (1 - a) e(i-1) + a xi with a = 2 / (span + 1)."""
    a = 2.0 / (span + 1.0)
    out = np.empty(len(x))
    prev = x[0]
    for i, v in enumerate(x):
        prev = v if i == 0 else (1.0 - a) * prev + a * v
        out[i] = prev
    return out


def game_features(dates: np.ndarray, edr: np.ndarray, ccu: np.ndarray,
                  params: RollingParams = RollingParams()) -> pd.DataFrame:
    """Rolling features of one game's history sorted by date, for looking at a single game without Spark.

    Windows count rows (observations); a value missing in a window is not
    counted, as in the batch features.
    """
    w, m = params.mean_window, params.mean_min_periods
    n_edr, mean_edr, _ = _window_stats(edr, w)
    n_ccu, mean_ccu, _ = _window_stats(ccu, w)
    n_vol, mean_v, std = _window_stats(edr, params.vol_window)
    ema_fast = _ema(edr, params.ema_fast)
    ema_slow = _ema(edr, params.ema_slow)
    with np.errstate(divide="ignore", invalid="ignore"):
        vol = np.where((n_vol >= params.vol_min_periods) & (mean_v != 0), std / mean_v, 0.0)
        mom = np.where(ema_slow != 0, ema_fast / ema_slow, 0.0)
    vol = np.nan_to_num(vol, nan=0.0, posinf=0.0, neginf=0.0)
    return pd.DataFrame({
        "snapshot_date": dates,
        "edr_raw": edr,
        "avg_ccu": ccu,
        "coverage_7d": n_edr / float(w),
        "edr_7d_mean": np.where(n_edr >= m, mean_edr, edr),
        "ccu_7d_mean": np.where(n_ccu >= m, mean_ccu, ccu),
        "edr_ema7": ema_fast,
        "edr_ema30": ema_slow,
        "edr_mom": mom,
        "edr_14d_vol": vol,
    })


def game_histories(snapshots: DataFrame) -> DataFrame:
    """Stream of game_days rows -> every row so far of the games that the batch has rows of.

    Each row keeps the time of its batch, which is the same when a batch is run again.
    """
    rows = with_estimated_revenue(snapshots).withColumn("batch_at", F.current_timestamp())
    row = F.struct("snapshot_date", "landed_at", *ESTIMATES, "batch_at")
    return rows.groupBy("entity_id").agg(F.collect_list(row).alias("history"))


def changed_features(histories: DataFrame) -> DataFrame:
    """Features of each game from the earliest day with rows of the newest batch onward."""
    newest = F.array_max(F.transform("history", lambda r: r["batch_at"]))
    known = histories.select("entity_id", "history", newest.alias("newest"))
    fresh = F.transform(F.filter("history", lambda r: r["batch_at"] == F.col("newest")), lambda r: r["snapshot_date"])
    rows = known.select("entity_id", F.array_min(fresh).alias("changed_from"), F.inline("history"))
    days = dedupe_snapshots(cluster_by_entity(rows), [*ESTIMATES, "changed_from"])
    features = rolling_features(days, keep=["changed_from"])
    return features.where(F.col("snapshot_date") >= F.col("changed_from")).drop("changed_from")


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (changed_features(batch).write.mode("overwrite").partitionBy("snapshot_date")
         .parquet(os.path.join(out, "log", f"batch_id={batch_id}")))
    return write


def start_feature_stream(spark: SparkSession, landing: str, out: str, glob: str = "*.parquet",
                         files_per_batch: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(SCHEMAS["game_days"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (game_histories(reader.parquet(landing)).writeStream.outputMode("update")
              .option("checkpointLocation", os.path.join(out, "_checkpoint"))
              .foreachBatch(_write_batch(out)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest(log: DataFrame) -> DataFrame:
    """Per game and day the features of the latest batch."""
    cols = [c for c in FEATURE_COLUMNS if c not in ("entity_id", "snapshot_date")]
    latest = log.groupBy("entity_id", "snapshot_date").agg(
        F.max_by(F.struct(*cols), "batch_id").alias("_f"))
    return latest.select("entity_id", "snapshot_date", *[F.col("_f." + c).alias(c) for c in cols])


def current_features(spark: SparkSession, out: str) -> DataFrame:
    """The feature table as the whole log gives it."""
    return _latest(spark.read.parquet(os.path.join(out, "log")))


def publish_features(spark: SparkSession, out: str) -> DataFrame:
    """Bring the feature table, one folder per snapshot date, up to date with the log and read it.

    Only the dates in batches since the last publication are read and written.
    Each is built from the log alone, so a publication that stopped half-way is made good by the next.
    """
    log = spark.read.parquet(os.path.join(out, "log"))
    marker, path = os.path.join(out, "published"), os.path.join(out, "features")
    last = read_if_exists(spark, marker, "batch_id BIGINT").agg(F.max("batch_id")).first()[0]
    fresh = log.where(F.col("batch_id") > F.lit(-1 if last is None else last))
    touched = fresh.groupBy("snapshot_date").agg(
        F.max("batch_id").alias("batch_id"), F.min("batch_id").alias("first_id")).collect()  # one row per date
    rows = log.where(F.col("snapshot_date").isin([r["snapshot_date"] for r in touched]))
    # A batch has one row per game and day, so a log of a single batch leaves nothing to choose from.
    single = last is None and len({r[k] for r in touched for k in ("batch_id", "first_id")}) == 1
    features = rows.select(*FEATURE_COLUMNS) if single else _latest(rows)
    if touched:
        writers.replace_partitions(features.hint("rebalance", F.col("snapshot_date")), path, ["snapshot_date"])
        newest = max(r["batch_id"] for r in touched)
        spark.createDataFrame([(newest,)], "batch_id BIGINT").coalesce(1).write.mode("append").parquet(marker)
    return spark.read.schema(features.schema).parquet(path).select(*features.columns)
