"""Per-game rolling features and log returns over the snapshot panel.

Windows count observations, not calendar days; gaps between snapshot dates are
ignored. Every window here shares ``partitionBy(entity_id).orderBy(snapshot_date)``
so the whole feature set costs one exchange and one sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartdex.functions.columns import div0
from chartdex.params import IndexParams, RollingParams

FEATURE_COLUMNS = [
    "entity_id", "snapshot_date", "edr_raw", "avg_ccu", "coverage_7d", "edr_7d_mean",
    "ccu_7d_mean", "edr_ema7", "edr_ema30", "edr_mom", "edr_14d_vol",
]

def by_game() -> Window:
    """Per game, in snapshot order."""
    return Window.partitionBy("entity_id").orderBy("snapshot_date")


def _block_length(decay: float) -> int:
    """Rows per block so that decay ** -j stays far from overflow (about 1e100)."""
    return max(1, int(math.floor(-100.0 / math.log10(decay))))


def rolling_features(revenue: DataFrame, params: RollingParams = RollingParams(), keep: Sequence[str] = ()) -> DataFrame:
    """Coverage, 7-row means, fast and slow EMAs, momentum and 14-row volatility.

    ``revenue`` holds one row per (entity_id, snapshot_date) with ``edr_raw``
    and ``avg_ccu``. Columns named by ``keep`` come along unchanged.
    """
    w_mean = by_game().rowsBetween(-(params.mean_window - 1), 0)
    w_vol = by_game().rowsBetween(-(params.vol_window - 1), 0)
    base = revenue.select("entity_id", "snapshot_date", "edr_raw", "avg_ccu", *keep)
    n_mean = F.count("edr_raw").over(w_mean)
    n_ccu = F.count("avg_ccu").over(w_mean)
    n_vol = F.count("edr_raw").over(w_vol)
    df = base.withColumn("_i", F.row_number().over(by_game()) - 1).withColumns({
        "coverage_7d": n_mean / F.lit(float(params.mean_window)),
        "edr_7d_mean": F.when(n_mean >= params.mean_min_periods, F.avg("edr_raw").over(w_mean))
        .otherwise(F.col("edr_raw")),
        "ccu_7d_mean": F.when(n_ccu >= params.mean_min_periods, F.avg("avg_ccu").over(w_mean))
        .otherwise(F.col("avg_ccu")),
        "edr_14d_vol": F.when(
            n_vol >= params.vol_min_periods,
            div0(F.stddev_samp("edr_raw").over(w_vol), F.avg("edr_raw").over(w_vol)),
        ).otherwise(F.lit(0.0)),
    })
    for name, span in (("edr_ema7", params.ema_fast), ("edr_ema30", params.ema_slow)):
        df = _add_ema(df, "edr_raw", span, name)
    df = df.withColumn("edr_mom", div0(F.col("edr_ema7"), F.col("edr_ema30")))
    return df.select(*FEATURE_COLUMNS, *keep)


def _add_ema(df: DataFrame, x: str, span: int, out: str) -> DataFrame:
    a = 2.0 / (span + 1.0)
    d = 1.0 - a
    if d <= 0.0:
        return df.withColumn(out, F.col(x).cast("double"))
    block = _block_length(d)
    i = F.col("_i")
    df = df.withColumns({"_j": (i % block).cast("double"), "_blk": F.floor(i / block)})
    c = F.when(i == 0, F.col(x)).otherwise(F.lit(a) * F.col(x))
    in_block = (Window.partitionBy("entity_id", "_blk").orderBy("snapshot_date")
                .rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("_local", F.pow(F.lit(d), F.col("_j")) * F.sum(c * F.pow(F.lit(d), -F.col("_j"))).over(in_block))
    # carry: the last local value of the previous block (0 in the first block)
    prev_end = F.last(F.when(F.col("_j") == float(block - 1), F.col("_local")), ignorenulls=True).over(
        by_game().rowsBetween(Window.unboundedPreceding, -1))
    carry = F.when(F.col("_blk") == 0, F.lit(0.0)).otherwise(F.coalesce(prev_end, F.lit(0.0)))
    df = df.withColumn(out, F.col("_local") + F.pow(F.lit(d), F.col("_j") + 1.0) * carry)
    return df.drop("_j", "_blk", "_local")


def log_returns(revenue: DataFrame, params: IndexParams = IndexParams()) -> DataFrame:
    """ln((edr + eps) / (prev + eps)) against the game's previous row; 0 on the first
    row or when either side is <= 0."""
    prev = F.lag("edr_raw").over(by_game())
    cur = F.col("edr_raw") + F.lit(params.eps)
    before = prev + F.lit(params.eps)
    value = F.when(prev.isNull() | (cur <= 0) | (before <= 0), F.lit(0.0)).otherwise(F.log(cur / before))
    return revenue.select("entity_id", "snapshot_date", "edr_raw", value.alias("log_ret"))
