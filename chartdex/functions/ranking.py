"""Positions and percentile ranks that do not put a whole group in one task.

A window ``row_number().over(Window.partitionBy(g).orderBy(k))`` sends every
row of a group to one task. When a group is "all games on a date" that task
grows with the data. These helpers instead sort globally by range
(``repartitionByRange``) so each group is spread over many tasks, then add the
count of the group's rows in earlier partitions: a small table with at most
(partitions + groups) rows, which is broadcast.

The caller's order must be total (end with a unique key), so positions are
deterministic and survive task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartdex.session import checkpoint_root

#: A value is common when at least one in so many rows of its group has it.
COMMON_SHARE = 1000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _join_back(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Null-safe equi-join on ``keys``; the right side's key columns are renamed
    first, because both sides usually descend from the same plan."""
    renamed = right.select(*[F.col(c).alias("_k_" + c) if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col("_k_" + c))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*["_k_" + c for c in keys])


def ordered_position(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                     out: str = "position", partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group of ``group_cols`` following ``order``.

    ``kind`` is the type of the positions; groups of over two thousand million rows need ``long``.
    """
    n = partitions or _partitions(df)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    pid = F.spark_partition_id()
    checkpoint_root(df.sparkSession)
    # The tagged rows are written once (reliable checkpoint): both the per-partition
    # counts and the final join read the same partition layout, and a lost
    # executor re-reads them instead of re-sampling the range bounds.
    # Persisting first lets the checkpoint write the rows computed by its own
    # job instead of computing them a second time.
    staged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", pid)
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
    ).persist()
    tagged = staged.checkpoint(eager=True)
    staged.unpersist()
    runs = tagged.groupBy("_pid", *group_cols).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # runs holds one row per (partition, group) present: bounded by partitions + groups.
    runs = F.broadcast(runs.select("_pid", *group_cols, "_first", "_before"))
    joined = _join_back(tagged, runs, ["_pid", *group_cols], "inner")
    position = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast(kind)
    return joined.select(*df.columns, position.alias(out))


def percent_rank_table(df: DataFrame, group_cols: Sequence[str], value: str, tiebreak: str,
                       out: str) -> DataFrame:
    """Per (group, distinct value): ascending rank with ties given their average
    rank, divided by the group's row count (10, 20, 20, 30 give 0.25, 0.625,
    0.625, 1).

    ``tiebreak`` is a unique key that makes the sort total. Per distinct value,
    the first position and the number of equal rows are combined map-side, so a
    value shared by a third of the rows costs one row after the partial
    aggregate. ``<out>_common`` marks values that at least one in ``COMMON_SHARE`` of the
    group's rows have. Join the result back with ``join_percentiles``.
    """
    if not group_cols:
        raise ValueError("percent_rank_table needs at least one group column")
    base = df.select(*group_cols, value, tiebreak)
    pos = ordered_position(base, group_cols, [F.col(value).asc_nulls_first(), F.col(tiebreak).asc()], "_pos")
    per_value = pos.groupBy(*group_cols, value).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_eq"))
    # One row per group, counted in the written rows: the values need no further shuffle.
    sizes = F.broadcast(pos.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size")))
    pct = (2.0 * F.col("_first") - 1.0 + F.col("_eq")) / (2.0 * F.col("_size"))
    common = F.col("_eq") * COMMON_SHARE >= F.col("_size")
    return per_value.join(sizes, list(group_cols)).select(*group_cols, value, pct.alias(out), common.alias(f"{out}_common"))


def join_percentiles(df: DataFrame, table: DataFrame, keys: Sequence[str], out: str, spread: str) -> DataFrame:
    """Give each row the percentile of its value; ``keys`` are the group columns and the value.

    Common values, at most ``COMMON_SHARE`` per group, are broadcast. Their rows then get
    a hash of the ``spread`` column as a further key, so that no task of the other join gathers them.
    """
    few = table.where(F.col(f"{out}_common")).select(*keys, F.col(out).alias("_few"))
    rest = table.where(~F.col(f"{out}_common")).select(*keys, F.lit(0).alias("_turn"), out)
    df = _join_back(df, F.broadcast(few), keys, "left")
    turn = F.when(F.col("_few").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(spread), F.lit(1 << 20)).cast("int"))
    df = _join_back(df.withColumn("_turn", turn), rest, [*keys, "_turn"], "left")
    return df.withColumn(out, F.coalesce("_few", out)).drop("_few", "_turn")


def join_back(df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Null-safe equi-join of a per-key table back onto rows that share its lineage."""
    return _join_back(df, table, keys, how)
