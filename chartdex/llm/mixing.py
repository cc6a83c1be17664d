"""Interleaving sources to target weights by proportionate-fair scheduling.

Each source's text is cut into blocks of equal length. Block ``j`` of a source
with weight ``w`` is released at slot ``floor((j - 1) / w)`` and due by slot
``ceil(j / w)``; every slot goes to the released block that is due first. At any
slot each source is then less than one block away from its target share. With
whole-number weights the schedule repeats, so one period is worked out once
and every block finds its slot by arithmetic. Other weights are taken to the
nearest 100,000th of the whole, which adds at most half a block of deviation in
100,000 slots.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartdex.llm.corpus import checkpointed

#: Characters in a block, rows in a numbering bucket, and parts that the weights are rounded to.
BLOCK_CHARS = 100_000
BUCKET_ROWS = 2_000
WEIGHT_PARTS = 100_000


def fair_slots(parts: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, block within the period, slot) of one period; ``parts`` are positive whole-number weights."""
    period = sum(parts.values())
    waiting = [(0, -(-period // a), -a, s, 1) for s, a in parts.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, str, int]] = []
    out = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, due, weight, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (due, weight, source, j))
        _, weight, source, j = heapq.heappop(ready)
        out.append((source, j - 1, slot))
        if j < -weight:
            heapq.heappush(waiting, (j * period // -weight, -(-(j + 1) * period // -weight), weight, source, j + 1))
    return out


def weight_parts(weights: dict[str, float]) -> dict[str, int]:
    """Weights as whole numbers without a common divisor, at least one each; many sources get a finer division."""
    total, whole = sum(weights.values()), max(WEIGHT_PARTS, 100 * len(weights))
    parts = {s: max(1, round(whole * w / total)) for s, w in weights.items()}
    common = math.gcd(*parts.values())
    return {s: a // common for s, a in parts.items()}


def mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                source: str = "source", key: str = "doc_id", text: str = "text",
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``mix_slot`` and ``mix_offset``: reading rows by them gives the weighted mix.

    Without ``weights`` a source weighs its length to the power ``temperature``,
    so small sources are read earlier than their share. Every row is kept once:
    where a source ends, the others go on in their order. Rows without a source
    form one source with the empty name; a missing weight counts as the smallest
    given one. Within a source the order is a hash of the row's key.
    """
    names = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    rows = docs.select(*[F.col(f"`{c}`").alias(a) for c, a in names.items()]).select(
        "*", F.coalesce(F.col(names[source]).cast("string"), F.lit("")).alias("mix_source"),
        F.length(F.coalesce(F.col(names[text]), F.lit(""))).cast("long").alias("mix_chars"),
        F.xxhash64(names[key]).alias("mix_hash"))
    totals = {r[0]: (r[1], r[2]) for r in rows.groupBy("mix_source").agg(
        F.count(F.lit(1)), F.sum("mix_chars")).collect()}  # one row per source
    if weights:
        least = min(weights.values())
        weights = {s: weights.get(s, least) for s in totals}
    parts = weight_parts(weights or {s: max(chars, 1) ** temperature for s, (_, chars) in totals.items()}) if totals else {}
    spark, period = docs.sparkSession, max(1, sum(parts.values()))
    plan = spark.createDataFrame(
        [(s, parts[s], -(-n // BUCKET_ROWS)) for s, (n, _) in totals.items()], "mix_source string, parts int, buckets int")
    slots = spark.createDataFrame(fair_slots(parts) if parts else [], "mix_source string, turn int, slot int")

    # One row per source, and one per slot of a period: both are bounded by the number of sources.
    rows = rows.join(F.broadcast(plan), "mix_source").withColumn("bucket", F.pmod("mix_hash", "buckets"))
    sums = rows.groupBy("mix_source", "bucket").agg(F.sum("mix_chars").alias("chars"))
    before = Window.partitionBy("mix_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = checkpointed(sums.select("mix_source", "bucket", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("mix_source", "bucket").orderBy("mix_hash", names[key]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("ends", F.sum("mix_chars").over(within)).join(starts, ["mix_source", "bucket"])
    offset = F.col("start") + F.col("ends") - F.col("mix_chars")
    placed = placed.withColumn("mix_block", F.floor(offset / F.lit(block_chars)).cast("long")).withColumn(
        "mix_offset", offset).withColumn("turn", (F.col("mix_block") % F.col("parts")).cast("int"))
    slot = F.floor(F.col("mix_block") / F.col("parts")) * period + F.col("slot")
    return placed.join(F.broadcast(slots), ["mix_source", "turn"]).select(
        *[F.col(a).alias(c) for c, a in names.items() if c not in ("mix_block", "mix_slot", "mix_offset")],
        "mix_block", slot.cast("long").alias("mix_slot"), "mix_offset")
