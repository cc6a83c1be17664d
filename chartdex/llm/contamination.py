"""Benchmark items inside documents: a min-hash containment search, confirmed by exact shingle containment.

An item is held by a document when at least ``threshold`` of its distinct
shingles occur there. Then the document holds at least one of the item's
``floor((1 - threshold) * n) + 1`` smallest shingle hashes, whatever its own
length, so those minima are a complete search sketch. Items are partitioned by
size. An item of fewer than five words is searched by runs of its own length.
Each part has its own bound on the minima, and a document too short to hold
the items of a part is not looked up there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chartdex.functions.ranking import join_back
from chartdex.llm.corpus import SHINGLE_WORDS, staged, with_shingles, words

PAIR = ["doc_id", "doc_hash", "item_id", "item_hash"]


def item_sketches(items: DataFrame, threshold: float, key: str = "item_id", text: str = "text") -> DataFrame:
    """One row per item and distinct shingle: its hash, whether it is one of the item's minima, and the item's sizes."""
    named = items.select(F.col(key).alias("item_id"), F.col(text).alias("text"), F.xxhash64(text).alias("item_hash"))
    sets = with_shingles(named, "text", "runs").select(
        "item_id", "item_hash", F.size(words(F.col("text"))).alias("n_words"), F.array_sort(F.array_distinct("runs")).alias("item_set"))
    sets = sets.where(F.col("n_words") > 0).distinct().withColumn("n_item", F.size("item_set"))
    keep = F.floor(F.col("n_item") * F.lit(1 - threshold) + F.lit(1e-9)) + 1
    return sets.select("item_id", "item_hash", "n_words", "n_item", F.least("n_words", F.lit(SHINGLE_WORDS)).alias("run_words"),
                       F.floor(F.log2("n_item")).alias("size_group"), F.posexplode("item_set").alias("place", "hash")
                       ).withColumn("is_minimum", F.col("place") < keep)


def _highest_hash(parts: list[Row], n_runs: Column) -> Column:
    """The highest hash that a document of so many runs has to look up; null where it is too short for every part."""
    bounds = [F.when(n_runs >= p["fewest"], F.lit(p["bound"])) for p in parts]
    return F.greatest(*bounds) if len(bounds) > 1 else bounds[0]


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.75,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(document, item) pairs with the share of the item's shingles that the document holds.

    ``item_words`` and ``doc_words`` are the lengths of both. Null and empty
    texts and items hold nothing. An item of fewer than five words is one
    shingle, found wherever a document has these words in a row. Repeated rows
    give one pair, and different texts under one key are searched one by one.
    """
    sketches = staged(item_sketches(items, threshold), "item-sketches")
    need = F.ceil(F.min("n_item") * F.lit(threshold) - F.lit(1e-9))
    # One row per run length and power of two.
    parts = sketches.where("is_minimum").groupBy("run_words", "size_group").agg(F.max("hash").alias("bound"), need.alias("fewest")).collect()
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("doc_hash"))
    lengths = sorted({p["run_words"] for p in parts}) or [SHINGLE_WORDS]

    def hashes(rows: DataFrame, length: int, *kept: str) -> DataFrame:
        # explode() would add a filter on the array's size, which Spark evaluates by building every array twice.
        return with_shingles(rows, "text", "runs", length).select(
            "doc_id", "doc_hash", *kept, F.size("runs").alias("n_runs"), F.explode_outer("runs").alias("hash"))

    looked_up = [hashes(texts, n).where(F.col("hash") <= _highest_hash([p for p in parts if p["run_words"] == n], F.col("n_runs")))
                 for n in lengths if parts]
    minima = sketches.where("is_minimum").select("hash", "item_id", "item_hash")
    searched = reduce(DataFrame.unionAll, looked_up) if parts else hashes(texts.limit(0), SHINGLE_WORDS)
    pairs = staged(searched.join(minima, "hash").select(*PAIR).distinct(), "item-candidates")

    # Only the candidates' shingles are compared in full, one row each, so no set of a long text is copied per item.
    candidates = join_back(texts, pairs.select("doc_id", "doc_hash").distinct(), ["doc_id", "doc_hash"], "inner").distinct()
    candidates = candidates.withColumn("doc_words", F.size(words(F.col("text"))))
    held = reduce(DataFrame.unionAll, [hashes(candidates, n, "doc_words") for n in lengths]).drop("n_runs").distinct()
    wanted = join_back(pairs, sketches.select("item_id", "item_hash", "n_words", "n_item", "hash"), ["item_id", "item_hash"], "inner")
    found = join_back(wanted, held, ["doc_id", "doc_hash", "hash"], "inner").groupBy(*PAIR, "n_item", "n_words", "doc_words").agg(
        F.count(F.lit(1)).alias("n_held"))
    return (found.where(F.col("n_held") >= F.col("n_item") * F.lit(threshold))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(F.col("n_held") / F.col("n_item"), "n_item", "n_held", "n_words", "doc_words")).alias("best"))
            .select("doc_id", "item_id", F.col("best.n_item").cast("long").alias("n_item"), F.col("best.n_held").alias("n_held"),
                    (F.col("best.n_held") / F.col("best.n_item")).alias("containment"),
                    F.col("best.n_words").alias("item_words"), F.col("best.doc_words").alias("doc_words")))
