"""The weighted hash tree: shares, movement, places and stored shards."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartdex.llm.sharding import shard_listing, shard_tree, with_shard, write_shards


def shards(spark, tree, n=20_000):
    return {r["doc_id"]: r["shard"] for r in with_shard(spark.range(n).withColumnRenamed("id", "doc_id"), tree).collect()}


def test_shares_follow_the_weights_and_only_new_shards_gain(spark):
    plain = shards(spark, shard_tree(16))
    assert set(plain.values()) == set(range(16))
    assert all(abs(n - 1250) < 200 for n in Counter(plain.values()).values())
    before = plain
    for count in (17, 18):
        after = shards(spark, shard_tree(count))
        moved = {after[k] for k in before if after[k] != before[k]}
        assert moved == {count - 1}
        before = after
    heavy = shards(spark, shard_tree(16, {3: 3.0, 5: 0.0}))
    counts = Counter(heavy.values())
    assert 5 not in counts and abs(counts[3] / counts[2] - 3) < 0.5


def test_a_changed_weight_moves_no_rows_within_other_regions(spark):
    before, after = shards(spark, shard_tree(16)), shards(spark, shard_tree(16, {12: 2.0}))
    moved = [(before[k], after[k]) for k in before if before[k] != after[k]]
    assert moved and all(b >= 8 for _, b in moved)


def test_listing_of_odd_rows(documents):
    texts = ["", None, "é", "a", "a", "long " * 50_000, *["t"] * 500]
    docs = documents(texts).withColumn("shard", F.lit("x"))
    found = {r["doc_id"]: r for r in shard_listing(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (found[i]["size"], found[i]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert found[i]["grown_shard"] in (found[i]["shard"], 16)
    for shard in range(16):
        assert [r["slot"] for _, r in sorted(found.items()) if r["shard"] == shard] == list(range(sum(r["shard"] == shard for r in found.values())))
    assert shard_listing(documents([])).count() == 0


def test_stored_shards_hold_every_row_once(spark, documents, out_dir):
    docs = documents([f"text {i}" for i in range(100)])
    path = write_shards(docs, os.path.join(out_dir, "shards"), shard_tree(4))
    stored = spark.read.parquet(path)
    assert sorted(r["doc_id"] for r in stored.collect()) == list(range(100))
    assert {r["shard"] for r in stored.select("shard").distinct().collect()} == {0, 1, 2, 3}


def test_a_tree_without_weight_is_an_error(spark):
    with pytest.raises(ValueError):
        with_shard(spark.range(1), shard_tree(2, {0: 0.0, 1: 0.0}), key="id")
