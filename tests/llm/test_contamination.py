"""Containment of items against a brute-force count of shared word runs."""

from __future__ import annotations

import os
import random

from chartdex.llm.contamination import contained_items


def runs(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_pairs_equal_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    items = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    sets = {r["doc_id"]: runs(r["text"]) for r in docs.collect()}
    want = {(d, r["item_id"]) for r in items.collect() for d, s in sets.items()
            if runs(r["text"]) and len(runs(r["text"]) & s) >= 0.75 * len(runs(r["text"]))}
    assert want
    assert {(r["doc_id"], r["item_id"]) for r in contained_items(docs, items).collect()} == want


def test_short_items_are_found_inside_documents(spark, documents):
    docs = documents(["one two three four five six", "Two three", "two, three", "three two one", None])
    items = spark.createDataFrame([(1, "two three"), (2, "SIX"), (3, "one two three four five"), (4, "four five six seven")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["item_words"], r["doc_words"]) for r in contained_items(docs, items).collect()}
    assert found == {(0, 1): (2, 6), (1, 1): (2, 2), (0, 2): (1, 6), (0, 3): (5, 6)}


def test_random_texts_of_all_lengths_equal_brute_force(spark, documents):
    rng = random.Random(5)
    sources = [[rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)] for n in (3, 12, 40, 400, 3000)]
    texts = [" ".join(w) for w in sources] + [" ".join(rng.choice(sources)[rng.randrange(9):]) for _ in range(20)]
    passages = [(i, " ".join(s[at:at + n])) for i, (s, at, n) in enumerate(
        (rng.choice(sources), rng.randrange(9), rng.choice((2, 4, 5, 6, 9, 30, 350, 2000))) for _ in range(40))]
    changed = [(100 + i, t.replace("ax", "q", 2)) for i, t in passages]

    def held(item, text):
        w, n = text.split(), min(5, len(item.split()))
        v = item.split()
        want = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)}
        return bool(v) and len(want & {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}) >= 0.75 * len(want)

    want = {(d, i) for i, item in passages + changed for d, t in enumerate(texts) if held(item, t)}
    found = contained_items(documents(texts), spark.createDataFrame(passages + changed, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == sorted(want)


def test_odd_rows(spark, documents):
    passage = " ".join(f"w{i}" for i in range(24))
    docs = documents([None, "", passage, "x " * 30000 + passage.upper() + " y" * 10, passage.replace("w12", "zz"), "two words"])
    items = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "two words"), (1, passage)],
                                  "item_id long, text string")
    found = contained_items(docs.withColumn("item_id", docs["doc_id"]), items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(2, 1), (3, 1), (4, 1), (5, 4)}
    assert found.count() == 4
    assert contained_items(documents([]), items).count() == 0
    assert contained_items(docs, items.limit(0)).count() == 0
