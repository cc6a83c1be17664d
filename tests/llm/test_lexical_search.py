"""Ranked documents against a loop over all documents, on stored and made-up texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartdex.llm import lexical_search as search


def terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def brute(docs, items, count):
    counted = {k: Counter(terms(t)) for k, t in docs.items()}
    n_docs, length = sum(bool(c) for c in counted.values()), sum(c.total() for c in counted.values())
    held = Counter(t for c in counted.values() for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, wanted in asked.items():
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in wanted}
        scores = []
        for k, c in counted.items():
            m = 50 + 50 * c.total() * n_docs // length if length else 0
            scores.append((-sum(weights[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c), k))
        out |= {(item, n, k, -s) for n, (s, k) in enumerate(sorted(x for x in scores if x[0] < 0)[:count], 1)}
    return out


def result(df):
    return [(r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 700)  # several groups of items
    docs, items = (spark.read.parquet(os.path.join(data_dir, folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    found = result(search.ranked_documents(docs, items))
    want = brute({r["doc_id"]: r["text"] for r in docs.collect()}, [(r["item_id"], r["text"]) for r in items.collect()], 50)
    assert len(found) == len(want) and set(found) == want


def test_ties_long_items_and_odd_rows(spark, documents):
    texts = [None, "", " .,;", "A1 b", "a1 B b", "é É", "É", "x " * 30_000, *["same words here"] * 60, "one two three four"]
    texts += [f"w{i} w{i + 1} w{i % 7} tail" for i in range(300)]
    items = [(1, "same"), (2, "É"), (3, None), (4, ""), (5, " ".join(f"w{i}" for i in range(200))), (6, "a1. B"), (7, "nowhere"),
             (8, "tail x"), (8, "here"), (None, "two")]
    docs = documents(texts).withColumn("score", F.lit("x"))
    for count in (3, 50):
        found = result(search.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), count))
        want = brute(dict(enumerate(texts)), items, count)
        assert len(found) == len(want) and set(found) == want


def test_empty_tables_give_no_rows(spark, documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.ranked_documents(documents([]), items).count() == 0
    assert search.ranked_documents(documents(["word"]), items.limit(0)).count() == 0
