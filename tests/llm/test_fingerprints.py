"""Edited texts against a plain loop, and the behaviour of digests."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa

from chartdex.llm.fingerprints import digests, likeness, neighbour_fingerprints


def expected(texts):
    order = sorted(texts, reverse=True)
    out = {}
    for i, k in enumerate(order):
        t, following = texts[k] or "", texts[order[(i + 1) % len(order)]] or ""
        half = len(t) // 2
        edited = (t[:-half] if half else t) + following[:half]
        out[k] = (len(t), hashlib.sha256(edited.encode()).hexdigest())
    return out


def test_every_document_meets_its_successor(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = neighbour_fingerprints(docs.repartition(7)).collect()
    assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in rows} == expected({r["doc_id"]: r["text"] for r in docs.collect()})
    assert len(rows) == docs.count()
    assert all(0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1 for r in rows)
    long = [r for r in rows if r["n_chars"] > 2000]
    assert sum(r["near_edited"] for r in long) > sum(r["near_next"] for r in long)


def test_odd_rows(documents):
    texts = [None, "", "a", "é😀", "same text", "same text", "word " * 40000]
    rows = neighbour_fingerprints(documents(texts)).collect()
    assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in rows} == expected(dict(enumerate(texts)))
    prints = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert prints[4] == prints[5] and prints[0] == prints[1]
    assert neighbour_fingerprints(documents([])).count() == 0
    assert neighbour_fingerprints(documents(["only one"])).count() == 1


def test_likeness_falls_with_the_edited_share():
    text = " ".join(str(i * 7919 % 10007) for i in range(800))
    other = " ".join(str(i * 104729 % 99991) for i in range(800))
    own, near, far = digests(pa.array([text, text[:-100] + other[:100], other]))
    assert likeness([own], [own])[0] == 1 > likeness([own], [near])[0] > likeness([own], [far])[0]
