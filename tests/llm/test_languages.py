"""Forward-backward against a sum over all labellings, held-out accuracy, and odd texts."""

from __future__ import annotations

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from chartdex.llm.languages import posteriors, train_tagger, with_language


def test_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    evidence, change = rng.random((9, 3)) + 0.1, rng.random((3, 3)) + 0.1
    start, length = np.array([0, 5]), np.array([5, 4])
    pairs = np.zeros((3, 3))
    found = posteriors(evidence, change, start, length, pairs)
    want, want_pairs = np.zeros((9, 3)), np.zeros((3, 3))
    for s, n in zip(start, length, strict=True):
        weight = {p: np.prod([evidence[s + i, k] for i, k in enumerate(p)]) * np.prod([change[a, b] for a, b in itertools.pairwise(p)])
                  for p in itertools.product(range(3), repeat=int(n))}
        total = sum(weight.values())
        for p, w in weight.items():
            for i, k in enumerate(p):
                want[s + i, k] += w / total
            for a, b in itertools.pairwise(p):
                want_pairs[a, b] += w / total
    assert np.allclose(found, want) and np.allclose(pairs, want_pairs)


def test_held_out_accuracy_mixed_and_odd_texts(spark, data_dir, documents):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    tagger = train_tagger(docs.where(~fold))
    held = with_language(docs.where(fold), tagger).join(docs, "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in held) >= 0.98 * len(held)
    text = {lang: docs.where((F.col("lang") == lang) & (F.length("text") > 1500)).orderBy("doc_id").first()["text"][:700] for lang in ("en", "de")}
    odd = documents([None, "", " \n ", "12 34 + !", text["en"] + " " + text["de"], (text["de"] + " ") * 500, "\x02\x03 \x03"])
    out = {r["doc_id"]: r for r in with_language(odd, tagger).collect()}
    assert [out[i]["lang_pred"] for i in (0, 1, 2, 3, 6)] == ["und"] * 5
    assert out[4]["n_languages"] == 2 and out[5]["lang_pred"] == "de" and 0.9 < out[5]["score"] <= 1
    assert with_language(documents([]), tagger).count() == 0


def test_without_labels_every_text_is_unknown(documents):
    docs = documents(["some text"], lang=None)
    assert [r["lang_pred"] for r in with_language(docs, train_tagger(docs)).collect()] == ["und"]
