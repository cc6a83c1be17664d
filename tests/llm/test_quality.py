"""Held-out accuracy, and the compiled expression against a plain evaluation of the rules."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from chartdex.llm.quality import STATISTICS, RuleModel, _holds, fit_rules, train_quality, with_quality, with_statistics


def test_held_out_accuracy_and_plain_evaluation(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_quality(docs, labels.where(~fold))
    held = docs.join(labels.where(fold), "doc_id")
    rows = with_quality(held, model).join(held.select("doc_id", "quality"), "doc_id").collect()
    right = sum((r["score"] >= 0.7) == (r["quality"] == 1) for r in rows) / len(rows)
    print("held-out accuracy", right, len(model.rules))
    assert right >= 0.97
    some = with_statistics(docs.limit(50)).toPandas()
    x = some[list(STATISTICS)].to_numpy(float)
    total = model.intercept + sum(w * _holds(x, r) for r, w in zip(model.rules, model.weights, strict=True))
    want = dict(zip(some["doc_id"], 1 / (1 + np.exp(-total)), strict=True))
    got = {r["doc_id"]: r["score"] for r in with_quality(docs.where(F.col("doc_id").isin([int(k) for k in want])), model).collect()}
    assert all(abs(got[k] - v) < 1e-9 for k, v in want.items())


def test_repetition_counts_wherever_it_stands(documents):
    fresh, again = " ".join(f"w{i}" for i in range(200)), " ".join(["again"] * 200)
    docs = documents([fresh, f"{fresh} {again}", f"{again} {fresh}", f"{fresh} {fresh} x x"])
    found = [r["run_words"] for r in with_statistics(docs).orderBy("doc_id").collect()]
    assert np.allclose(found, [1, 201 / 400, 201 / 400, 401 / 402])


def test_odd_texts_and_one_class(documents):
    docs = documents([None, "", " ", "word", "x" * 100000, "a b " * 50000])
    model = fit_rules(np.zeros((5, len(STATISTICS))), np.ones(5))
    assert isinstance(model, RuleModel) and not model.rules
    assert all(0 < r["score"] < 1 for r in with_quality(docs, model).collect())
    assert with_statistics(docs).where(" or ".join(f"{s} is null or isnan({s})" for s in STATISTICS)).count() == 0
    assert with_quality(documents([]), model).count() == 0
