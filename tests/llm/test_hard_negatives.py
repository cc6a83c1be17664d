"""Mined negatives against a loop over all rows, and packed products against plain ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartdex.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int, home string"


def brute(rows, every):
    kept = {}
    for key, vector, label, _ in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept.setdefault(key, (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for a, (label, v) in kept.items():
        if a % every:
            continue
        scores = {k: sum(x * y for x, y in zip(v, w, strict=False)) for k, (_, w) in kept.items()}
        order = sorted(kept, key=lambda k: (-scores[k], k))
        for p in [k for k in order if kept[k][0] == label and k != a][:5]:
            fits = [k for k in order if kept[k][0] != label and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            out |= {(a, p, n, k, scores[p], scores[k]) for n, k in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_equals_a_loop_with_ties_and_odd_rows(spark, monkeypatch, size):
    monkeypatch.setattr(mining, "LEAST_ROWS", 40)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) * size for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.4) * size for x in centres[i % 4]], i % 4 if i % 5 else (i + 1) % 4, "x") for i in range(200)]
    rows += [(200 + i, rows[i][1], rows[i][2], "x") for i in range(60)]  # equal vectors
    rows += [(300, None, 1, "x"), (301, [1.0, None], 1, "x"), (302, [1.0, float("nan")], 1, "x"), (303, [float("-inf")], 1, "x"),
             (304, [1.0], None, "x"), (None, [1.0], 1, "x"), (310, [], 2, "x"), (320, [size, size], 2, "x"), (320, [size, size], 2, "x")]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = brute(rows, 10)
    assert len(want) > 100
    got = [(r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"], r["positive_score"], r["negative_score"]) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want


def test_no_rows_give_no_rows(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("top", [1, 3, 400, 2**20, 2**25, 2**30])
def test_packed_products_are_exact(top):
    rng = np.random.default_rng(top)
    for low in (-top, 0):
        a, c = rng.integers(low, top + 1, (7, 5)), rng.integers(low, top + 1, (33, 5))
        assert (mining.packed_products(a.astype(float), c.astype(float)) == a @ c.T).all()


def test_products_beyond_the_long_range_stop_at_its_end():
    assert mining.packed_products(np.array([[1e30], [-1e30]]), np.array([[1e30]])).tolist() == [[2**63 - 1], [1 - 2**63]]
