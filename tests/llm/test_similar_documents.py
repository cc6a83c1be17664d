"""Groups against a comparison of all pairs, on stored and made-up texts."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc

import numpy as np

from chartdex.llm import similar_documents
from chartdex.llm.corpus import staged
from chartdex.llm.similar_documents import (
    FOLDED_WORDS,
    LEAST_MARKS,
    MARKS,
    Rule,
    folded,
    least_apart,
    light_boundary,
    marks,
    parity,
    repeated,
    similar_groups,
)


def runs(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(texts):
    sets = {k: runs(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_stored_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    assert result(similar_groups(docs)) == brute({r["doc_id"]: r["text"] for r in docs.collect()})


def test_near_copies_of_all_sizes_and_odd_rows(documents):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "two words", "Two\twords", "é a b c d", "É a b c d"]
    for n in (8, 9, 12, 20, 45, 150):
        base = [f"v{rng.randrange(10**6)}" for _ in range(n)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy[rng.randrange(2):]))
    texts.append("long " * 50000)
    docs = documents(texts)
    assert result(similar_groups(docs.withColumn("node", docs["doc_id"]))) == brute(dict(enumerate(texts)))


def test_an_empty_table_gives_no_rows(documents):
    assert similar_groups(documents([])).count() == 0


def test_the_boundary_follows_the_cost():
    sizes = dict.fromkeys(range(3, 41), 10)
    assert light_boundary(sizes, 0.0, Rule()) < light_boundary(sizes, 1000.0, Rule())


def test_sketches_keep_linked_sets_and_part_unrelated_ones():
    rng = np.random.default_rng(3)
    rule = Rule()
    for n in (3, 7, 40, 300, 5000):
        one = np.unique(rng.integers(0, 2**64, n, np.uint64))
        fresh = np.unique(rng.integers(0, 2**64, n, np.uint64))
        near = np.unique(np.concatenate((one[n // 8:], fresh[:n // 100])))
        assert len(marks(one)) == MARKS
        assert sum(x == y for x, y in zip(marks(one), marks(near), strict=True)) >= LEAST_MARKS
        assert least_apart(parity(one), parity(near)) <= len(np.setxor1d(one, near))
        assert rule.may_differ(len(np.setxor1d(one, near)), len(one), len(near))
        assert not rule.may_differ(least_apart(parity(one), parity(fresh)), len(one), len(fresh))


def test_chance_meetings_fetch_no_texts(documents, monkeypatch):
    rng = random.Random(8)
    phrase = "five words that all share"
    texts = [" ".join(f"u{rng.randrange(10**9)}" for _ in range(60)) + f" {phrase} " +
             " ".join(f"u{rng.randrange(10**9)}" for _ in range(60)) for _ in range(60)]  # made-up words
    kept = {}

    def noted(df, label):
        kept.setdefault(label, 0)
        out = staged(df, label)
        kept[label] += out.count()
        return out

    monkeypatch.setattr(similar_documents, "staged", noted)
    monkeypatch.setattr(similar_documents, "COMMON_SHINGLES", 0)
    found = result(similar_groups(documents(texts)))
    assert all(k == component for k, (_, component) in found.items())
    assert kept["hub-pairs"] + kept["open-pairs"] > 0
    assert kept["near-pairs"] == 0


def test_common_shingles_are_counted_in_all_documents(documents):
    texts = ["the same five words here"] * 30_000 + ["another run of five words"] * 3
    common, counts, _ = similar_documents._common_shingles(documents(texts).repartition(1), Rule())
    assert sorted(counts) == [3, 30_000]


def test_folded_bits_differ_in_no_more_places_than_the_sets():
    rng = np.random.default_rng(4)
    for n in (1, 3, 40, 300, 5000):
        one = np.unique(rng.integers(0, 2**64, n, np.uint64))
        near = np.unique(np.concatenate((one[n // 8:], rng.integers(0, 2**64, n // 100, np.uint64))))
        apart = sum(int(x).bit_count() for x in folded(one).view(np.uint64) ^ folded(near).view(np.uint64))
        assert len(folded(one)) == FOLDED_WORDS
        assert apart <= len(np.setxor1d(one, near))


def test_versions_just_too_different_make_few_pairs(documents, monkeypatch):
    rng = random.Random(9)
    base = [f"v{k}" for k in range(150)]
    texts = []
    for _ in range(120):  # made-up versions of one text, each with four words replaced
        version = list(base)
        for k in rng.sample(range(150), 4):
            version[k] = f"e{rng.randrange(10**9)}"
        texts.append(" ".join(version))
    made = []

    def noted(df, label):
        out = staged(df, label)
        if label == "open-pairs":
            made.append(out.count())
        return out

    monkeypatch.setattr(similar_documents, "staged", noted)
    assert result(similar_groups(documents(texts))) == brute(dict(enumerate(texts)))
    assert made[0] < 5 * len(texts)


def test_repeated_values_are_counted_in_little_memory():
    values = np.random.default_rng(6).integers(0, 10**6, 10**6, np.uint64)
    distinct, counts = np.unique(values, return_counts=True)
    tracemalloc.start()
    found, n = repeated(values)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == distinct[counts > 1].tolist()
    assert n.tolist() == counts[counts > 1].tolist()
    assert most < 2 * values.nbytes
    assert [x.tolist() for x in repeated(np.zeros(0, np.uint64))] == [[], []]


def test_a_staged_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before = shuffled()
    assert staged(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count(), "counts").count() == 7
    until = time.time() + 20
    while (left := {x for x in shuffled() - before if x.endswith(".data")}) and time.time() < until:
        time.sleep(0.2)
    assert len(left) <= 1  # of the count above
