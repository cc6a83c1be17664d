"""All stages over stored and odd documents."""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_the_others(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    out = corpus_pipeline.run(spark, root)
    assert set(docs.columns) <= set(out.columns)
    rows = out.collect()
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    assert not any("@mail" in r["text"] for r in rows)


POLISH = ("wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw są oni obdarzeni rozumem i "
          "sumieniem i powinni postępować wobec innych w duchu braterstwa")


def test_texts_in_several_known_languages_stay_and_unknown_ones_go(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).where(F.length("text") > 1500)
    one_each = docs.groupBy("lang").agg(F.min_by(F.substring("text", 1, 700), "doc_id").alias("t")).orderBy("lang").collect()
    mixed = " ".join(r["t"] for r in one_each if r["lang"])
    added = spark.createDataFrame([(-1, mixed), (-2, POLISH)], "doc_id long, text string")
    kept = corpus_pipeline.known_language(spark, docs.unionByName(added, allowMissingColumns=True), data_dir)
    assert len(one_each) >= 3 and [r["doc_id"] for r in kept.where("doc_id < 0").collect()] == [-1]


def test_without_any_known_language_all_documents_with_letters_stay(spark, data_dir, documents):
    docs = documents(["some text", None, "", "12 + 3", "Ünï"], lang=None)
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, data_dir).collect()) == [0, 4]


def test_an_empty_table_passes_through(spark, data_dir, documents):
    root = os.path.join(data_dir, "sf0.001")
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.count() == 0
