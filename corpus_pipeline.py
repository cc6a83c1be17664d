"""Stored documents to a mixed training corpus.

Five stages, each over all that the one before it kept: drop texts of unknown
language, keep one document of each group of near copies, drop documents that
hold benchmark items, mask personal data, and put the sources in mixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.llm.contamination import contained_items
from chartdex.llm.corpus import SHINGLE_WORDS, read_corpus, staged
from chartdex.llm.languages import UNKNOWN, train_tagger, with_language
from chartdex.llm.mixing import mixed_order
from chartdex.llm.personal_data import redacted, with_personal_spans
from chartdex.llm.similar_documents import similar_groups

#: A text is in known languages from this mean probability of one language on, or from this mean of its
#: words' highest probabilities, which is higher because words of an unknown language have a highest one too.
LEAST_LANGUAGE_SCORE, LEAST_CERTAINTY = 0.4, 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no learned language; fill in a missing language.

    A text may mix any number of known languages. Where no document names its language, none can be learned,
    and all documents with letters stay as they are.
    """
    tagger = train_tagger(docs)
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = with_language(docs.select(F.struct(*docs.columns).alias("_row")), tagger, key="_row", text="_row.text")
    known = (F.col("score") >= LEAST_LANGUAGE_SCORE) | (F.col("certainty") >= LEAST_CERTAINTY)
    kept = found.where((F.col("lang_pred") != UNKNOWN) & known)
    return kept.select(*[F.coalesce("_row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"_row.{c}").alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = similar_groups(docs)
    copies = staged(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    An item of fewer than five words is an everyday phrase in a longer text, so it only counts where it is the whole document.
    """
    found = contained_items(docs, read_corpus(spark, sf_dir, "benchmark"))
    telling = (F.col("item_words") >= SHINGLE_WORDS) | (F.col("item_words") == F.col("doc_words"))
    leaks = staged(found.where(telling).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    masked = with_personal_spans(docs, out="_spans").withColumn("text", redacted(F.col("text"), F.col("_spans")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the reading order that brings the sources to their target weights."""
    return mixed_order(docs)


STAGES = [
    ("known language", known_language),
    ("one of each group", one_of_each_group),
    ("without benchmark", without_benchmark),
    ("without personal data", without_personal_data),
    ("mixed sources", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read back before the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
