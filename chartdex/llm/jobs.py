"""Jobs over a folder of stored tables; each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartdex.llm.contamination import contained_items
from chartdex.llm.corpus import read_corpus
from chartdex.llm.fingerprints import neighbour_fingerprints
from chartdex.llm.languages import train_tagger, with_language
from chartdex.llm.lexical_search import ranked_documents
from chartdex.llm.licences import licence_notices, train_notices
from chartdex.llm.mixing import mixed_order
from chartdex.llm.pages import main_texts
from chartdex.llm.personal_data import span_report
from chartdex.llm.quality import train_quality, with_quality
from chartdex.llm.sharding import shard_listing
from chartdex.llm.similar_documents import similar_groups

#: Documents that score this much count as good.
GOOD_SCORE = 0.7


def held_out() -> Column:
    """Whether a document is in the quarter, chosen by a checksum of its id, that is kept out of all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents, by paragraph."""
    docs = read_corpus(spark, root, "documents")
    return licence_notices(docs, train_notices(docs))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_corpus(spark, root, "documents")
    tagger = train_tagger(docs.where(~held_out()))
    return with_language(docs, tagger).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "n_languages")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their shingles."""
    return similar_groups(read_corpus(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    return main_texts(read_corpus(spark, root, "pages"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document, its edited form, and how like they are."""
    return neighbour_fingerprints(read_corpus(spark, root, "documents"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return span_report(read_corpus(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The reading order that interleaves the documents' sources."""
    return mixed_order(read_corpus(spark, root, "documents")).select("doc_id", "source", "mix_block", "mix_slot", "mix_offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labels of the documents that are not held out."""
    docs, labels = read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels")
    scored = with_quality(docs, train_quality(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_documents(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, and its place there."""
    return shard_listing(read_corpus(spark, root, "documents"))
