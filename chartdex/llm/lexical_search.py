"""The best documents for each search item, ranked by weighted matching terms.

Within a batch of documents, bitmaps group an item's documents by the mask of
terms that they match. A mask's greatest possible score is the sum of its
terms' greatest contributions. Masks are evaluated from the greatest such score
down, until none left can reach the documents already found.

Terms are runs of ASCII letters, digits and all non-ASCII characters, with A-Z
in lower case. They are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartdex.llm.corpus import checkpointed
from chartdex.llm.text_arrays import U64, byte_chunks, word_hashes
from chartdex.session import ship_package

TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Items are searched in groups of about this many terms, which bounds what is sent to every task. Each group reads the documents anew.
TERMS_AT_ONCE = 200_000


@dataclass(frozen=True)
class Items:
    """Search items: their ids, the sorted hashes of all their terms, and each item's places among these."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]


@dataclass(frozen=True)
class Statistics:
    """Documents with terms, terms of all documents, and the whole-number weight of each term."""

    documents: int
    length: int
    weights: np.ndarray


def _term_table(items: DataFrame, key: str, text: str) -> DataFrame:
    """The distinct (item_id, term) pairs."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_chunks(batch.column(1)):
                hashes, starts = word_hashes(data, offsets, TERM_BYTES)
                at = first + np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(hashes.view(np.int64))], ["item_id", "term"])

    return items.select(F.col(key).cast("long"), text).mapInArrow(build, "item_id long, term long").distinct()


def _groups(table: DataFrame) -> Iterator[Items]:
    """The items in groups of bounded size."""
    count = -(-table.count() // TERMS_AT_ONCE)
    for group in range(count):
        rows = table.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == group).groupBy("item_id").agg(F.collect_list("term")).collect()
        vocabulary = np.unique(np.array([t for r in rows for t in r[1]], np.int64).view(U64))
        yield Items([r[0] for r in rows], vocabulary, [np.searchsorted(vocabulary, np.array(r[1], np.int64).view(U64)) for r in rows])


def _matches(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms per text; then the texts' matches as (term, text, occurrences), sorted by term and text."""
    lengths, found, rows = [], [], len(texts)
    for first, data, offsets in byte_chunks(texts):
        hashes, starts = word_hashes(data, offsets, TERM_BYTES)
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        text = first + np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
        lengths.append(np.diff(starts))
        found.append((at * rows + text)[vocabulary[at] == hashes])
    pairs, times = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
    return np.concatenate([*lengths, np.zeros(0, np.int64)]), pairs // max(rows, 1), pairs % max(rows, 1), times


def _statistics(docs: DataFrame, held) -> Statistics:
    """Counts over all documents, added up in each task first; one row per term of the group comes back."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = held.value.vocabulary
        counts = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            lengths, term, _, _ = _matches(batch.column(1), vocabulary)
            counts[:-2] += np.bincount(term, minlength=len(vocabulary))
            counts[-2:] += (np.count_nonzero(lengths), lengths.sum())
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["place", "n"])

    counts = np.zeros(len(held.value.vocabulary) + 2, np.int64)
    for place, n in docs.mapInArrow(build, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        counts[place] = n
    documents, length = (int(n) for n in counts[-2:])
    return Statistics(documents, length, np.floor(1000 * np.log((2 * documents + 2) / (2 * counts[:-2] + 1))).astype(np.int64))


def _mask_groups(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For bitmaps of documents (bytes of terms x documents): one document of each distinct mask, and each document's mask."""
    padded = np.zeros((masks.shape[1], -(-len(masks) // 8) * 8), np.uint8)
    padded[:, :len(masks)] = masks.T
    mask = np.zeros(len(padded), np.int64)
    for part in padded.view(U64).T:
        part = np.unique(part, return_inverse=True)[1]
        _, one, mask = np.unique(mask * (part.max() + 1) + part, return_index=True, return_inverse=True)
    return one, mask


def best_by_masks(slices: list[tuple[np.ndarray, np.ndarray]], rows: int, count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores that hold all of the ``count`` best rows that score at least ``floor``.

    ``slices`` has for each term the rows that match it and what each gains by it.
    """
    masks = np.zeros((-(-len(slices) // 8), rows), np.uint8)
    for k, (at, _) in enumerate(slices):
        masks[k >> 3, at] |= np.uint8(128 >> (k & 7))
    one, mask = _mask_groups(masks)
    present = np.unpackbits(masks[:, one], axis=0)[:len(slices)]
    most = np.array([gain.max(initial=0) for _, gain in slices]) @ present  # greatest possible score of each mask
    order = np.argsort(-most, kind="stable")
    turn = np.empty(len(order), np.int64)
    turn[order] = np.arange(len(order))
    turn, sizes = turn[mask], np.cumsum(np.bincount(mask)[order])
    at, gain = (np.concatenate(x) for x in zip(*slices, strict=True))
    found, scores, done, aim = [], [], 0, count
    floor = max(floor, 1)
    while done < len(order) and most[order[done]] >= floor:
        upto = min(len(order), int(np.searchsorted(sizes, aim)) + 1)
        upto = min(upto, int(np.searchsorted(-most[order], -floor, "right")))
        now = (turn[at] >= done) & (turn[at] < upto)
        total = np.bincount(at[now], gain[now], rows).astype(np.int64)  # sums stay exact in doubles
        found.append(np.flatnonzero(total >= floor))
        scores.append(total[found[-1]])
        held = np.concatenate(scores)
        if len(held) >= count:
            floor = max(floor, int(np.partition(held, -count)[-count]))
        done, aim = upto, 2 * int(sizes[upto - 1])
    return (np.concatenate(found), np.concatenate(scores)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _best_of_tasks(docs: DataFrame, held, stats: Statistics, count: int) -> DataFrame:
    """The best ``count`` documents for each item within each task."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = held.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items.ids)  # keys and scores, best first
        for batch in batches:
            keys = batch.column(0).to_numpy()
            lengths, term, text, times = _matches(batch.column(1), items.vocabulary)
            long = 50 + 50 * lengths * stats.documents // max(stats.length, 1)
            gain = stats.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * long[text]))
            starts = np.searchsorted(term, np.arange(len(items.vocabulary) + 1))
            for i, terms in enumerate(items.terms):
                slices = [(text[a:b], gain[a:b]) for a, b in zip(starts[terms], starts[terms + 1], strict=True) if a < b]
                if not slices:
                    continue
                floor = int(best[i][1][-1]) if len(best[i][1]) == count else 0
                at, scores = best_by_masks(slices, len(keys), count, floor)
                ids, scores = np.concatenate((best[i][0], keys[at])), np.concatenate((best[i][1], scores))
                first = np.lexsort((ids, -scores))[:count]
                best[i] = (ids[first], scores[first])
        for item, (ids, scores) in zip(items.ids, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], names)

    names = ["item_id", "doc_id", "score"]
    return docs.mapInArrow(build, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, count: int = 50, key: str = "doc_id", text: str = "text",
                     item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per item its ``count`` best documents: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A term counts more the fewer documents hold it, the more often it occurs in
    the document, and the shorter the document is. Documents without a common term are left out; equal scores are ordered by key.
    Rows of one item id are one item with the terms of all its texts. Keys are
    whole numbers; documents without one take no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for group in _groups(checkpointed(_term_table(items, item_key, item_text))):
        held = spark.sparkContext.broadcast(group)
        found = found.union(_best_of_tasks(docs, held, _statistics(docs, held), count))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
