"""Quartile digests of texts, and each text compared with an edited form and with its neighbour.

Every three neighbouring bytes of a text are hashed into one of 256 buckets.
The digest holds, per bucket, the quartile of its count, and the text's length
on a log scale. Two digests are compared by the sum of their bucket
differences, bounded so that likeness lies between 0 and 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartdex.llm.text_arrays import byte_chunks
from chartdex.session import ship_package

BUCKETS = 256
#: Mean bucket difference, in quartiles, from which two texts count as unlike.
UNLIKE = 1.0
#: Keys that part the key order into ranges: per shuffle partition, and sampled for each of them.
RANGES_PER_PARTITION, SAMPLED_PER_RANGE = 4, 20
_TABLES = np.random.default_rng(20).permuted(np.tile(np.arange(BUCKETS, dtype=np.uint8), (3, 1)), axis=1)


def digests(texts: pa.Array) -> list[str]:
    """One digest per text: two hex digits for the length, then 128 for the quartiles of four buckets a byte."""
    out = []
    for _, data, offsets in byte_chunks(texts):
        codes = (_TABLES[0][data[:-2]] ^ _TABLES[1][data[1:-1]] ^ _TABLES[2][data[2:]]) if len(data) > 2 else data[:0]
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            counts = np.bincount(codes[a:max(a, b - 2)], minlength=BUCKETS)
            ordered = np.sort(counts)
            marks = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
            quarter = (counts[:, None] > marks).sum(axis=1).astype(np.uint8).reshape(-1, 4)
            packed = quarter[:, 0] << 6 | quarter[:, 1] << 4 | quarter[:, 2] << 2 | quarter[:, 3]
            length = min(255, int(8 * np.log2(1 + b - a)))
            out.append(f"{length:02x}{packed.tobytes().hex()}")
    return out


def likeness(first: list[str], second: list[str]) -> np.ndarray:
    """1 for equal digests, falling to 0 as buckets and lengths differ."""
    if not first:
        return np.zeros(0)
    raw = [np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), -1).astype(np.int16) for x in (first, second)]
    length = np.abs(raw[0][:, 0] - raw[1][:, 0]) / 64
    apart = sum(np.abs((raw[0][:, 1:] >> s & 3) - (raw[1][:, 1:] >> s & 3)).sum(axis=1) for s in (6, 4, 2, 0))
    return np.clip(1 - apart / (UNLIKE * BUCKETS) - length, 0, 1)


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _range_ends(keys: DataFrame) -> np.ndarray:
    """Keys that end the ranges, the largest key last: a bounded sample, thinned evenly."""
    spark = keys.sparkSession
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = keys.agg(F.count(F.lit(1)), F.max("doc_id")).first()
    share = min(1.0, ranges * SAMPLED_PER_RANGE / max(known[0], 1))
    some = keys.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).toPandas()["doc_id"]
    ordered = np.unique(some.to_numpy(np.int64))
    ends = ordered[np.linspace(0, len(ordered) - 1, min(ranges, len(ordered))).astype(int)] if len(ordered) else ordered
    return np.unique(np.append(ends, known[1])).astype(np.int64) if known[0] else ends


def neighbour_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digest every text, its edited form and the next text, by descending key; after the last comes the first.

    Null texts count as empty. Texts of fewer than three bytes have equal
    buckets. Keys are whole numbers; rows of equal keys follow each other by
    text. Rows are dealt by key range. The first row of each range also goes to
    the range before it, so every row meets its successor without a global sort
    in one task.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where(
        "doc_id is not null")
    ends = _range_ends(rows.select("doc_id"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            at = np.searchsorted(ends, ids)
            heads = np.flatnonzero(ends[at] == ids)
            own = pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(np.zeros(len(ids), np.int32)),
                                              *batch.columns, pa.array(digests(batch.column(1)), pa.string())], names)
            yield own
            if len(heads):
                copy = own.take(pa.array(heads))
                before = ((at[heads] + 1) % len(ends)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(np.ones(len(heads), np.int32)),
                                                  *copy.columns[2:]], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far: range, whether it is a copy, key, text, digest
        for batch in batches:
            pairs = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0] == row[0] and not held[1]:
                    pairs.append((held, row))
                held = row
            texts = [edited_text(a[3], b[3]) for a, b in pairs]
            own, following, edited = [a[4] for a, _ in pairs], [b[4] for _, b in pairs], digests(pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays([
                pa.array([a[2] for a, _ in pairs], pa.int64()), pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()), pa.array(own, pa.string()),
                pa.array(edited, pa.string()), pa.array(likeness(own, edited)), pa.array(likeness(own, following))], out)

    names = ["range", "copy", "doc_id", "text", "digest"]
    out = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    dealt = rows.mapInArrow(deal, "range int, copy int, doc_id long, text string, digest string")
    return dealt.repartition("range").sortWithinPartitions("range", "copy", F.desc("doc_id"), "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
