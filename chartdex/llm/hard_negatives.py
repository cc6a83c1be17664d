"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Components become whole numbers, so every score is exact. Scores come from
packed products: the components of several candidates are made non-negative
and put side by side into the fields of one wide number. Each component of an
anchor is multiplied once with that number, and the finished sums are taken
apart again.

Rows are dealt into blocks of bounded size, and each block is searched for the
anchors of each block. Only the best few rows of a block leave its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartdex.llm.corpus import checkpointed
from chartdex.session import ship_package

#: Rows of a block: as many as give each shuffle partition one block, within these bounds.
LEAST_ROWS, MOST_ROWS = 2048, 65_536
#: Scores held at once in a task.
HELD_SCORES = 1 << 21
#: Doubles hold whole numbers of this many bits exactly. Wider sums use Python integers of so many fields.
DOUBLE_BITS, WIDE_FIELDS = 53, 16
LONG = np.iinfo(np.int64)

BLOCK_SCHEMA = "block int, ids array<long>, labels array<long>, kind string, cells binary"
BLOCK_COLUMNS = ["ids", "labels", "kind", "cells"]
_to_int = np.frompyfunc(int, 1, 1)


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers; one beyond the long range counts as its end."""
    dims = anchors.shape[1]
    bias_a, bias_c = (int(x.min(initial=0)) for x in (anchors, candidates))
    top_a, top_c = (int(x.max(initial=0)) - bias for x, bias in ((anchors, bias_a), (candidates, bias_c)))
    width = max(1, (dims * top_a * top_c).bit_length())
    fields, exact = DOUBLE_BITS // width, max(width, top_a.bit_length(), top_c.bit_length()) > DOUBLE_BITS
    if exact:
        anchors, candidates, fields = _to_int(anchors), _to_int(candidates), WIDE_FIELDS
    a, c = anchors - bias_a, candidates - bias_c
    n = -(-len(c) // fields)  # numbers that hold all candidates: the first n in the lowest field, the next n above, ...
    packed = np.zeros((n, dims), c.dtype)
    for f in range(fields):
        part = c[f * n:(f + 1) * n]
        packed[:len(part)] += part * (1 << width * f)
    kind = object if exact else np.int64
    sums = a.dot(packed.T).astype(kind)
    scores = np.concatenate([sums >> width * f & (1 << width) - 1 for f in range(fields)], axis=1)[:, :len(c)]
    scores += bias_a * c.sum(axis=1).astype(kind) + (bias_c * a.sum(axis=1).astype(kind) + dims * bias_a * bias_c)[:, None]
    return np.clip(scores, LONG.min + 1, LONG.max).astype(np.int64) if exact else scores


def _blocks(rows: DataFrame, size: int, scale: int) -> tuple[DataFrame, int]:
    """The rows dealt into blocks of about ``size``, one row per block, and the number of blocks."""
    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, labels = (table.column(i).to_numpy() for i in (1, 2))
        vectors = table.column(3).combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        cells = np.zeros((len(ids), max(1, lengths.max())))
        cells[np.arange(cells.shape[1]) < lengths[:, None]] = np.nan_to_num(np.floor(scale * vectors.flatten().to_numpy()))
        unique = len(np.unique(ids)) == len(ids)
        order = np.argsort(ids) if unique else np.lexsort((*cells.T[::-1], labels, ids))
        order = order[np.concatenate(([True], np.diff(ids[order]) != 0))]
        cells = cells[order]
        kind = next((k for k in ("<i2", "<i4") if np.abs(cells).max() <= np.iinfo(k).max), "<f8")
        return pa.table([table.column(0)[:1], pa.array([ids[order]]), pa.array([labels[order]]), pa.array([kind]),
                         pa.array([cells.astype(kind).tobytes()], pa.binary())], ["block", *BLOCK_COLUMNS])

    count = max(1, -(-rows.count() // size))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block"), "id", "label", "vector")
    return checkpointed(dealt.groupBy("block").applyInArrow(build, BLOCK_SCHEMA)), count


def _unpacked(ids: pa.Scalar, labels: pa.Scalar, kind: pa.Scalar, cells: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (x.values.to_numpy() for x in (ids, labels))
    return ids, labels, np.frombuffer(cells.as_buffer(), kind.as_py()).reshape(len(ids), -1).astype(float)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    dims = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, dims - x.shape[1]))) for x in (a, b))


def _best(scores: np.ndarray, wanted: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` highest wanted scores of each row; ties go to the first column."""
    left, rows, found = np.where(wanted, scores, LONG.min), np.arange(len(scores)), []
    for _ in range(count):
        at = left.argmax(axis=1)
        there = left[rows, at] != LONG.min
        found.append((rows[there], at[there]))
        left[rows, at] = LONG.min
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """That percentage of whole scores, rounded down, without overflow."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _positives(pairs: DataFrame, count: int) -> DataFrame:
    """The best rows of the anchor's label, for each pair of an anchor block and a candidate block."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, *row in zip(*batch.columns, strict=True):
                (ids, labels, cells), (others, other_labels, other_cells) = _unpacked(*row[:4]), _unpacked(*row[4:])
                cells, other_cells = _same_width(cells, other_cells)
                step = max(1, HELD_SCORES // len(others))
                for i in range(0, len(ids), step):
                    some = slice(i, i + step)
                    scores = packed_products(cells[some], other_cells)
                    wanted = (labels[some, None] == other_labels) & (ids[some, None] != others)
                    r, c = _best(scores, wanted, count)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(r), home.as_py(), np.int32)), pa.array(ids[some][r]),
                                                      pa.array(others[c]), pa.array(scores[r, c])], names)

    names = ["home", "anchor_id", "positive_id", "positive_score"]
    return pairs.mapInArrow(build, "home int, anchor_id long, positive_id long, positive_score long")


def _negatives(pairs: DataFrame, count: int, least: int, most: int) -> DataFrame:
    """The best rows of other labels within each positive's range, for each pair of blocks."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, *row in zip(*batch.columns, strict=True):
                (ids, labels, cells), (others, other_labels, other_cells) = _unpacked(*row[:4]), _unpacked(*row[4:])
                cells, other_cells = _same_width(cells, other_cells)
                anchor, positive, high = (x.to_numpy() for x in asked.values.flatten())
                at = np.searchsorted(ids, anchor)
                step = max(1, HELD_SCORES // len(others))
                for i in range(0, len(at), step):
                    some, top = at[i:i + step], high[i:i + step]
                    scores = packed_products(cells[some], other_cells)
                    wanted = ((labels[some, None] != other_labels) & (scores <= _percent(top, most)[:, None])
                              & (scores >= -_percent(-top, least)[:, None]))
                    r, c = _best(scores, wanted, count)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                        anchor[i:i + step][r], positive[i:i + step][r], others[c], top[r], scores[r, c])], names)

    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    return pairs.mapInArrow(build, ", ".join(f"{n} long" for n in names))


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a range of the positive's score.

    ``anchors`` is a condition on the rows. Components are scaled and rounded
    down. Positives are the other rows of the anchor's label with the highest
    scores; negatives have another label and ``least`` to ``most`` percent of
    the positive's score. Ties go to the smaller key.

    Keys and labels are whole numbers. Rows without a key, label or vector, or
    with a missing or non-finite component, take no part; a shorter vector
    counts as filled up with zeros; of rows with equal keys one takes part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"), anchors.alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                      & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    size = min(MOST_ROWS, max(LEAST_ROWS, rows.count() // int(spark.conf.get("spark.sql.shuffle.partitions"))))
    blocks, n_blocks = _blocks(rows, size, scale)
    homes, _ = _blocks(rows.where("asked"), size, scale)
    own = [f"own_{c}" for c in BLOCK_COLUMNS]
    homes = homes.select(F.col("block").alias("home"), *[F.col(c).alias(n) for c, n in zip(BLOCK_COLUMNS, own, strict=True)])

    def pairs(anchor_blocks: DataFrame, first: str) -> DataFrame:
        """Each anchor block beside each candidate block; every candidate block is a partition, as its work outweighs its size."""
        sent = anchor_blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        joined = sent.repartition(n_blocks, "block").join(blocks.repartition(n_blocks, "block"), "block")
        return joined.select(first, *own, *BLOCK_COLUMNS)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = _positives(pairs(homes, "home"), positives).withColumn("n", F.row_number().over(best)).where(
        F.col("n") <= positives)
    asked = checkpointed(chosen.groupBy("home").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("asked")))
    found = _negatives(pairs(homes.join(asked, "home"), "asked"), negatives, least, most)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
