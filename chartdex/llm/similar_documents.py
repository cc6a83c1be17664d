"""Groups of documents whose sets of five-word shingles overlap by a Jaccard share.

Two sets that reach the share have many shingles in common, so in one global
order (rare shingles first) the first few of each set, its prefix, must meet.
Small sets are light: they post every pair of shingles from a slightly longer
prefix, keys that hardly ever meet by chance. Large sets are heavy: they post
single shingles, and the inverted lists of these are scanned. The size that
parts the two comes from the estimated cost of both ways.

Only connections matter, so a list is not expanded into pairs: each member is
compared with the list's hub, the member with the fewest rarer shingles.
Members outside the list's largest component are then compared with the list's
other members. Near copies stand together in many lists, so a pair counts only
in the first of these. Unrelated documents meet in lists by chance, and such pairs
grow with the square of the corpus, so short sketches of both sets part them
before any text is fetched. Every remaining comparison counts shared shingles exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartdex.llm.components import connected_components
from chartdex.llm.corpus import staged
from chartdex.llm.text_arrays import U64, mix, shingle_sets
from chartdex.session import ship_package

#: So many of the most frequent shingles are ordered last. This only steers the cost: any order gives the same links.
COMMON_SHINGLES = 200_000
#: Lists of common shingles are dealt over this many parts, each with a hub of its own.
LIST_PARTS = 16
#: Lists are made in so many turns by key, as the entries of all at once would take the most disk of all steps.
KEY_TURNS = 2
#: Sets up to this size may be light.
LIGHT_LIMIT = 40
#: A pair is skipped in a list when the two share one of so many lists before it.
LISTS_BACK = 6
#: Each set keeps one byte of its smallest hash in each of so many ranges. Sets that link agree in three quarters
#: of them on average; that they agree in fewer than two is as unlikely as a collision of 64-bit hashes.
MARKS, LEAST_MARKS = 32, 2
#: Parity bits, in words of 64, that the members of a list carry, so that the list only yields pairs that may link.
FOLDED_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """Link when ``100 * intersection >= percent * union``."""

    percent: int = 75

    def least_overlap(self, n: int) -> int:
        """Shingles that a set of size ``n`` shares with any partner."""
        return -(-self.percent * n // 100)

    def links(self, shared: int, n: int, m: int) -> bool:
        return 100 * shared >= self.percent * (n + m - shared)

    def may_differ(self, apart: int, n: int, m: int) -> bool:
        """Whether linked sets of sizes n and m can have ``apart`` shingles that only one of them holds."""
        return (100 + self.percent) * apart <= (100 - self.percent) * (n + m)

    def folds_may_link(self, one: str, other: str, n: str, m: str) -> str:
        """The same test in SQL, for the folded bits of two sets."""
        apart = " + ".join(f"bit_count({one}[{k}] ^ {other}[{k}])" for k in range(FOLDED_WORDS))
        return f"{100 + self.percent} * ({apart}) <= {100 - self.percent} * ({n} + {m})"


def marks(shingles: np.ndarray) -> bytes:
    """One byte of the smallest hash in each of ``MARKS`` equal ranges; 0 for a range without any."""
    step = (1 << 64) // MARKS
    at = np.searchsorted(shingles, np.arange(MARKS, dtype=U64) * U64(step))
    held = at < np.append(at[1:], len(shingles))
    return np.where(held, np.append(shingles, U64(0))[at], U64(0)).astype(np.uint8).tobytes()


def parity(shingles: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of shingles fell on them, at least two bits per shingle.

    Two sets differ in at least as many shingles as their bits do.
    """
    bits = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    fell = np.bincount((shingles & U64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((fell & 1).astype(np.uint8), bitorder="little").tobytes()


def folded(shingles: np.ndarray) -> np.ndarray:
    """The same bits for a set of any size, in ``FOLDED_WORDS`` words."""
    bits = 64 * FOLDED_WORDS
    fell = np.bincount((shingles & U64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((fell & 1).astype(np.uint8), bitorder="little").view(np.int64)


def least_apart(one: bytes, other: bytes) -> int:
    """The bits in which two parities differ; the longer one is folded to the shorter one's length."""
    x, y = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    n = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, n), axis=0) for v in (x, y))
    return int(np.unpackbits(x ^ y).sum())


def _prefix(n: int, rule: Rule, together: int) -> int:
    return n - rule.least_overlap(n) + together


def light_boundary(sizes: dict[int, int], list_length: float, rule: Rule) -> int:
    """The largest light size at the least total cost: keys posted, plus list entries scanned for single shingles."""
    def cost(limit: int) -> float:
        total = 0.0
        for n, count in sizes.items():
            p = _prefix(n, rule, 1)
            if n <= limit:
                total += count * (p + 1) * p / 2
            if n >= rule.least_overlap(limit + 1):
                total += count * p * (1 + list_length)
        return total

    return min(range(2, LIGHT_LIMIT + 1), key=lambda limit: (cost(limit), limit))


def _posted(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, limit: int,
            rule: Rule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, positions, whether a key may be common) that a set posts."""
    n = len(shingles)
    if n < 3:  # such a set links only with an equal one
        return np.zeros(0, U64), np.zeros(0, np.int32), np.zeros(0, bool)
    rank = np.zeros(n, np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rank = np.where(common[at] == shingles, counts[at], 0)
    order = np.lexsort((shingles, rank))
    ordered, often = shingles[order], rank[order] > 0
    keys, places, hot = [], [], []
    if n <= limit:
        p = _prefix(n, rule, 2)
        i, j = np.triu_indices(p, 1)
        keys.append(mix(ordered[i] * U64(3) + mix(ordered[j])))
        places.append(i)
        hot.append(often[i] & often[j])
    if n >= rule.least_overlap(limit + 1):
        p = _prefix(n, rule, 1)
        keys.append(ordered[:p])
        places.append(np.arange(p))
        hot.append(often[:p])
    return np.concatenate(keys), np.concatenate(places).astype(np.int32), np.concatenate(hot)


def _set_table(docs: DataFrame, common: np.ndarray, counts: np.ndarray, limit: int, rule: Rule) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast((common, counts))  # at most COMMON_SHINGLES entries

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, keys, places, hot, brief, odd, folds = [], [], [], [], [], [], [], [], []
            for s in shingle_sets(batch.column(1)):
                sizes.append(len(s))
                first.append(s.sum(dtype=U64))
                second.append(np.bitwise_xor.reduce(mix(s + U64(1))) if len(s) else U64(0))
                k, p, h = _posted(s, *held.value, limit, rule)
                keys.append(k)
                places.append(p)
                hot.append(h)
                brief.append(marks(s))
                odd.append(parity(s))
                folds.append(folded(s))
            ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            flat = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((keys, U64), (places, np.int32), (hot, bool))]
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.view(np.int64) if x.dtype == U64 else x)) for x in flat]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(first, U64).view(np.int64)),
                 pa.array(np.array(second, U64).view(np.int64)), *lists, pa.array(brief, pa.binary()), pa.array(odd, pa.binary()),
                 pa.array(folds, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "sum_id", "xor_id", "keys", "places", "hot", "marks", "parity", "folded"])

    return docs.mapInArrow(build, "doc_id long, n_shingles long, sum_id long, xor_id long, keys array<long>, "
                                  "places array<int>, hot array<boolean>, marks binary, parity binary, folded array<long>")


def repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values that occur more than once, with their counts; sorts ``values`` in place to save memory."""
    values.sort()
    again = np.concatenate(([False], values[1:] == values[:-1], [False]))
    first, last = np.flatnonzero(~again[:-1] & again[1:]), np.flatnonzero(again[:-1] & ~again[1:])
    return values[first], last - first + 1


def _common_shingles(docs: DataFrame, rule: Rule) -> tuple[np.ndarray, np.ndarray, int]:
    """The most frequent shingles of all documents with their counts, and the light boundary.

    A shingle that a batch of documents holds once is not counted there: most are held once in the whole corpus.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1)))
            lengths = [min(len(s), LIGHT_LIMIT + 1) for s in sets]
            held = np.concatenate([*sets, np.zeros(0, U64)])
            del sets
            values, n = repeated(held)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n), pa.nulls(len(n), pa.int32())],
                                             ["shingle", "n", "size"])
            sizes, n = np.unique(lengths, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(n), pa.int64()), pa.array(n.astype(np.int64)),
                                              pa.array(sizes.astype(np.int32))], ["shingle", "n", "size"])

    counts = staged(docs.mapInArrow(counted, "shingle long, n long, size int").groupBy("shingle", "size").agg(
        F.sum("n").alias("n")).where("n > 2 or size is not null"), "shingle-counts")
    sizes = {r["size"]: r["n"] for r in counts.where("size > 2").collect()}  # at most LIGHT_LIMIT + 1 rows
    top = counts.where("size is null").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas()
    values, n = top["shingle"].to_numpy(np.int64).view(U64), top["n"].to_numpy(np.int64)
    order = np.argsort(values)
    length = float(n.mean()) if len(n) else 0.0
    return values[order], n[order], light_boundary(sizes, length, rule)


LIST_SCHEMA = ("key long, part int, node long, size int, place int, hub long, hub_size int, hub_place int")


def _hubs(entries: DataFrame) -> DataFrame:
    """Give every list entry the list's hub; entries alone in their list are left out unless it has other parts."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None  # the running list: key, part, hub, size, place
        held = None  # a first entry that waits for a second
        for batch in batches:
            key, part, node, size, place = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            if not len(key):
                continue
            new = np.concatenate(([True], (key[1:] != key[:-1]) | (part[1:] != part[:-1])))
            if last and (key[0], part[0]) == last[:2]:
                new[0] = False
            begin = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            cols = [np.where(begin >= 0, x[begin], last[k] if last else 0).astype(x.dtype)
                    for k, x in ((2, node), (3, size), (4, place))]
            rows = [np.concatenate(([h], x)) if held is not None else x
                    for h, x in zip(held or [0] * 8, (key, part, node, size, place, *cols), strict=True)]
            fresh = np.concatenate(([True], new)) if held is not None else new
            alone = fresh & np.concatenate((fresh[1:], [False])) & (rows[1] == 0)
            last = (key[-1], part[-1], *(c[-1] for c in cols))
            waits = fresh[-1]
            held = [x[-1] for x in rows] if waits else None
            keep = ~alone
            keep[-1] &= not waits
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in rows], LIST_NAMES)
        if held is not None and held[1] != 0:
            yield pa.RecordBatch.from_arrays([pa.array(np.array([x])) for x in held], LIST_NAMES)

    dealt = entries.select("key", "part", "node", "size", "place").repartition("key", "part")
    return dealt.sortWithinPartitions("key", "part", "place", "size", "node").mapInArrow(build, LIST_SCHEMA)


LIST_NAMES = [x.split()[0] for x in LIST_SCHEMA.split(", ")]


def _may_link(rule: Rule, n: str, place: str, m: str, other: str) -> str:
    """Whether sets of sizes n and m can link when their first common shingles stand at these places."""
    return f"{100 + rule.percent} * least({n} - {place}, {m} - {other}) >= {rule.percent} * ({n} + {m})"


def _passing(pairs: DataFrame, rows: DataFrame, columns: list[str], keep: Callable[..., Iterable[bool]]) -> DataFrame:
    """The pairs (a, b) that pass ``keep``, which gets the columns of all a, then those of all b."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(keep(*batch.columns[2:]), pa.bool_()))

    both = pairs
    for side in ("a", "b"):
        both = both.join(rows.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    values = [f"{c}_{side}" for side in ("a", "b") for c in columns]
    return both.select("a", "b", *values).mapInArrow(build, "a long, b long").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets reach the share; texts are only fetched for pairs whose sketches are alike."""
    def alike(a: pa.Array, b: pa.Array) -> np.ndarray:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(-1, MARKS) for v in (a, b))
        return (x == y).sum(axis=1) >= LEAST_MARKS

    def near(n: pa.Array, a: pa.Array, m: pa.Array, b: pa.Array) -> list[bool]:
        return [rule.may_differ(least_apart(x, y), i, j) for i, x, j, y in zip(*(v.to_pylist() for v in (n, a, m, b)), strict=True)]

    def same(a: pa.Array, b: pa.Array) -> list[bool]:
        return [rule.links(len(np.intersect1d(s, t, assume_unique=True)), len(s), len(t))
                for s, t in zip(shingle_sets(a), shingle_sets(b), strict=True)]

    likely = staged(_passing(pairs, sets, ["marks"], alike), "alike-pairs")
    likely = staged(_passing(likely, sets, ["n_shingles", "parity"], near), "near-pairs")
    ids = staged(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    return _passing(likely, docs.join(ids, "doc_id", "left_semi"), ["text"], same)


def _open_pairs(lists: DataFrame, groups: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """Pairs of different components that meet in a list and may link.

    The hub of an undivided list has been compared with all its members, so it stays out,
    and most lists that unrelated documents share by chance hold nobody else but one.

    A set's lists have an order, by place and key. The first list that two sets
    share brings them together; a later one is skipped when both have the same
    list shortly before it, so nothing is lost.
    """
    rest = lists.where("part > 0 or node <> hub")
    placed = rest.select("key", "node", "size", "place").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    own = Window.partitionBy("node").orderBy("place", "key").rowsBetween(-LISTS_BACK, -1)
    ordered = placed.join(mixed.select("key"), "key").withColumn("before", F.collect_list("key").over(own))
    open_lists = staged(ordered.join(sets.select(F.col("doc_id").alias("node"), "folded"), "node"), "open-lists")
    largest = open_lists.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "root"))["root"].alias("main"))
    outside = open_lists.join(largest, "key").where("root <> main").select("key", *[F.col(c).alias(n) for c, n in (
        ("node", "a"), ("size", "n"), ("place", "p"), ("root", "r"), ("before", "met"), ("folded", "bits"))])
    near = F.expr(_may_link(rule, "n", "p", "size", "place")) & F.expr(rule.folds_may_link("bits", "folded", "n", "size"))
    first = (F.col("r") != F.col("root")) & near & ~F.arrays_overlap("met", "before")
    return outside.join(open_lists, "key").where(first).select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def similar_groups(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest key reachable by links.

    Texts without words have no shingles and link with nothing. Equal sets are
    one node from the start, so any number of copies costs one comparison at most.
    Keys are whole numbers and name one text each. ``percent`` is at least 67, from where
    sets of one or two shingles link only with equal ones.
    """
    if not 67 <= percent <= 100:
        raise ValueError(f"percent must lie between 67 and 100, not {percent}")
    ship_package(docs.sparkSession)
    rule = Rule(percent)
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = staged(_set_table(docs, *_common_shingles(docs, rule), rule), "shingle-keys")
    same = ["sum_id", "xor_id", "n_shingles"]
    nodes = staged(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")), "distinct-sets")
    # The keys are the bulk of the data, so it is the few later copies that are looked up: their ids can be broadcast.
    large = sets.where("n_shingles > 2 and doc_id is not null")
    copies = staged(large.select("doc_id").join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_anti"), "later-copies")
    first = large.join(copies, "doc_id", "left_anti")
    posted = first.select("doc_id", "n_shingles", F.explode(F.arrays_zip("keys", "places", "hot")).alias("k"))
    entries = posted.select(
        F.col("k.keys").alias("key"), F.col("doc_id").alias("node"), F.col("n_shingles").cast("int").alias("size"),
        F.col("k.places").alias("place"),
        F.when(F.col("k.hot"), 1 + F.pmod(F.xxhash64("doc_id"), F.lit(LIST_PARTS))).otherwise(0).cast("int").alias("part"))
    turns = [entries.where(F.pmod("key", F.lit(KEY_TURNS)) == k) for k in range(KEY_TURNS)]
    lists = reduce(DataFrame.unionByName, [staged(_hubs(turn), "shared-lists") for turn in turns])
    heads = lists.where("part > 0 and node = hub").withColumn("part", F.lit(0))
    tops = _hubs(heads)
    stars = lists.where("node <> hub").unionByName(tops.where("node <> hub"))
    pairs = staged(stars.where(_may_link(rule, "size", "place", "hub_size", "hub_place")).select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(), "hub-pairs")
    links = staged(_linked(pairs, sets, docs, rule), "links")
    groups = connected_components(links)

    more = staged(_open_pairs(lists, groups, sets, rule).join(pairs, ["a", "b"], "left_anti"), "open-pairs")
    if not more.isEmpty():
        groups = connected_components(links.union(_linked(more, sets, docs, rule)))

    found = sets.select("doc_id", *same).join(nodes, same, "left").join(groups, "node", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("root", "node", "doc_id").alias("component_id"))
