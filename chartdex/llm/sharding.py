"""Dealing rows over shards by a weighted hash tree of regions, racks and shards.

A row descends the tree from the top. At each level every child draws a number
from the hash of the row's key and the child's name, divided by the child's
weight, and the smallest draw wins. A draw depends on nothing else, so a changed
weight moves rows only into or out of that child. All draws are column
expressions; no data is exchanged to find a shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartdex.functions.ranking import ordered_position
from chartdex.sinks.writers import write_table

#: Shards of the first layout: so many racks in a region, and so many shards in a rack.
RACKS, RACK_SHARDS, LAID_OUT = 2, 4, 16


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. Only shards have a number; other nodes weigh as much as their shards."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(shards: int, weights: dict[int, float] | None = None) -> Node:
    """The tree of the shards 0 to ``shards`` - 1, each of weight 1 unless ``weights`` says otherwise.

    The first 16 fill regions of two racks of four. Every later shard opens a
    region of its own, so it takes rows from all others and none moves between these.
    """
    def leaf(i: int) -> Node:
        return Node(f"shard {i}", shard=i, own_weight=(weights or {}).get(i, 1.0))

    laid = [leaf(i) for i in range(min(shards, LAID_OUT))]
    racks = [Node(f"rack {i // RACK_SHARDS}", tuple(laid[i:i + RACK_SHARDS])) for i in range(0, len(laid), RACK_SHARDS)]
    regions = [Node(f"region {i // RACKS}", tuple(racks[i:i + RACKS])) for i in range(0, len(racks), RACKS)]
    added = [Node(f"region of shard {i}", (Node(f"rack of shard {i}", (leaf(i),)),)) for i in range(LAID_OUT, shards)]
    return Node("all", (*regions, *added))


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw; the smallest of several falls on each node with a chance in proportion to its weight."""
    share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(share) / F.lit(float(node.weight))


def with_shard(rows: DataFrame, tree: Node, key: str = "doc_id", out: str = "shard") -> DataFrame:
    """Add the number of the shard that each row's key falls on.

    All leaves of ``tree`` lie at one depth. Nodes without weight get no rows; a
    tree without any weight is an error. Rows of equal keys share a shard, as do all rows without a key.
    """
    if tree.weight <= 0:
        raise ValueError("no shard has a weight")
    level, columns = [tree], rows.columns
    reached = F.lit(0)  # the place, within its level, of the node that a row has come to
    while level[0].children:
        choice, below = F.lit(None).cast("int"), []
        for place, node in enumerate(level):
            draws = [F.struct(_draw(F.col(key), c), F.lit(len(below) + i).alias("place")) for i, c in enumerate(node.children) if c.weight > 0]
            if draws:
                choice = F.when(reached == place, F.array_min(F.array(*draws))["place"]).otherwise(choice)
            below += node.children
        rows = rows.withColumn(f"_{out}_place_{below[0].name}", choice)
        reached, level = F.col(f"`_{out}_place_{below[0].name}`"), below
    return rows.select(*[F.col(f"`{c}`") for c in columns if c != out], F.array(*[F.lit(n.shard) for n in level])[reached].alias(out))


def shard_listing(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: size in bytes plus one, checksum, shard, place in the shard, and the shard if there were one more.

    A missing text counts as empty. Places start at 0 and follow the key.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("doc_id"), (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"), F.lit("key").alias("law"))
    dealt = with_shard(with_shard(rows, shard_tree(shards)), shard_tree(shards + 1), out="grown_shard")
    placed = ordered_position(dealt, ["shard"], [F.col("doc_id").asc_nulls_first(), F.col("text_crc32").asc()], "slot", kind="long")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, tree: Node, key: str = "doc_id") -> str:
    """Store the documents as Parquet with one folder per shard, named ``shard=<number>``."""
    return write_table(with_shard(docs, tree, key), path, partition_by=["shard"])
