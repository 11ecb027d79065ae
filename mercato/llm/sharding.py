"""Cut documents into shards of equal size along what is known about them.

A k-d tree splits all documents at a weighted median of the dimension in which they differ
most, then each half again, until every leaf holds the bytes of one shard.  Each median is
found by counting: one pass sums the bytes in 4096 ranges, the next looks only into the range
that holds the median.  Only the cuts reach the driver, one for each node of the tree.  As a
document's way through the tree follows from its own values, no join is needed to place it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from mercato.llm.storage import stored

# Bytes that each document takes besides its text.
ROW_BYTES = 8
# A place along a dimension: 20 bits of its value, then 43 bits of the text's hash.
_VALUE_BITS, _HASH_BITS = 20, 43
# Each pass over the documents divides the range of a cut into up to 2^12 parts.
_STEP = 12
# Share of a shard by which a cut may miss the median, and by which copies may stay together.
_MISS, _COPIES = 0.001, 0.01
_BUCKET_BYTES = 128 << 20


def text_bytes(text: Column) -> Column:
    """What a document takes in a shard; NULL counts as an empty text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint")


def text_dimensions(text: Column) -> list[Column]:
    """Length on a logarithmic scale, and the share of bytes beyond one for each character."""
    size, length = F.octet_length(text), F.length(text)
    return [F.log2(size + F.lit(1)), (size - length) / F.greatest(size, F.lit(1))]


@dataclass
class _Node:
    """A node of the tree; rows of an inner node from (key, salt) on go to its second child.

    ``goal`` to ``high`` describe the search for the median.
    """

    shards: int
    first_shard: int
    child: int
    axis: int = 0
    key: int = (1 << 63) - 1
    salt: int = 0
    goal: float = 0
    miss: float = 0
    copies: float = 0
    by_salt: bool = False
    low: int = 0
    high: int = -1

    @property
    def open(self) -> bool:
        return self.low <= self.high

    @property
    def shift(self) -> int:
        """How many low bits the parts of the range from ``low`` to ``high`` span."""
        return max(0, (self.high - self.low).bit_length() - _STEP)

    def narrow(self, part: int, below: int, weight: int, low: int, high: int) -> None:
        """Go on from ``low`` to ``high``, the part that holds the median, or cut at its nearer end."""
        self.goal -= below
        if low == high and weight > self.copies and not self.by_salt:
            self.key, self.by_salt, self.low, self.high = low, True, 0, (1 << 63) - 1
        elif low < high and weight > self.miss:
            self.low, self.high = low, high
        else:
            cut = high + 1 if 2 * self.goal > weight else low
            self.key, self.salt = (self.key, cut) if self.by_salt else (cut, 0)
            self.low, self.high = 0, -1


def _listed(values: list[int]) -> Column:
    """A constant array; as text it costs one call however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _of(values: list[int], node: Column) -> Column:
    return F.get(_listed(values), node)


def _descend(nodes: list[_Node], node: Column) -> Column:
    """The child of ``node`` that a row belongs to; a leaf stays."""
    key = F.get("keys", _of([n.axis for n in nodes], node).cast("int"))
    cut = _of([n.key for n in nodes], node)
    right = (key > cut) | ((key == cut) & (F.col("salt") >= _of([n.salt for n in nodes], node)))
    return (_of([n.child for n in nodes], node) + right.cast("int")).cast("int")


def _find_cuts(points: DataFrame, axes: range, nodes: list[_Node], shard_bytes: float) -> None:
    """Cut the nodes that hold ``points`` at their weighted medians; a leaf stays whole."""
    ends = [f(F.get("keys", F.lit(a))).alias(f"{name}{a}") for a in axes
            for name, f in (("low", F.min), ("high", F.max))]
    for row in points.groupBy("node").agg(F.sum("bytes").alias("total"), F.max("bytes").alias("most"),
                                          *ends).collect():
        node = nodes[row.node]
        if node.shards > 1:
            width = {a: (row[f"high{a}"] >> _HASH_BITS) - (row[f"low{a}"] >> _HASH_BITS) for a in axes}
            widest = max(width, key=width.get)
            node.goal = row.total * (node.shards // 2) / node.shards
            node.miss, node.copies = _MISS * shard_bytes, max(_COPIES * shard_bytes, row.most)
            node.axis, node.low, node.high = widest, row[f"low{widest}"], row[f"high{widest}"]
    at = F.col("node")
    while any(n.open for n in nodes):
        key = F.get("keys", _of([n.axis for n in nodes], at).cast("int"))
        by_salt = _of([int(n.by_salt) for n in nodes], at) == 1
        searched = points.where(_of([int(n.open) for n in nodes], at) == 1).select(
            "node", "bytes", F.when(by_salt, F.col("salt")).otherwise(key).alias("value"),
            (~by_salt | (key == _of([n.key for n in nodes], at))).alias("alike"),
            *[_of([getattr(n, name) for n in nodes], at).alias(name) for name in ("low", "high", "shift")])
        sums = (searched.where("alike and value between low and high")
                .groupBy("node", F.expr("shiftright(value - low, cast(shift as int))").alias("part"))
                .agg(F.sum("bytes").alias("weight"), F.min("value").alias("low"), F.max("value").alias("high")))
        upto = F.sum("weight").over(Window.partitionBy("node").orderBy("part"))
        goal = _of([math.floor(n.goal) for n in nodes], at)
        crossed = (sums.withColumn("upto", upto).where(F.col("upto") > goal).groupBy("node")
                   .agg(F.min(F.struct("part", F.expr("upto - weight").alias("below"), "weight", "low", "high")).alias("at")))
        for node, found in crossed.collect():
            nodes[node].narrow(*found)


@dataclass
class ShardTree:
    """Cuts that place documents into ``shards`` shards of nearly equal size."""

    shards: int
    shard_bytes: float
    scales: list[tuple[float, float]]
    nodes: list[_Node] = field(default_factory=list)
    depth: int = 0

    def points(self, docs: DataFrame, size: Column, dimensions: list[Column], text: Column,
               row_id: Column, *others: Column) -> DataFrame:
        """``others`` of each document with its places along all dimensions, size and salt."""
        digest = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - _HASH_BITS)
        keys = []
        for value, (low, high) in zip(dimensions, self.scales, strict=True):
            place = (value - low) / ((high - low) or 1) * ((1 << _VALUE_BITS) - 2)
            place = F.coalesce(F.nanvl(place, F.lit(0.0)), F.lit(0.0)).cast("bigint")
            keys.append(F.shiftleft(place, _HASH_BITS) + digest)
        salt = F.shiftrightunsigned(F.xxhash64(F.lit(1), row_id), 1)
        return docs.select(*others, F.array(*keys).alias("keys"), salt.alias("salt"), size.alias("bytes"))

    def grow(self, points: DataFrame) -> None:
        """Split until every node is a single shard."""
        self.nodes = [_Node(self.shards, 0, 0)]
        points, level = points.withColumn("node", F.lit(0)), self.nodes
        while any(n.shards > 1 for n in level):
            _find_cuts(points, range(len(self.scales)), self.nodes, self.shard_bytes)
            level, parents = [], level
            for parent in (n for n in parents if n.shards > 1):
                half, parent.child = parent.shards // 2, len(self.nodes) + len(level)
                for count, first in ((half, 0), (parent.shards - half, half)):
                    level.append(_Node(count, parent.first_shard + first, len(self.nodes) + len(level)))
            points = stored(points.withColumn("node", _descend(self.nodes, F.col("node"))), "shard-points")
            self.nodes += level
            self.depth += 1

    def shard(self) -> Column:
        """The shard of a row of ``points``."""
        leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), lambda node, _: _descend(self.nodes, node))
        return _of([n.first_shard for n in self.nodes], leaf).cast("int")


def write_shards(docs: DataFrame, path: str, shards: int | None = None, target_bytes: int = 1 << 30,
                 id_column: str = "doc_id", text_column: str = "text",
                 dimensions: list[Column] | None = None) -> int:
    """Write ``docs`` to ``path`` in shards of nearly equal size and return their number.

    Without ``shards`` there are as many as hold ``target_bytes`` each.  The files have the
    columns shard, slot (a row's number in its shard, from 0 without gaps) and document (all
    columns of the row, so any names may be used).  ``dimensions`` are numbers known about a
    document, by default how long its text is and how much of it lies outside ASCII.

    Rows with the same text stay together if the dimensions follow from the text, except for a
    group of copies that is larger than both a hundredth of a shard and the largest document:
    that one is divided by row id where a shard ends.  Rows alike in id and text cannot be told
    apart and share a shard.  NULL texts count as empty, NULL dimensions as the smallest value.
    An empty table gives no rows.
    """
    text, row_id = F.col(text_column), F.col(id_column)
    dimensions = [d.cast("double") for d in dimensions or text_dimensions(text)]
    size = text_bytes(text)
    ends = [f(F.nanvl(d, F.lit(None))) for d in dimensions for f in (F.min, F.max)]
    total, *ends = docs.agg(F.coalesce(F.sum(size), F.lit(0)), *ends).first()
    shards = shards or max(1, math.ceil(total / target_bytes))
    tree = ShardTree(shards, total / shards, [(low or 0.0, high or 0.0) for low, high in zip(ends[::2], ends[1::2])])
    points = stored(tree.points(docs, size, dimensions, text, row_id), "shard-points")
    tree.grow(points)

    # A shard is written by several tasks, so that its size does not bound the tasks'.
    buckets = math.ceil(total / shards / _BUCKET_BYTES) or 1
    bucket = F.pmod("salt", F.lit(buckets)).alias("bucket")
    rows = points.groupBy(tree.shard().alias("shard"), bucket).count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(rows.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")),
                    "shard-starts")
    placed = tree.points(docs, size, dimensions, text, row_id, F.struct("*").alias("document"))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("salt"))
    numbered = placed.select(tree.shard().alias("shard"), bucket, "salt", "document").withColumn("slot", inside)
    (numbered.join(starts, ["shard", "bucket"])
     .select("shard", (F.col("start") + F.col("slot") - 1).alias("slot"), "document")
     .write.partitionBy("shard").parquet(path))
    return shards


def read_shards(spark: SparkSession, path: str, documents: StructType) -> DataFrame:
    """Shards written by ``write_shards`` from a table with the schema ``documents``."""
    return spark.read.schema(StructType().add("slot", LongType()).add("document", documents)
                             .add("shard", IntegerType())).parquet(path)
