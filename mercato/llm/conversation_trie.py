"""The tree of shared beginnings of all conversations.

Conversations that start with the same turns need those turns processed only once.  Every
distinct beginning is a node, known by a 128-bit digest of its turns, and the digest of its
parent follows from that of its last turn.  Spark counts the members of each node.  Sums over
subtrees are then formed in shards: all nodes below a common ancestor, few enough for one
task.  A shard gives each digest a slot of its own in flat arrays by a minimal perfect hash and
adds every node to its parent's slot, deepest first.  Nodes above many others wait for the
next round and take over the sums of the shards below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored

# Turns below a node of the first round.  Each further round takes nodes above so many times more.
SHARD_TURNS = 10_000
_BLOCK_TURNS = 4096
_ID_CHUNK = 10_000


def numbered_turns(turns: DataFrame, *order: str | Column, id_column: str = "conv_id",
                   name: str = "position") -> DataFrame:
    """``turns`` with the position of each one in its conversation, from 1, by ``order``.

    All turns are sorted together and numbered from the start of each partition, so a very long
    conversation spreads over many tasks.  Only conversations that go on from one partition to
    the next need the count of what lies before.  Equal rows take neighbouring positions.
    """
    ranks = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = turns.select("*", F.struct(*[r.alias(f"r{i}") for i, r in enumerate(ranks)]).alias("_order"))
    parts = stored(keyed.repartitionByRange(id_column, "_order").withColumn("_part", F.spark_partition_id()),
                   "sorted-turns")
    before = Window.partitionBy(id_column).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy(id_column, "_part").count().withColumn("_start", F.sum("count").over(before))
              .where("_start is not null").drop("count"))
    local = F.row_number().over(Window.partitionBy(id_column, "_part").orderBy("_order"))
    return (parts.withColumn(name, local).join(stored(starts, "turn-starts"), [id_column, "_part"], "left")
            .withColumn(name, F.col(name) + F.coalesce("_start", F.lit(0)))
            .select(*turns.columns, name))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning of every conversation, the one without turns included.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn, NULL first, then by
    role and text content; NULL roles and texts count as empty.  Turns without a conv_id are
    left out.  ``conversations`` may name conversations (conv_id) that have no turns.  Columns:
    conv_id, depth (turns), high and low (the digest), parent_high, parent_low, tokens (code
    points of the last text), length (turns of the whole conversation) and is_last.  The root
    has the digest 0 and counts as its own parent.  Any further columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("high"), F.xxhash64(text, role, F.lit(1)).alias("low"),
        F.length(text).cast("bigint").alias("tokens"))
    placed = numbered_turns(hashed, "turn", "high", "low", name="depth").select(
        "conv_id", "depth", "tokens", F.expr("depth div %d" % _BLOCK_TURNS).alias("block"),
        *[F.xxhash64("depth", "high", "low", F.lit(i)).alias(n) for i, n in enumerate(("high", "low"))])
    placed = stored(placed, "placed-turns")
    # The digest of a beginning joins the hashes of its turns, each of which covers its position.
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("conv_id", "block").agg(F.bit_xor("high").alias("h"), F.bit_xor("low").alias("l"))
              .select("conv_id", "block", F.bit_xor("h").over(earlier).alias("h"), F.bit_xor("l").over(earlier).alias("l"))
              .where("h is not null"))
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.select("*", F.bit_xor("high").over(upto).alias("h0"), F.bit_xor("low").over(upto).alias("l0")).join(
        stored(blocks, "turn-blocks"), ["conv_id", "block"], "left")
    high = F.col("h0").bitwiseXOR(F.coalesce("h", F.lit(0)))
    low = F.col("l0").bitwiseXOR(F.coalesce("l", F.lit(0)))
    begun = joined.select("conv_id", "depth", high.alias("high"), low.alias("low"),
                          high.bitwiseXOR(F.col("high")).alias("parent_high"),
                          low.bitwiseXOR(F.col("low")).alias("parent_low"), "tokens")
    ids = placed.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))
    zero = F.lit(0).cast("bigint")
    roots = ids.distinct().select("conv_id", *[zero.alias(c) for c in begun.columns[1:]])
    lengths = stored(placed.groupBy("conv_id").agg(F.max("depth").alias("length")), "conversation-lengths")
    return stored(begun.unionByName(roots).join(lengths, "conv_id", "left")
                  .withColumn("length", F.coalesce("length", F.lit(0))), "prefixes").withColumn(
        "is_last", F.expr("depth = length"))


class SlotTable:
    """A minimal perfect hash: each of n distinct digests has its own slot from 0 to n - 1.

    Digests that fall alone on a bit of a level are placed there, the others go on to the next.
    The digest kept at each slot tells whether a looked-up one belongs to the table.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self._levels: list[tuple[int, np.ndarray]] = []
        rest, placed = np.arange(len(high)), 0
        while len(rest):
            size = 2 * len(rest)
            at = self._bit(high[rest], low[rest], len(self._levels), size)
            alone = np.bincount(at, minlength=size) == 1
            slots = np.where(alone, placed + np.cumsum(alone) - 1, -1)
            self._levels.append((size, slots))
            placed += int(alone.sum())
            rest = rest[~alone[at]]
        self._keys = np.empty((2, len(high)), np.int64)
        self._keys[:, self._find(high, low)] = high, low

    @staticmethod
    def _bit(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high.view(np.uint64) + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ low.view(np.uint64)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def _find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        found = np.full(len(high), -1)
        for level, (size, slots) in enumerate(self._levels):
            rest = np.flatnonzero(found < 0)
            found[rest] = slots[self._bit(high[rest], low[rest], level, size)]
        return found

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that the table does not hold."""
        at = self._find(high, low)
        known = at >= 0
        known[known] = (self._keys[:, at[known]] == (high[known], low[known])).all(axis=0)
        return np.where(known, at, -1)


_SUMS = ["n_children", "n_leaves", "saved_tokens"]


def _sum_subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add up children, leaves and saved tokens of the subtrees of one shard."""
    keys = nodes["high"].to_numpy(), nodes["low"].to_numpy()
    table = SlotTable(*keys)
    slot, count = table.slots(*keys), len(nodes)
    parent = np.empty(count, np.int64)
    parent[slot] = np.where(nodes["depth"] > 0, table.slots(*(nodes[c].to_numpy() for c in ("parent_high", "parent_low"))), -1)
    flat = {}
    for name in ("depth", "n_convs", "tokens", *_SUMS):
        flat[name] = np.zeros(count, np.int64)
        flat[name][slot] = nodes[name]
    inner = parent >= 0
    children = flat["n_children"] + np.bincount(parent[inner], minlength=count)
    leaves, saved = flat["n_leaves"], flat["saved_tokens"] + (flat["n_convs"] - 1) * flat["tokens"]
    leaves[(children == 0) & (leaves == 0)] = 1
    order = np.argsort(-flat["depth"], kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(flat["depth"][order])) + 1):
        level = level[inner[level]]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    out = nodes[["high", "low", "parent_high", "parent_low", "parent_conv_id", "conv_id", "depth", "n_convs"]].copy()
    out["is_top"] = parent[slot] < 0
    for name, values in zip(_SUMS, (children, leaves, saved), strict=True):
        out[name] = values[slot]
    return out


_SHARD_SCHEMA = ("high bigint, low bigint, parent_high bigint, parent_low bigint, parent_conv_id bigint, conv_id bigint, "
                 "depth int, n_convs bigint, is_top boolean, n_children bigint, n_leaves bigint, saved_tokens bigint")


def trie_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning in ``paths``, the result of ``prefixes``.

    Columns: high and low (its digest), conv_id (its smallest member), depth, parent_conv_id
    (NULL for the root), n_convs (members), n_children, n_leaves (childless nodes in its
    subtree) and saved_tokens: what its subtree saves if each beginning is processed once.

    A node that only one conversation reaches, below another such node, has a subtree without
    branches, so its figures are known at once.  All others take part in the shards.
    """
    digest = ["high", "low"]
    below = F.sum(F.expr("length - depth + 1")).alias("below")
    nodes = stored(paths.groupBy(*digest).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").cast("int").alias("depth"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("parent_high", "parent_low", "tokens")], below), "trie-nodes")
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_convs"))
    nodes = stored(nodes.join(parents, ["parent_high", "parent_low"], "left"), "trie-nodes")
    goes_on = F.when(F.col("n_convs") == 1, F.expr("cast(below > 1 as bigint)")).otherwise(0)
    nodes = nodes.withColumns({"n_children": goes_on, "n_leaves": F.expr("cast(n_convs = 1 as bigint)"),
                               "saved_tokens": F.lit(0).cast("bigint")})
    alone = F.expr("n_convs = 1 and parent_convs <=> 1")
    shape = [*digest, "conv_id", "depth", "parent_conv_id", "n_convs", *_SUMS]
    done = nodes.where(alone).select(*shape)
    most = nodes.agg(F.max("below")).first()[0] or 0
    left, size = nodes.where(~alone), shard_turns
    while most:
        # Nodes above more than ``size`` turns wait.  They are the first ones on every path.
        waiting = stored(left.where((F.col("below") > size) & (F.col("n_convs") > 1)), "waiting-nodes")
        ready = stored(left.where((F.col("below") <= size) | (F.col("n_convs") == 1)), "ready-nodes")
        skipped = paths.join(waiting.select(*digest), digest).groupBy("conv_id").agg(F.count("*").alias("skipped"))
        tops = (paths.join(stored(skipped, "waiting-depths"), "conv_id", "left")
                .where(F.col("depth") == F.coalesce("skipped", F.lit(0))).select("conv_id", F.col("high").alias("top")))
        shards = max(1, ready.count() // shard_turns)
        sums = stored(ready.join(stored(tops, "shard-tops"), "conv_id")
                      .groupBy(F.pmod(F.xxhash64("top"), F.lit(shards)).alias("shard"))
                      .applyInPandas(_sum_subtrees, _SHARD_SCHEMA), "subtree-sums")
        done = done.unionByName(sums.select(*shape))
        if most <= size:
            break
        handed = sums.where("is_top").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(
            F.count("*").alias("more_children"), F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
        more = dict(zip(_SUMS, ("more_children", "more_leaves", "more_tokens"), strict=True))
        left = waiting.join(stored(handed, "handed-up"), digest, "left").withColumns(
            {name: F.col(name) + F.coalesce(extra, F.lit(0)) for name, extra in more.items()}).drop(*more.values())
        size *= shard_turns
    return done.withColumn("parent_conv_id", F.expr("if(depth > 0, parent_conv_id, null)"))


def _digest_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the texts of each node, which come one after another in order."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for high, low, text in zip(batch["high"], batch["low"], batch["ids"], strict=True):
            if (high, low) == node:
                digest.update(b",")
            else:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256()
            digest.update(text.encode())
        yield pd.DataFrame(rows, columns=["high", "low", "ids_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["high", "low", "ids_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-separated ids of the conversations that end at a node.

    Columns: high, low and ids_sha256; nodes where none ends have no row.  Ids are joined into
    long texts before they meet, and those pass through the hash one at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    chunks = (paths.where("is_last").groupBy("high", "low", F.expr(f"conv_id - pmod(conv_id, {_ID_CHUNK})").alias("first"))
              .agg(ids.alias("ids")))
    return (chunks.repartition("high", "low").sortWithinPartitions("high", "low", "first")
            .mapInPandas(_digest_lists, "high bigint, low bigint, ids_sha256 string"))
