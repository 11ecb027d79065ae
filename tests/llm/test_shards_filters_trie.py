"""Conversation trees, filter audits and shards on small made-up tables against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import conversation_trie, filter_audit, queries, sharding

TURNS = "conv_id bigint, turn int, role string, text string"


def _tree(conversations):
    """Every beginning with its figures, by following each conversation turn by turn."""
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    leaves, saved, rows = Counter(), Counter(), []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            below[node[:-1]].append(node)
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


@pytest.mark.parametrize("shard_turns", [15, 10_000])
def test_conversation_tree_equals_brute_force(spark, monkeypatch, shard_turns):
    """The turns are made up; one opening is common and one conversation is long and has a copy."""
    rng = random.Random(9)
    made = {c: [("user", rng.choice("aab")), *((rng.choice(["user", None]), rng.choice(["x", "yy", "", None]))
                                              for _ in range(rng.randint(0, 5)))] for c in range(120)}
    made |= {c: [("user", "a")] + [("user", f"turn {i % 7}") for i in range(300)] for c in (900, 2 ** 60)}
    rows = [(c, None if i == 0 else i, *turn) for c, turns in made.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "belongs to no conversation"))
    turns = spark.createDataFrame(rows, TURNS).withColumn("high", F.lit("clash")).withColumn("depth", F.lit(1))
    monkeypatch.setattr(conversation_trie, "_BLOCK_TURNS", 50)
    monkeypatch.setattr(conversation_trie.trie_nodes, "__defaults__", (shard_turns,))
    conversations = {c: [(r or "", t or "") for r, t in turns] for c, turns in made.items()} | {7000: []}
    ids = spark.createDataFrame([(7000,), (3,), (None,)], "conv_id bigint")
    got = Counter(tuple(r) for r in queries.conversation_tree(turns, ids).collect())
    assert got == _tree(conversations)


def test_conversation_tree_of_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], TURNS)
    assert queries.conversation_tree(empty, empty.select("conv_id")).count() == 0
    twice = spark.createDataFrame([(1, 0, "user", "hi")] * 2, TURNS)
    assert Counter(tuple(r) for r in queries.conversation_tree(twice, twice.select("conv_id")).collect()) == _tree(
        {1: [("user", "hi")] * 2})


def test_every_digest_has_its_own_slot():
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, (2, 5000), dtype=np.int64)
    table = conversation_trie.SlotTable(keys[0][:4000], keys[1][:4000])
    slots = table.slots(*keys)
    assert sorted(slots[:4000]) == list(range(4000)) and (slots[4000:] == -1).all()


def test_filter_audit_equals_running_every_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y"]), *(rng.choice([True, False, False, None]) for _ in range(5))) for _ in range(300)]
    docs = spark.createDataFrame(rows, "place string, part boolean, failed boolean, documents boolean, kept boolean, good boolean")
    filters = {"P": "part", "F": "failed", "D": "documents", "K": "kept"}
    got = filter_audit.audit_filters(docs, {n: F.col(c) for n, c in filters.items()}, F.col("place"), {"good": F.col("good")})
    expected, total = [], Counter()
    for part in "xy":
        whole = [({n for n, failed in zip(filters, r[1:5]) if failed}, r[5]) for r in rows if r[0] == part]
        for order in permutations(filters):
            left = whole
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[part, name] += len(removed)
                expected.append((part, "".join(order), step, len(left), len(removed),
                                 sum(name in d[0] for d in whole) - len(removed),
                                 sum(d[0] == {name} for d in whole), sum(bool(d[1]) for d in removed)))
    assert sorted(tuple(r) for r in got.collect()) == sorted((*e, total[e[0], e[1][e[2] - 1]]) for e in expected)
    assert filter_audit.audit_filters(docs.limit(0), {"P": F.col("part")}, F.col("place")).count() == 0


def test_later_copies(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (None, "a"), (9, "b"), (None, "c"), (5, "c")]
    got = filter_audit.later_copies(spark.createDataFrame(rows, "doc_id bigint, digest string"))
    assert Counter(map(tuple, got.collect())) == Counter(
        [(3, "a", True), (1, "a", False), (1, "a", False), (None, "a", False), (9, "b", False), (None, "c", False), (5, "c", False)])


def _shards(spark, docs, path, **options):
    count = sharding.write_shards(docs, path, **options)
    rows = sharding.read_shards(spark, path, docs.schema).collect()
    slots, sizes = defaultdict(list), Counter({s: 0 for s in range(count)})
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.document.text or "").encode()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(str, docs.collect())) == sorted(str(r.document) for r in rows)
    return rows, sizes


def test_shards_are_near_equal_and_keep_small_groups_of_copies(spark, scratch_dir):
    """A third of the rows are copies of one text, and every column name clashes."""
    rng = random.Random(5)
    texts = ["é" * rng.randint(0, 40) + "x" * rng.randint(0, 300) for _ in range(700)]
    rows = [(i, texts[i // 2] if i % 3 else "hot " * 20, 1, "s") for i in range(1400)] + [(None, None, 2, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node int, shard string")
    placed, sizes = _shards(spark, docs, f"{scratch_dir}/a", shards=7)
    largest = max(len((t or "").encode()) + 8 for _, t, *_ in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 3 * largest
    places = defaultdict(set)
    for r in placed:
        places[r.document.text].add(r.shard)
    assert len(places["hot " * 20]) >= 2
    assert sum(len(p) > 1 for p in places.values()) <= 7


def test_shards_by_target_size_and_of_empty_or_equal_rows(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "abcdefgh") for i in range(100)], "doc_id bigint, text string")
    _, sizes = _shards(spark, docs, f"{scratch_dir}/a", target_bytes=400)
    assert set(sizes.values()) == {400}
    assert _shards(spark, docs.limit(0), f"{scratch_dir}/b", shards=3)[0] == []
    alike = spark.createDataFrame([(1, "same")] * 9, "doc_id bigint, text string")
    assert len(_shards(spark, alike, f"{scratch_dir}/c", shards=2)[0]) == 9
