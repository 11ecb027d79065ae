"""Exact copies, near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random

import xxhash
from pyspark.sql import functions as F

from mercato.llm import exact_dedup, passages, simhash

SCHEMA = "doc_id bigint, text string"


def _groups(values, linked):
    """The smallest value that each one reaches, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def test_exact_copies(spark):
    texts = ["Same", "same", "SAME", "É", "é", None, "", "once", "x" * 200_000, "X" * 200_000, "once "]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    low = [(t or "").replace("É", "\0").lower().replace("\0", "É") for t in texts]
    rows = {r.doc_id: r for r in exact_dedup.copy_groups(docs).collect()}
    for i, text in enumerate(low):
        members = [j for j, other in enumerate(low) if other == text]
        assert rows[i][1:] == (max(members), len(members), i == max(members),
                               hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.drop_copies(docs.withColumn("text_sha256", F.lit(1)).union(
        docs.withColumn("text_sha256", F.lit(1))))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in rows if rows[i].kept)
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_fingerprint_by_definition():
    text = "One two\tTHREE four\n five one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)


def test_fingerprint_links_reach_what_all_pairs_reach(spark):
    """Scattered points, chains and one crowd that differs in a few bits of one block."""
    rng = random.Random(3)
    points = {0, (1 << 64) - 1}
    for size in [1] * 40 + [4] * 10 + [60]:
        centre = rng.getrandbits(64)
        bits = range(64) if size < 60 else range(9)
        points |= {centre ^ sum(1 << b for b in rng.sample(bits, rng.randint(0, 3))) for _ in range(size)}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in points}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint bigint")
    for bits in (1, 2):
        expected = _groups(sorted(points), lambda a, b: (a ^ b).bit_count() <= bits)
        links = simhash.fingerprint_links(frame, bits)
        root = {r.node: r.root for r in simhash.connected_components(links).collect()}
        found = {p: root.get(s, s) for p, s in signed.items()}
        pairs = {(expected[p], found[p]) for p in points}
        assert len(pairs) == len(set(expected.values())) == len(set(found.values()))


def test_near_duplicates_of_odd_rows(spark):
    rows = [(3, None), (1, ""), (7, "a b c d"), (7, "a b c d"), (5, "A b  c d"), (None, "a b c d"), (9, "z")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in got) == [
        (-1, 5), (1, 1), (3, 1), (5, 5), (7, 5), (7, 5), (9, 9)]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_passages(spark):
    rng = random.Random(5)

    def prose(words):
        return " ".join("w%d%s" % (rng.randrange(10 ** 6), "." if i % 9 == 8 else "") for i in range(words)) + "."

    passage, one_sentence = prose(60), prose(8).replace(".", "") + " " + " ".join(f"q{i}" for i in range(60)) + "."
    rows = [(1, f"{prose(30)} {passage} {prose(30)}"), (2, f"{prose(40)}\n{passage.upper()}\n{prose(9)}"),
            (3, prose(300)), (4, "Yes. No. Yes. No."), (5, "Yes. No. Yes. No."), (6, None), (7, ""),
            (8, one_sentence), (9, f"{prose(9)} {one_sentence}"), (None, passage)]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i for i, r in got.items() if r.changed} == {2, 9}
    assert all(got[i].text == text for i, text in rows if i not in (2, 9))
    assert got[2].removed_words >= 50 and got[9].removed_words >= 50
    assert got[2].text.startswith(rows[1][1].split("\n")[0]) and got[2].text.endswith(rows[1][1].split("\n")[2])


def test_repeated_passages_equal_brute_force(spark):
    """Made-up texts without punctuation, so that copies start anywhere and after any words."""
    rng = random.Random(8)
    copies = [[f"p{i}w{j}" for j in range(n)] for i, n in enumerate([7, 20, 60, 90])]
    docs = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [rng.choice("abcdef") + rng.choice("xyz.") for _ in range(rng.randint(0, 30))]
            words += rng.choice(copies)[rng.randint(0, 3):]
        docs.append(words)
    docs.append(["so."] * 40)
    known = passages._WordHashes()
    for length in (8, 25):
        seen, kept = {}, {}
        for i, words in enumerate(docs):
            borders = [0, *(at for at, w in enumerate(words, 1) if known[w] & 1 or at == len(words))]
            runs = {(a, min(b for b in borders if b - a >= length)) for a in borders if len(words) - a >= length}
            runs |= {(max(a for a in borders if b - a >= length), b) for b in borders if b >= length}
            gone = set()
            for first, last in sorted(runs):
                doc, _, end = seen.setdefault(tuple(words[first:last]), (i, first, last))
                if doc != i or first >= end:
                    gone.update(range(first, last))
            kept[i] = [w for at, w in enumerate(words) if at not in gone]
        texts = [(i, "".join(w + rng.choice(" \n") for w in words)) for i, words in enumerate(docs)]
        got = passages.remove_repeated_passages(spark.createDataFrame(texts, SCHEMA), length).collect()
        assert {r.doc_id: r.text.split() for r in got} == kept
        assert all(r.removed_words == len(docs[r.doc_id]) - len(kept[r.doc_id]) for r in got)
        assert any(r.changed for r in got)


def test_repeated_passages_of_odd_rows(spark):
    """Different texts share an id, a row repeats, and one text is very long."""
    passage = " ".join(f"w{i}" for i in range(80))
    rows = [(1, passage), (2, f"a b. {passage}"), (2, "short"), (2, "short"), (3, "x. " * 200_000)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.changed) for r in got) == [(1, False), (2, False), (2, False), (2, True), (3, True)]
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
