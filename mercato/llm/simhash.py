"""Near-duplicate documents by fingerprints that differ in few bits.

Similar texts share most of their word shingles, so the majority bits of the shingles'
hashes (a SimHash) differ in few places.  Finding all fingerprints within a few bits of
each other without comparing all pairs rests on a table of pivot distances:

* The Hamming distance of a fingerprint to many fixed reference fingerprints is computed
  once.  Two fingerprints that differ in ``d`` bits have distances to any reference that
  differ by at most ``d``, so a larger difference in any coordinate rules a pair out.
* The references are a base and copies of it with some bits of one block flipped.  How far
  such a copy is from a fingerprint, compared with the base, depends on that block alone.
  Fingerprints that differ in at most two bits agree on at least two of four blocks, so
  they agree on those blocks' coordinates.  Joining on them finds every candidate pair.

A crowd of alike fingerprints may agree on the same coordinates.  Instead of all pairs in
it, every member is linked through the fingerprints one bit away: two fingerprints are
within two bits exactly if they have such a neighbour, or each other, in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.storage import stored

HASH_SEED = 42
MAX_BITS = 2
# The distances to twelve copies tell most values of a 16-bit block apart.
_BLOCKS, _BLOCK_BITS, _COPIES = 4, 16, 12


def _references() -> list[int]:
    """A base, then for each block copies of it with random bits of the block flipped."""
    rng = np.random.default_rng(20)
    base = int(rng.integers(1 << 63))
    masks = [int(m) for m in rng.integers(1, 1 << _BLOCK_BITS, _COPIES)]
    return [base, *(base ^ (m << (_BLOCK_BITS * block)) for block in range(_BLOCKS) for m in masks)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


REFERENCES = _references()


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text, unsigned.

    A-Z are lower-cased, words are separated by ASCII white space, and every run of
    ``shingle_words`` words counts each time it occurs.  A shorter text is one shingle; a
    text without words has fingerprint zero.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 1 << 16):
        octets = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _add_fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_signed(fingerprint(t.as_py(), shingle_words)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])
    return run


def _pivot_distances(value: Column) -> Column:
    """Hamming distances of a fingerprint to all references."""
    return F.array(*[F.bit_count(value.bitwiseXOR(F.lit(_signed(r)))).cast("tinyint")
                     for r in REFERENCES])


def _block_keys(row: Column) -> Column:
    """For each pair of blocks, a hash of the coordinates that depend on these blocks alone."""
    def coordinates(block: int) -> list[Column]:
        first = 1 + _COPIES * block
        return [row[i] - row[0] for i in range(first, first + _COPIES)]

    return F.array(*[F.xxhash64(F.lit(f"{a}{b}"), *coordinates(a), *coordinates(b))
                     for a, b in combinations(range(_BLOCKS), 2)])


def _largest_difference(x: Column, y: Column) -> Column:
    return F.greatest(*[F.abs(x[i] - y[i]) for i in range(len(REFERENCES))])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = 16) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Fingerprints that agree on two blocks with at most ``crowd`` others are compared in
    pairs.  Larger crowds are linked through shared neighbours one bit away, where a pair
    needs no link of its own if both are linked to the smallest fingerprint around.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    pivots = stored(prints.select("fingerprint", _pivot_distances(F.col("fingerprint")).alias("row")),
                    "pivot-distances")
    keyed = pivots.select("fingerprint", F.explode(_block_keys(F.col("row"))).alias("key"))
    sizes = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key-sizes")
    shared = stored(keyed.join(sizes, "key"), "fingerprint-candidates")

    table = shared.where(F.col("n") <= crowd).join(pivots, "fingerprint")
    x, y = table.alias("x"), table.alias("y")
    pairs = (x.join(y, (F.col("x.key") == F.col("y.key"))
                    & (F.col("x.fingerprint") < F.col("y.fingerprint")))
             .where(_largest_difference(F.col("x.row"), F.col("y.row")) <= max_bits)
             .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))

    crowded = shared.where(F.col("n") > crowd).select("fingerprint").distinct()
    flips = [0] if max_bits == 0 else [0, *(1 << bit for bit in range(64))]
    near = crowded.select("fingerprint", F.explode(F.array(
        *[F.col("fingerprint").bitwiseXOR(F.lit(_signed(f))) for f in flips])).alias("near"))
    if max_bits == 1:
        # Through a neighbour two members may be two bits apart, so only members themselves
        # may stand in the middle.
        near = near.join(crowded.select(F.col("fingerprint").alias("near")), "near", "left_semi")
        return pairs.unionByName(near.select(F.col("fingerprint").alias("a"),
                                             F.col("near").alias("b")))
    least = near.groupBy("near").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n"))
    stars = (near.join(least.where("n > 1").drop("n"), "near")
             .select(F.col("fingerprint").alias("a"), "b").where("a != b"))
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns doc_id, fingerprint (16 hex digits) and component_id, one row per document.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest document id reachable over links.  A NULL text counts
    as an empty one.  Rows may repeat; a row without an id joins its component but never
    names it.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                        F.col(text_column).alias("text"))
    marked = stored(texts.mapInArrow(_add_fingerprints(shingle_words),
                                     "doc_id bigint, fingerprint bigint"), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")),
                    "distinct-fingerprints")
    roots = stored(connected_components(fingerprint_links(prints, max_bits)), "components")
    linked = roots.join(prints, F.col("node") == F.col("fingerprint"))
    names = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = linked.join(names, "root").select("fingerprint", "component_id")
    found = stored(prints.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id")), "named")
    return marked.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
