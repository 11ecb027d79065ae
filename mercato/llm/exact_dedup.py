"""Exact duplicates, where only texts that may repeat are shuffled.

Most texts of a corpus occur once.  A Bloom filter finds out which: the first pass over the
text hashes counts how often each position of the filter is hit and keeps the positions hit
more than once.  The second pass tests every row.  A row with a position that only itself
has hit cannot have a copy and passes straight through; the others, all true copies among
them, are grouped by the digest of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.llm.words import ascii_lower

# Positions for each row, and the most positions a filter may have (16 MB).  Beyond
# that size more single texts are shuffled with the copies; the result stays the same.
POSITIONS_PER_ROW = 16
MAX_POSITIONS = 1 << 27

_DIGEST = "text_sha256"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, as hex; NULL counts as an empty text."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def _positions(digest: Column, size: int) -> list[Column]:
    """Two positions in a filter of ``size``, a power of two, from one hash."""
    value = F.xxhash64(digest)
    return [value.bitwiseAND(F.lit(size - 1)),
            F.shiftrightunsigned(value, 32).bitwiseAND(F.lit(size - 1))]


def _repeated_positions(digests: DataFrame, size: int) -> DataFrame:
    """One row: an array of 64-bit words with a bit set for every position hit repeatedly."""
    hits = (digests.select(F.explode(F.array(*_positions(F.col(_DIGEST), size))).alias("at"))
            .groupBy("at").agg(F.count("*").alias("n")).where("n > 1"))
    words = hits.groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
    blank = digests.sparkSession.range(size // 64).select(
        F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    full = words.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return full.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))),
                                lambda w: w["bits"]).alias("filter"))


class RepeatFilter:
    """Tells which digests of a table may occur more than once in it."""

    def __init__(self, digests: DataFrame):
        rows = max(1, digests.count())
        self._size = min(MAX_POSITIONS, max(64, 1 << (POSITIONS_PER_ROW * rows - 1).bit_length()))
        self._filter = stored(_repeated_positions(digests, self._size), "repeat-filter")

    def may_repeat(self, digest: Column) -> Column:
        bits = self._filter.scalar()

        def is_set(at: Column) -> Column:
            word = F.get(bits, F.shiftright(at, 6).cast("int"))
            return F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1

        first, second = _positions(digest, self._size)
        return is_set(first) & is_set(second)


def copy_groups(docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per document with the copy of its text that stays.

    Columns: doc_id, keep_id (the largest id with this text), group_size (rows with this
    text), kept and text_sha256.  Texts are equal if they are identical after lower-casing
    A-Z; NULL counts as an empty text.  Rows that share the id kept are all marked kept.
    """
    digests = stored(docs.select(F.col(id_column).alias("doc_id"),
                                 text_digest(F.col(text_column)).alias(_DIGEST)), "digests")
    may_repeat = RepeatFilter(digests).may_repeat(F.col(_DIGEST))
    single = digests.where(~may_repeat).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        _DIGEST)
    suspects = digests.where(may_repeat)
    # Stored, so that the join deals out both sides anew and can split a large group.
    groups = stored(suspects.groupBy(_DIGEST).agg(F.max("doc_id").alias("keep_id"),
                                                  F.count("*").alias("group_size")), "copy-groups")
    grouped = suspects.join(groups, _DIGEST).select("doc_id", "keep_id", "group_size", _DIGEST)
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), _DIGEST)


def drop_copies(docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each text: the one with the largest id.

    Of several rows with that id and text, any one stays.  Rows whose text cannot repeat
    are not moved.  The others travel with all their columns, but each task first keeps
    only its own best row of each text.
    """
    digest = text_digest(F.col(text_column))
    may_repeat = RepeatFilter(stored(docs.select(digest.alias(_DIGEST)), "digests")).may_repeat(digest)
    best = F.max_by(F.struct(*docs.columns), F.struct(id_column)).alias("best")
    kept = docs.where(may_repeat).groupBy(digest.alias(_DIGEST)).agg(best)
    return docs.where(~may_repeat).unionByName(kept.select("best.*"))
