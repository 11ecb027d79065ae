"""Pack documents into training sequences of one length with next to no padding.

Documents are dealt at random into groups of about equal size, and each group is packed by
itself, so the work spreads over the cluster and no task holds more than one group.  Inside
a group, first-fit decreasing puts the longest piece first and each piece into the first
sequence with room for it.  A tournament tree over the room left finds that sequence in
logarithmic time.  What is left open afterwards is filled by moving or cutting the pieces
of the last sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.encoding import encoder

# (document number in the group, first id, number of ids)
Piece = tuple[int, int, int]

# Text that is encoded at a time, and pieces that are returned at a time.
_ENCODED_BYTES = 2 << 20
_RETURNED_ROWS = 500

_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
           "sequence_id bigint, offset bigint, ids binary")


class RoomTree:
    """A tournament tree: each inner node holds the most room of the bins below it."""

    def __init__(self, bins: int, capacity: int):
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin with room for it, and return the bin."""
        room, node = self._room, 1
        while node < self._leaves:
            node *= 2
            if room[node] < size:
                node += 1
        room[node] -= size
        bin_number = node - self._leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return bin_number


def _close_gaps(bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Fill every bin but the last from the pieces of the last ones, cutting where needed."""
    room = [capacity - sum(p[2] for p in pieces) for pieces in bins]
    for i, pieces in enumerate(bins):
        while room[i] and len(bins) > i + 1:
            document, start, length = bins[-1].pop()
            moved = min(length, room[i])
            pieces.append((document, start + length - moved, moved))
            room[i] -= moved
            if moved < length:
                bins[-1].append((document, start, length - moved))
            elif not bins[-1]:
                bins.pop()
        if i + 1 >= len(bins):
            break
    return bins


def _split_by_powers(pieces: list[Piece]) -> list[list[Piece]]:
    """Cut one sequence into sequences whose lengths are powers of two."""
    total = sum(p[2] for p in pieces)
    out, waiting = [], pieces[::-1]
    for power in reversed(range(total.bit_length())):
        if total >> power & 1:
            part, room = [], 1 << power
            while room:
                document, start, length = waiting.pop()
                taken = min(length, room)
                part.append((document, start, taken))
                room -= taken
                if taken < length:
                    waiting.append((document, start + taken, length - taken))
            out.append(part)
    return out


def pack(sizes: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of at most ``capacity`` ids that hold every id of the documents once.

    All sequences but the last few are full.  The lengths of those are powers of two, at
    which a sequence needs no padding.
    """
    pieces = [(d, start, min(capacity, size - start))
              for d, size in enumerate(sizes) for start in range(0, size, capacity)]
    pieces.sort(key=lambda p: (-p[2], p[0], p[1]))
    tree, bins = RoomTree(len(pieces), capacity), []
    for piece in pieces:
        number = tree.take(piece[2])
        if number == len(bins):
            bins.append([])
        bins[number].append(piece)
    if not bins:
        return []
    bins = _close_gaps(bins, capacity)
    full = sum(p[2] for p in bins[-1]) == capacity
    return bins if full else bins[:-1] + _split_by_powers(bins[-1])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows of about ``_ENCODED_BYTES`` each."""
    rows = max(1, batch.num_rows * _ENCODED_BYTES // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _group_packer(tokenizer_file: str, end_id: int | None, capacity: int):
    """A function that packs one group.

    It encodes a few texts at a time and returns a few sequences at a time, so that of a whole
    group it holds nothing but the ids.
    """
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64()] * 6 + [pa.binary()]

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, sizes, doc_ids = bytearray(), [], []
        for batch in batches:
            for part in _slices(batch):
                ids, counts = encoder(tokenizer_file).encode(part.column("text"), end_id)
                encoded += ids.data
                sizes += counts.tolist()
                doc_ids += part.column("doc_id").to_pylist()
        # Other tasks of the executor may need the memory that encoding no longer does.
        pa.default_memory_pool().release_unused()
        first, data = (np.cumsum(sizes) - sizes).tolist(), memoryview(encoded)
        rows = []
        for number, pieces in enumerate(pack(sizes, capacity)):
            offset = 0
            for document, start, length in pieces:
                at = 4 * (first[document] + start)
                rows.append((doc_ids[document], start, length, sizes[document],
                             (key[0].as_py() << 32) + number, offset, bytes(data[at:at + 4 * length])))
                offset += length
            if len(rows) >= _RETURNED_ROWS:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int | None = None,
                   capacity: int = 4096, group_bytes: int = 12 << 20, seed: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its ids.

    Columns: doc_id, start (the document's ids before the piece), length, doc_tokens (all
    ids of the document), sequence_id, offset (in the sequence, without gaps) and ids
    (little-endian unsigned 32-bit integers).  ``group_bytes`` of text go into one group on
    average.  A NULL text is an empty one; a document without any id has no piece.  Rows
    that share an id are separate documents.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(1, -(-total // group_bytes))
    # The text is hashed too, so that many rows of one id do not share a group.
    number = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), text), F.lit(groups))
    dealt = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"),
                        number.alias("group"))
    return dealt.groupBy("group").applyInArrow(
        _group_packer(tokenizer_file, end_id, capacity), _SCHEMA)
