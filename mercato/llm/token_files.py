"""Token ids on disk as compressed bit planes.

A corpus is encoded once and read many times, so its ids should take little space and be
readable in parallel.  ``write_tokens`` puts the documents in ascending id order, encodes
them and stores the ids in chunks of whole documents.  Inside a chunk the ids are cut into
blocks of a fixed size.  Each block is transposed into planes (all lowest bytes, all second
bytes, ...), because a plane of alike bytes compresses far better than mixed ones, and each
plane is compressed with zstandard by itself.

Layout of a token folder, both parts Parquet tables and so readable from any store:

``chunks``  one row per chunk: shard, position of its first id in the shard, the documents
            and their numbers of ids, the compressed planes and where each of them ends.
``index``   one row per shard: how many ids all earlier shards hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.encoding import encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20

_CHUNK_FIELDS = [
    ("shard", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())),
    ("planes", pa.binary()), ("plane_ends", pa.list_(pa.int64())),
]
_CHUNK_SCHEMA = ("shard int, ids_before bigint, n_ids bigint, doc_ids array<bigint>, "
                 "doc_sizes array<bigint>, planes binary, plane_ends array<bigint>")
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The 4 byte planes (or 32 bit planes) of some 32-bit ids, lowest first."""
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [np.packbits(plane, bitorder="little").tobytes() for plane in rows.T]
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids that :func:`to_planes` took apart."""
    columns = [np.frombuffer(plane, np.uint8) for plane in planes]
    if len(planes) == 32:
        columns = [np.unpackbits(c, count=count, bitorder="little") for c in columns]
        rows = np.packbits(np.stack(columns, axis=1), axis=1, bitorder="little")
    else:
        rows = np.stack(columns, axis=1)
    return np.ascontiguousarray(rows).view("<u4").reshape(-1)


def compress_ids(ids: np.ndarray, bits: bool = False) -> tuple[bytes, list[int]]:
    """Compressed planes of every block of ``ids``, and where each plane ends."""
    import zstandard

    compressor = zstandard.ZstdCompressor(level=3)
    parts = [compressor.compress(plane) for i in range(0, len(ids), BLOCK_IDS)
             for plane in to_planes(ids[i:i + BLOCK_IDS], bits)]
    return b"".join(parts), np.cumsum([len(p) for p in parts], dtype=np.int64).tolist()


def expand_ids(data: bytes, ends: list[int], count: int) -> np.ndarray:
    """The ids that :func:`compress_ids` stored."""
    import zstandard

    blocks = -(-count // BLOCK_IDS)
    if not blocks:
        return np.empty(0, "<u4")
    expand, per_block = zstandard.ZstdDecompressor(), len(ends) // blocks
    planes = [expand.decompress(data[a:b]) for a, b in zip([0, *ends], ends)]
    return np.concatenate([
        from_planes(planes[i * per_block:(i + 1) * per_block],
                    min(BLOCK_IDS, count - i * BLOCK_IDS)) for i in range(blocks)])


def _chunk_writer(tokenizer_file: str, end_id: int | None, bits: bool):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, sizes = encoder(tokenizer_file).encode(batch.column("text"), end_id)
            doc_ids = batch.column("doc_id")
            ends = np.cumsum(sizes)
            first = 0
            while first < len(sizes):
                start = int(ends[first] - sizes[first])
                last = max(first + 1, int(np.searchsorted(ends, start + CHUNK_IDS, "right")))
                stop = int(ends[last - 1])
                data, plane_ends = compress_ids(ids[start:stop], bits)
                row = [shard, before, stop - start, doc_ids[first:last].to_pylist(),
                       sizes[first:last].tolist(), data, plane_ends]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, (_, t) in zip(row, _CHUNK_FIELDS, strict=True)],
                    [name for name, _ in _CHUNK_FIELDS])
                before += stop - start
                first = last
    return write


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
                 id_column: str = "doc_id", text_column: str = "text",
                 bits: bool = False) -> None:
    """Encode every text of ``docs`` and write the ids to the new folder ``path``.

    ``tokenizer_file`` must exist on every executor.  A NULL text is an empty one, a NULL
    id comes first, and rows that share an id are separate documents in no set order.
    ``bits`` stores 32 bit planes for each block instead of 4 byte planes.
    """
    ordered = (docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                           F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    chunks = ordered.mapInArrow(_chunk_writer(tokenizer_file, end_id, bits), _CHUNK_SCHEMA)
    chunks.write.option("compression", "none").parquet(f"{path}/chunks")
    written = docs.sparkSession.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")
    # One row per shard, so the single partition of this window stays small.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (written.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
     .select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("shard_start"))
     .write.parquet(f"{path}/index"))


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            data = expand_ids(row["planes"], row["plane_ends"], row["n_ids"]).tobytes()
            sizes = np.array(row["doc_sizes"], np.int64)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            ids = [data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                 pa.array(sizes), pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one.  ``ids`` holds them as
    little-endian unsigned 32-bit integers.  Chunks are read independently of each other.
    """
    chunks = spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")
    index = spark.read.schema("shard int, shard_start bigint").parquet(f"{path}/index")
    placed = chunks.join(F.broadcast(index), "shard").select(
        (F.col("shard_start") + F.col("ids_before")).alias("start"),
        "n_ids", "doc_ids", "doc_sizes", "planes", "plane_ends")
    return placed.mapInArrow(_read_chunks, _DOCUMENT_SCHEMA)
