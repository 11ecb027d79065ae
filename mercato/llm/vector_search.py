"""Exact search for the largest inner products, skipping blocks that cannot contribute.

Vectors are arranged so that similar ones lie together and cut into blocks.  For each block
the index keeps the largest and smallest value of every component.  From those follows, for
any query, the highest score that a vector of the block could reach.  Each query visits the
blocks from the highest bound down and stops when a bound falls below its k-th best score.

The index is spread over segments and the queries over batches.  Every batch meets every
segment in a task of bounded size, and the best results of the segments are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored

BLOCK_ROWS = 256
SEGMENT_BLOCKS = 64
BATCH_QUERIES = 2048
_BLOCK_SCHEMA = "block bigint, ids binary, vectors binary"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantised(vectors: DataFrame, scale: int = 256, id_column: str = "vec_id",
              vector_column: str = "embedding") -> DataFrame:
    """vec_id and the components as floor(scale * x); vectors with a gap are left out.

    A vector has a gap if it is NULL or holds a NULL or a value that is not finite.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(vector_column).isNotNull() & finite).select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.transform(vector_column, lambda x: F.floor(scale * x.cast("double")).cast("bigint")).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` integers, with zeros after short vectors."""
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(column.flatten())
    return out


def _build_blocks(width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = np.asarray(batch.column("vec_id")), _matrix(batch.column("vector"), width)
            starts = range(0, len(ids), BLOCK_ROWS)
            yield pa.RecordBatch.from_arrays([
                pa.array([int(ids[i]) for i in starts], pa.int64()),
                pa.array([ids[i:i + BLOCK_ROWS].tobytes() for i in starts], pa.binary()),
                pa.array([vectors[i:i + BLOCK_ROWS].tobytes() for i in starts], pa.binary())],
                ["block", "ids", "vectors"])
    return build


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point as long as that is exact."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0))
    if largest * max(1, queries.shape[1]) < 1 << 53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    exact = queries.astype(object) @ vectors.T.astype(object)
    limits = np.iinfo(np.int64)
    return np.clip(exact, limits.min, limits.max).astype(np.int64)


def search_blocks(query_ids: np.ndarray, queries: np.ndarray,
                  blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[np.ndarray]:
    """The ``k`` best rows (id, score) of each query among some blocks of (ids, vectors)."""
    highest = np.stack([v.max(axis=0) for _, v in blocks])
    lowest = np.stack([v.min(axis=0) for _, v in blocks])
    bounds = (_scores(np.maximum(queries, 0), highest).astype(float)
              + _scores(np.minimum(queries, 0), lowest))
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = [np.empty((0, 2), np.int64) for _ in query_ids]
    least = np.full(len(query_ids), -np.inf)
    active = np.arange(len(query_ids))
    for step in range(len(blocks)):
        turn = order[active, step]
        hopeful = bounds[active, turn] >= least[active]
        active, turn = active[hopeful], turn[hopeful]
        if not len(active):
            break
        for b in np.unique(turn):
            ids, vectors = blocks[b]
            asking = active[turn == b]
            for q, row in zip(asking.tolist(), _scores(queries[asking], vectors)):
                good = np.flatnonzero((row >= least[q]) & (ids != query_ids[q]))
                if len(good):
                    rows = np.concatenate([best[q], np.stack([ids[good], row[good]], axis=1)])
                    best[q] = rows[np.lexsort((rows[:, 0], -rows[:, 1]))[:k]]
                    if len(best[q]) == k:
                        least[q] = best[q][-1, 1]
    return best


def _search(k: int, width: int):
    def run(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        index = [(np.frombuffer(r["ids"], np.int64), np.frombuffer(r["vectors"], np.int64).reshape(-1, width))
                 for r in blocks.select(["ids", "vectors"]).to_pylist()]
        names = ["query_id", "vec_id", "score"]
        if not index or not len(batch):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        query_ids = np.asarray(batch.column("vec_id"))
        queries = _matrix(batch.column("vector").combine_chunks(), width)
        best = search_blocks(query_ids, queries, index, k)
        rows = np.concatenate(best)
        asked = np.repeat(query_ids, [len(b) for b in best])
        return pa.table([pa.array(c, pa.int64()) for c in (asked, rows[:, 0], rows[:, 1])], names)
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, best first.

    Both tables have ``vec_id`` and ``vector`` (integers, as from :func:`quantised`).
    Columns: query_id, rank (from 1), vec_id and score.  Ties go to the smaller id, rows
    with the query's own id are left out, and a short vector counts as ending in zeros.
    Scores beyond 64 bits are cut to the nearest 64-bit number.  Rows without an id take no part.
    Of several queries with one id the smallest vector counts; repeated candidates stay repeated.
    """
    table = stored(vectors.where("vec_id is not null").select("vec_id", "vector"), "vectors")
    asked = stored(queries.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    size = table.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries, widest = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(1, size[1] or 0, widest or 0)
    segments = max(1, -(-size[0] // (BLOCK_ROWS * SEGMENT_BLOCKS)))
    batches = max(1, -(-n_queries // BATCH_QUERIES))

    # The signs of the first components put vectors that point the same way together.
    signs = F.concat(*[F.when(F.coalesce(F.get("vector", F.lit(i)), F.lit(0)) < 0, "0").otherwise("1")
                       for i in range(min(width, 12))])
    arranged = table.withColumn("signs", signs).repartitionByRange("signs", "vec_id")
    blocks = arranged.sortWithinPartitions("signs", "vec_id").select("vec_id", "vector").mapInArrow(
        _build_blocks(width), _BLOCK_SCHEMA)

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = blocks.withColumn("segment", F.pmod(F.xxhash64("block"), F.lit(segments)).cast("int")
                             ).withColumn("batch", every(batches))
    right = asked.withColumn("batch", F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int")
                             ).withColumn("segment", every(segments))
    found = left.groupBy("batch", "segment").cogroup(right.groupBy("batch", "segment")).applyInArrow(
        _search(k, width), _RESULT_SCHEMA)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
