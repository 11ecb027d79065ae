"""The order change feed applied as a Structured Streaming query.

New order versions arrive as Parquet files.  The merged orders table is kept as a base
table plus one delta folder per micro-batch:

* each micro-batch reduces its rows to the newest version per order and writes them to
  its own delta folder, so its cost grows with the batch, not with the table;
* the current table is read as the base rows without any newer version, plus the
  version with the greatest ``extracted_at`` per order over all deltas.  The result
  therefore does not depend on how the feed is split into batches or in which order
  versions arrive, and repeated rows change nothing.

Exactly-once without a transactional table format: a batch's folder name is its batch
id, and a replayed batch (after a stop between writing and committing progress) reads
the same input and rewrites the same folder.  Only folders with a completed write are
read.  :func:`compact` folds the deltas into a new base when they grow.  The checkpoint
and table folders must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.star import ORDER_COLUMNS
from mercato.operators.upsert import latest_versions, versioned_upsert
from mercato.sources.files import is_complete, is_directory, list_children, split_file_path

VERSION = "extracted_at"
KEY = ["order_id"]
_BATCH = "batch="


def _generations(spark: SparkSession, table_dir: str) -> list[int]:
    found = []
    for name, is_dir in list_children(spark, table_dir):
        if is_dir and name.startswith("base=") and is_complete(spark, f"{table_dir}/{name}"):
            found.append(int(name[len("base="):]))
    return sorted(found)


def _base_path(table_dir: str, generation: int) -> str:
    return f"{table_dir.rstrip('/')}/base={generation:06d}"


def _delta_root(table_dir: str, generation: int) -> str:
    return f"{table_dir.rstrip('/')}/delta-{generation:06d}"


def _completed_deltas(spark: SparkSession, table_dir: str, generation: int) -> list[str]:
    root = _delta_root(table_dir, generation)
    return [f"{root}/{name}" for name, is_dir in sorted(list_children(spark, root))
            if is_dir and name.startswith(_BATCH) and is_complete(spark, f"{root}/{name}")]


def initialise(spark: SparkSession, base: DataFrame, table_dir: str) -> None:
    """Write the starting table as the first base, unless one exists.  Its rows carry
    no version (NULL), so any version from the feed replaces them."""
    if _generations(spark, table_dir):
        return
    start = base.select(*ORDER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias(VERSION))
    start.write.mode("overwrite").parquet(_base_path(table_dir, 0))


def _merged(spark: SparkSession, table_dir: str) -> DataFrame:
    """Base plus deltas, with each order's version (NULL for untouched base rows)."""
    generations = _generations(spark, table_dir)
    if not generations:
        raise FileNotFoundError(f"no base table under {table_dir}")
    generation = generations[-1]
    base = spark.read.parquet(_base_path(table_dir, generation))
    deltas = _completed_deltas(spark, table_dir, generation)
    if not deltas:
        return base.select(*ORDER_COLUMNS, VERSION)
    versions = spark.read.parquet(*deltas)
    return versioned_upsert(base, versions, KEY, VERSION, ORDER_COLUMNS)


def current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged orders table: per order the newest version over the base and every
    completed delta (a base row without a version loses to any delta)."""
    return _merged(spark, table_dir).select(*ORDER_COLUMNS)


def merge_batch(spark: SparkSession, table_dir: str):
    """A ``foreachBatch`` function that records one micro-batch's newest versions."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        generation = _generations(spark, table_dir)[-1]
        newest = latest_versions(batch, KEY, VERSION, ORDER_COLUMNS)
        path = f"{_delta_root(table_dir, generation)}/{_BATCH}{batch_id:012d}"
        newest.write.mode("overwrite").parquet(path)
    return merge


def compact(spark: SparkSession, table_dir: str) -> None:
    """Fold every completed delta into a new base generation.

    Later batches write their deltas next to the new base; the old generation's files
    stay where they are.  Run it between stream runs, not while a batch is writing.
    """
    generation = _generations(spark, table_dir)[-1]
    _merged(spark, table_dir).write.mode("overwrite").parquet(
        _base_path(table_dir, generation + 1))


def apply_change_feed(spark: SparkSession, feed_path: str, base: DataFrame, table_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      schema=None) -> DataFrame:
    """Run the change-feed stream over every file available now, then return the table.

    ``feed_path`` is a folder of Parquet order versions (sub-folders included) or one
    Parquet file; files added later are picked up by the next run, which resumes from
    ``checkpoint_dir``.
    """
    initialise(spark, base, table_dir)
    schema = schema or spark.read.parquet(feed_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, feed_path):
        # Batches of the feed may arrive as folders written by Spark jobs.
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    else:
        # A file stream watches a folder; a single file is watched through its folder
        # with a name filter.
        feed_path, name = split_file_path(feed_path)
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(feed_path).select(*ORDER_COLUMNS, F.col(VERSION))
    query = (stream.writeStream
             .foreachBatch(merge_batch(spark, table_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_orders(spark, table_dir)
