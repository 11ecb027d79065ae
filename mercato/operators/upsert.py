"""Keyed merges of a batch of new row versions into a table.

Delta or Iceberg ``MERGE INTO`` is not assumed to be available, so a merge is the
declarative equivalent: the current rows whose key is not in the batch, plus the
batch's winning version per key.  The result is written to a *new* location by the
caller, which keeps every merge idempotent and restartable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.dedup import pick_per_key


def latest_versions(batch: DataFrame, key: Sequence[str], version: str,
                    columns: Sequence[str]) -> DataFrame:
    """The version with the greatest ``version`` value per key (key columns first)."""
    others = [c for c in columns if c not in key]
    return pick_per_key(batch, key, [F.col(version)], others + [version])


def keyed_upsert(current: DataFrame, batch: DataFrame, key: Sequence[str], version: str,
                 columns: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into ``current``: the batch's latest version per key replaces the
    current row whatever its age, or is inserted when the key is new.  Rows without a
    newer version keep their values.  Applying the same batch twice changes nothing."""
    incoming = latest_versions(batch, key, version, columns).select(*columns)
    kept = current.join(incoming.select(*key), list(key), "left_anti").select(*columns)
    return kept.unionByName(incoming)


def versioned_upsert(current: DataFrame, batch: DataFrame, key: Sequence[str], version: str,
                     columns: Sequence[str]) -> DataFrame:
    """Merge where ``current`` carries its own ``version`` column (NULL = oldest).

    A batch row wins only when its version is newer than the stored one (a stored
    NULL version always loses), so batches may arrive in any order and be replayed:
    the result depends only on the set of versions seen.  Output: ``columns`` plus
    ``version``.
    """
    incoming = latest_versions(batch, key, version, columns)
    stored = current.select(*columns, version)
    joined = stored.alias("s").join(incoming.alias("i"), list(key), "full_outer")
    newer = F.col(f"i.{version}").isNotNull() & (
        F.col(f"s.{version}").isNull() | (F.col(f"i.{version}") > F.col(f"s.{version}")))
    out = [F.col(k) for k in key]
    for c in [c for c in columns if c not in key] + [version]:
        out.append(F.when(newer, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)


def version_history(current: DataFrame, batch: DataFrame, key: str, version: str,
                    columns: Sequence[str], current_seen: Column) -> DataFrame:
    """Every version of each key with the period in which it was valid.

    Rows of ``current`` count as seen at ``current_seen``, rows of ``batch`` at their
    ``version`` time; at the same time the batch wins.  A version equal to the one before it
    is merged into that one.  Adds valid_from, valid_to (NULL for the last) and is_current.
    """
    row = F.struct(*columns).alias("row")
    seen = current.select(row, current_seen.alias("valid_from"), F.lit(False).alias("newer")).unionByName(
        batch.select(row, F.col(version).alias("valid_from"), F.lit(True).alias("newer")))
    # Repeated rows fall together inside each task, before any key is gathered.
    versions = seen.groupBy(F.col(f"row.{key}").alias("key"), "valid_from").agg(
        F.max_by("row", "newer").alias("row"))
    by_time = Window.partitionBy("key").orderBy("valid_from")
    changed = versions.withColumn("before", F.lag("row").over(by_time)).where(
        ~F.col("row").eqNullSafe(F.col("before")))
    valid_to = F.lead("valid_from").over(by_time)
    return changed.withColumn("valid_to", valid_to).select(
        "row.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
