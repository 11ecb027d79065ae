"""Keep one row per key, chosen by an explicit order.

Raw extracts repeat rows and keys, and which copy survives must not depend on how
Spark happens to split the files.  Every operator here therefore takes an explicit
ordering (usually the extract position ``ingest_seq``).

They are written as aggregations rather than ``row_number()`` windows: an aggregation
combines rows inside each map task before the shuffle, so a hot key (one zip code, one
review id or one day holding a third of the table) reaches the reducer as one partial
row per task instead of as all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__picked"


def _rank_key(order: Sequence[Column]) -> Column:
    return order[0] if len(order) == 1 else F.struct(*order)


# Types whose aggregation buffers are fixed-width, so Spark can hash-aggregate them.
_FIXED_WIDTH = ("boolean", "tinyint", "smallint", "int", "bigint", "float", "double",
                "date", "timestamp", "timestamp_ntz")


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 columns: Sequence[str] | None = None, largest: bool = True) -> DataFrame:
    """One row per distinct ``keys``: the row whose ``order`` is largest (or smallest).

    ``order`` is compared left to right; it should be a total order inside each key
    (end it with a unique column such as ``ingest_seq``).  NULL keys form one group,
    as in ``GROUP BY``.  ``columns`` are the non-key columns to keep (default: all).
    The output has the key columns first, then ``columns``, each with its original
    type and the kept row's own values.

    When the order is one column and every kept column is fixed-width, each column is
    picked by its own ``max_by``/``min_by`` (consistent, as the order is unique), which
    Spark runs as a hash aggregation; otherwise the kept values travel as one struct.
    """
    keys = list(keys)
    kept = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    chooser = F.max_by if largest else F.min_by
    types = dict(df.dtypes)
    if len(order) == 1 and all(types.get(c) in _FIXED_WIDTH for c in kept):
        picked = df.groupBy(*keys).agg(*[chooser(F.col(c), order[0]).alias(c) for c in kept])
        return picked.select(*keys, *kept)
    rank = _rank_key(list(order))
    value = F.struct(*[F.col(c) for c in kept])
    picked = df.groupBy(*keys).agg(chooser(value, rank).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in kept])


def first_per_key(df: DataFrame, keys: Sequence[str], position: str = "ingest_seq",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The first row read per key: the smallest ``position``."""
    return pick_per_key(df, keys, [F.col(position)], columns, largest=False)


def last_per_key(df: DataFrame, keys: Sequence[str], position: str = "ingest_seq",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The last row read per key: the greatest ``position``."""
    return pick_per_key(df, keys, [F.col(position)], columns, largest=True)


def mark_winner(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                row_id: str, flag: str, largest: bool = True) -> DataFrame:
    """Keep every row and add ``flag``: true for exactly one row per key.

    The winner per key is chosen as in :func:`pick_per_key`, with ``row_id`` (unique
    per row, e.g. a file position) as the last tie-break, so even identical repeated
    rows get one winner.  Winners are found by an aggregation and joined back on
    ``row_id``, so a hot key never lands in one task.
    """
    chooser = F.max_by if largest else F.min_by
    rank = _rank_key(list(order) + [F.col(row_id)])
    winners = (df.groupBy(*keys)
               .agg(chooser(F.col(row_id), rank).alias("__winner"))
               .select(F.col("__winner")))
    joined = df.join(winners, df[row_id] == winners["__winner"], "left")
    return joined.withColumn(flag, F.col("__winner").isNotNull()).drop("__winner")
