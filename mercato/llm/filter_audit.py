"""What each filter of a set removes, in every order in which the filters could run.

Filters overlap: a document that one removes never reaches the next, so the figures of a
single run say little about a filter.  The sets of filters already applied form a lattice.
Every order is a path through it from the empty to the full set, and every edge adds one
filter.  What a filter removes on an edge depends only on that edge, so it is computed once.
Counting the paths into the start of an edge and out of its end tells how many orders use the
edge, which gives each filter's sum over all orders without following them one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored


def later_copies(docs: DataFrame, digest: str = "digest", id_column: str = "doc_id",
                 name: str = "is_copy") -> DataFrame:
    """``docs`` with a column that tells whether a row with a smaller id has the same digest.

    Only the first id of each digest is looked up, by digest and id together, so the rows of a
    large group of copies spread over all tasks.  A row without an id is never a copy and never
    makes another row one.  ``docs`` is read twice, so it should be a stored table.
    """
    firsts = docs.groupBy(F.col(digest).alias("_digest")).agg(F.min(id_column).alias("_first"))
    firsts = stored(firsts.where("_first is not null"), "first-copies")
    same = (F.col(digest) == F.col("_digest")) & (F.col(id_column) == F.col("_first"))
    copy = F.col("_digest").isNull() & F.col(id_column).isNotNull()
    return docs.join(firsts, same, "left").withColumn(name, copy).drop("_digest", "_first")


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For each set of filters, as a bit mask: the orders of its members, and of all others."""
    states = 1 << filters
    reaching, leaving = [1] + [0] * (states - 1), [0] * (states - 1) + [1]
    for state in range(states):
        for bit in (1 << f for f in range(filters)):
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in reversed(range(states)):
        for bit in (1 << f for f in range(filters)):
            if state & bit:
                leaving[state ^ bit] += leaving[state]
    return reaching, leaving


def _audit_part(counts: pd.DataFrame, filters: Sequence[str], marks: Sequence[str]) -> pd.DataFrame:
    """The audit of one part from its number of documents for each set of failed filters."""
    states = np.arange(1 << len(filters))
    survives = ((states[:, None] & states) == 0).astype(np.int64)
    failed = {name: np.bincount(counts["failed"], counts[name], len(states)).astype(np.int64)
              for name in ("documents", *marks)}
    left = {name: survives @ n for name, n in failed.items()}
    reaching, leaving = path_counts(len(filters))
    total, shapley = [], []
    for f in range(len(filters)):
        bit = 1 << f
        total.append(int(failed["documents"][states & bit > 0].sum()))
        shapley.append(sum(reaching[s] * leaving[s | bit] * int(left["documents"][s] - left["documents"][s | bit])
                           for s in range(len(states)) if not s & bit))
    rows = []
    for order in permutations(range(len(filters))):
        state, name = 0, "".join(filters[f] for f in order)
        for step, f in enumerate(order, 1):
            after = state | 1 << f
            lost = {n: int(values[state] - values[after]) for n, values in left.items()}
            rows.append((counts["part"].iloc[0], name, step, int(left["documents"][after]), lost["documents"],
                         total[f] - lost["documents"], int(failed["documents"][1 << f]),
                         *(lost[m] for m in marks), shapley[f]))
            state = after
    return pd.DataFrame(rows)


def audit_filters(docs: DataFrame, filters: dict[str, Column], part: Column,
                  marks: dict[str, Column] | None = None) -> DataFrame:
    """One row for each part, order of the filters and step of that order.

    ``filters`` maps a name to the condition under which a document fails that filter; NULL
    counts as passed.  ``marks`` maps names to conditions whose losses are counted apart, such
    as documents known to be good.  Columns:

    - part, filter_order (the names joined in their order), step (from 1),
    - kept: documents left after this step, removed: documents that this step takes away,
    - redundant: documents that fail this filter but were gone before,
    - unique_fails: documents that fail this filter only,
    - <mark>_lost: removed documents with that mark,
    - shapley: documents this filter removes, summed over all orders.

    Every order is listed, so the filters should be few: n filters give n! orders.  Documents
    are reduced to one count for each part and set of failed filters before anything is
    gathered.  An empty table gives no rows.
    """
    marks = marks or {}
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    marked = [F.count_if(mark).alias(name) for name, mark in marks.items()]
    counts = docs.groupBy(part.alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("documents"), *marked)
    lost = "".join(f"{name}_lost bigint, " for name in marks)
    schema = (f"part string, filter_order string, step int, kept bigint, removed bigint, "
              f"redundant bigint, unique_fails bigint, {lost}shapley bigint")
    names, mark_names = list(filters), list(marks)
    columns = schema.replace(",", "").split()[::2]

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        return _audit_part(group, names, mark_names).set_axis(columns, axis=1)

    return counts.groupBy("part").applyInPandas(audit, schema)
