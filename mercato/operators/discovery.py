"""Find the keys of tables, and the columns that refer to them, from the values alone."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from mercato.functions.text import NULL_TOKENS
from mercato.operators.contracts import sql_text
from mercato.sources.tables import ORDER_COLUMN


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _digest(columns: Collection[str], seed: int = 0) -> str:
    """SQL of a 64-bit hash that tells NULLs in different columns apart."""
    return f"xxhash64({', '.join([str(seed), *columns, *[f'{c} is null' for c in columns]])})"


def find_references(tables: Mapping[str, DataFrame], ignored: Collection[str] = (ORDER_COLUMN,)) -> DataFrame:
    """Every ordered pair of different columns that share a value, and how completely.

    Text columns are compared with text ones and whole numbers with whole numbers, exactly as
    stored.  NULLs and null tokens are no values.  ``child_rows`` counts the rows with a value in
    the child column and ``found_rows`` those whose value the parent column holds too.
    ``parent_unique`` tells whether each value of the parent column belongs to one row, identical
    repeated rows aside.

    All columns go through one index from values to the columns that hold them.  Rows are counted
    per value before they are shuffled, so a frequent value costs no more than a rare one, and no
    entry of the index is longer than the number of columns.
    """
    parts = []
    for name, table in tables.items():
        fields = [f for f in table.schema if f.name not in ignored]
        cells = [f"named_struct('held_by', named_struct('table', {sql_text(name)}, 'column', {sql_text(f.name)}), "
                 f"'is_text', {isinstance(f.dataType, StringType)}, 'value', cast({_quoted(f.name)} as string))"
                 for f in fields if isinstance(f.dataType, (StringType, IntegralType))]
        if cells:
            parts.append(table.selectExpr(f"{_digest([_quoted(f.name) for f in fields])} as row",
                                          f"inline(array({', '.join(cells)}))"))
    no_value = F.col("value").isNull() | (F.col("is_text") & F.col("value").isin(*NULL_TOKENS))
    counted = (reduce(DataFrame.unionByName, parts).where(~no_value)
               .groupBy("is_text", "value", "held_by")
               .agg(F.count("*").alias("rows"), (F.min("row") == F.max("row")).alias("one_row")))
    index = counted.groupBy("is_text", "value").agg(F.collect_list(F.struct("held_by", "rows", "one_row")).alias("holders"))
    pairs = (index.select(F.explode("holders").alias("child"), F.col("holders.held_by").alias("parents"))
             .select("child.*", F.explode("parents").alias("parent"))
             .groupBy(F.col("held_by").alias("child"), "parent")
             .agg(F.sum("rows").alias("found_rows"), F.bool_and("one_row").alias("one_row")))
    # The pair of a column with itself holds the figures of the whole column.
    itself = F.col("child") == F.col("parent")
    return pairs.select(
        "child", "parent", "found_rows",
        F.max(F.when(itself, F.col("found_rows"))).over(Window.partitionBy("child")).alias("child_rows"),
        F.bool_or(F.when(itself, F.col("one_row"))).over(Window.partitionBy("parent")).alias("parent_unique"),
    ).where(~itself).select(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
        "child_rows", "found_rows", "parent_unique")


_ColumnSet = frozenset[str]


# At most one value in so many is looked at first, which rules out most column sets.
_SLICES = 64


def _digests(table: DataFrame, halves: Collection[str] = ("high",)) -> DataFrame:
    """``high0``, ``high1``... with a digest of each column's value, ``null0``... and ``row`` with a digest of the row."""
    places = range(len(table.columns))
    digests = [f"{_digest([_quoted(c)], seed)} as {half}{i}"
               for seed, half in enumerate(halves, 1) for i, c in enumerate(table.columns)]
    nulls = [f"{_quoted(c)} is null as null{i}" for i, c in enumerate(table.columns)]
    return table.selectExpr(*digests, *nulls).selectExpr("*", f"xxhash64({', '.join(f'high{i}' for i in places)}) as row")


def _values(table: DataFrame, sets: Mapping[int, _ColumnSet], halves: Collection[str] = ("high",)) -> DataFrame:
    """For each row and numbered column set: a digest of the value, and whether it holds a NULL, beside those of the row."""
    values = []
    for number, columns in sets.items():
        members = [i for i, c in enumerate(table.columns) if c in columns]
        digests = [f"'{half}', xxhash64({', '.join(f'{half}{i}' for i in members)})" for half in halves]
        values.append(f"named_struct('set', {number}, {', '.join(digests)}, 'has_null', {' or '.join(f'null{i}' for i in members)})")
    return _digests(table, halves).selectExpr("*", f"inline(array({', '.join(values)}))")


def _by_table(numbered: list[tuple[str, _ColumnSet]]) -> dict[str, dict[int, _ColumnSet]]:
    return {name: {i: columns for i, (owner, columns) in enumerate(numbered) if owner == name}
            for name in dict(numbered)}


def _agreements(tables: Mapping[str, DataFrame], wanted: Collection[tuple[str, _ColumnSet]]) -> set[tuple[str, _ColumnSet]]:
    """Column sets in which different rows agree, each holding one of the wanted sets.

    Only a slice of the values of a set is shuffled.  What is found is certain, but a set for
    which nothing is found may still repeat.
    """
    numbered = list(wanted)
    if not numbered:
        return set()
    places = range(max(len(tables[name].columns) for name, _ in numbered))
    parts = [_values(tables[name], sets).where(F.pmod("high", F.lit(max(_SLICES, len(sets)))) == 0).select(
        "set", "high", *[F.col(f"high{i}") if i < len(tables[name].columns) else F.lit(0).cast("long").alias(f"high{i}")
                         for i in places]) for name, sets in _by_table(numbered).items()]
    groups = reduce(DataFrame.unionByName, parts).groupBy("set", "high").agg(F.array_compact(F.array(*[
        F.when(F.min(f"high{i}") == F.max(f"high{i}"), F.lit(i)) for i in places])).alias("agreed"))
    # Of each set, the most columns that agree while a certain one differs.
    found = groups.select("set", "agreed", F.explode(F.array_except(F.array(*map(F.lit, places)), "agreed")).alias("differs")
                          ).groupBy("set", "differs").agg(F.max_by("agreed", F.size("agreed")))
    return {(name, frozenset(c for i, c in enumerate(tables[name].columns) if i in agreed))
            for name, agreed in ((numbered[i][0], agreed) for i, _, agreed in found.collect())}


def _distinct_counts(tables: Mapping[str, DataFrame], wanted: Collection[tuple[str, _ColumnSet]],
                     halves: Collection[str] = ("high",)) -> dict[tuple[str, _ColumnSet], tuple[int, bool, set[tuple[int, int]]]]:
    """How many distinct values of each wanted column set belong to different rows, and whether any value holds a NULL.

    A few pairs of such rows are named by their digests.  One job measures all sets.  It shuffles
    digests of each distinct value, not the rows.  With one of the ``halves`` it shuffles less, but
    different values of a large table may meet by chance.  Sets of a table without rows are left out.
    """
    numbered = list(wanted)
    if not numbered:
        return {}
    # Each table has a shuffle of its own, so that a task holds values of one table only.
    parts = [_values(tables[name], sets, halves).groupBy("set", *halves, "has_null").agg(
        F.min("row").alias("first"), F.max("row").alias("last")) for name, sets in _by_table(numbered).items()]
    shared = F.col("first") != F.col("last")
    pairs = [F.struct(pick(F.when(shared, F.col(one))), pick_by(other, F.when(shared, F.col(one))))
             for one, other in (("first", "last"), ("last", "first"))
             for pick, pick_by in ((F.min, F.min_by), (F.max, F.max_by))]
    counts = reduce(DataFrame.unionByName, parts).groupBy("set").agg(F.count_if(shared), F.bool_or("has_null"), F.array(*pairs))
    return {numbered[i]: (count, has_null, {tuple(pair) for pair in found} if count else set())
            for i, count, has_null, found in counts.collect()}


def _common_columns(tables: Mapping[str, DataFrame], pairs: Mapping[str, set[tuple[int, int]]]) -> set[tuple[str, _ColumnSet]]:
    """The columns in which each pair of rows, named by their digests, agrees."""
    parts = [_digests(tables[name]).where(F.col("row").isin({row for pair in found for row in pair})).select(
        F.lit(name).alias("table"), "row", F.array(*[f"high{i}" for i in range(len(tables[name].columns))]).alias("digests"))
        for name, found in pairs.items() if found]
    if not parts:
        return set()
    rows = {(name, row): digests for name, row, digests in reduce(DataFrame.unionByName, parts).distinct().collect()}
    return {(name, frozenset(c for c, a, b in zip(tables[name].columns, rows[name, one], rows[name, other], strict=True) if a == b))
            for name, found in pairs.items() for one, other in found}


def _smallest_outside(columns: Collection[str], agreeing: Collection[_ColumnSet]) -> set[_ColumnSet]:
    """Every smallest set of one or more ``columns`` that none of the agreeing sets contains."""
    smallest = {frozenset([c]) for c in columns}
    for agreed in agreeing:
        within = {s for s in smallest if s <= agreed}
        smallest -= within
        smallest |= {s | {c} for s in within for c in set(columns) - agreed if not any(k <= s | {c} for k in smallest)}
    return smallest


def find_candidate_keys(spark: SparkSession, tables: Mapping[str, DataFrame],
                        ignored: Collection[str] = (ORDER_COLUMN,)) -> DataFrame:
    """Every smallest set of columns that tells all different rows of its table apart.

    Identical rows count once and NULLs equal each other.  ``key_columns`` joins the column names
    in alphabetical order by ","; ``has_null`` marks keys with a NULL in some row.  A table
    without rows has no key.

    No set is a key if different rows are known to agree in its columns.  Such rows are first
    sought in a slice of the values.  Then only the smallest sets that no known agreement rules out
    are measured on all values, those of all tables together.  Where one repeats, a few of its rows
    show which other columns agree too, which rules out larger sets before they are measured.
    Only counts, column sets and digests of a few rows reach the driver.
    """
    tables = {name: table.drop(*ignored) for name, table in tables.items()}
    tables = {name: table for name, table in tables.items() if table.columns}
    agreeing = _agreements(tables, {(name, frozenset(some)) for name, table in tables.items()
                                    for size in (1, 2) for some in combinations(table.columns, size)})
    measured = {}
    while True:
        smallest = {(name, columns) for name, table in tables.items()
                    for columns in _smallest_outside(table.columns, {c for owner, c in agreeing if owner == name})}
        wanted = {s for s in smallest if s not in measured or measured[s][0]}
        if not wanted:
            break
        # A set measured before is back if its digests met by chance, so that whole ones are compared.
        found = _distinct_counts(tables, wanted - measured.keys())
        found |= _distinct_counts(tables, wanted & measured.keys(), ("high", "low"))
        measured |= found
        empty = {name for name, _ in wanted - found.keys()}
        tables = {name: table for name, table in tables.items() if name not in empty}
        agreeing |= _common_columns(tables, {name: {pair for (owner, _), (_, _, pairs) in found.items() if owner == name
                                                    for pair in pairs} for name in tables})
    keys = [(name, ",".join(sorted(columns)), measured[name, columns][1]) for name, columns in smallest]
    return spark.createDataFrame(sorted(keys), "table_name string, key_columns string, has_null boolean")
