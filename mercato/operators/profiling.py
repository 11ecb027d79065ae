"""Profiles and audits of arbitrary DataFrames.

Each function takes named tables (``name -> DataFrame``) and returns a small report
DataFrame; none raises.  Column statistics of one table are computed in a single
aggregation over that table, so a table is scanned once per kind of report, and only
the report (one row per table or column) is ever materialised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from mercato.operators.contracts import sql_text, surplus_rows

TOP_COLUMNS = 10

# Sketch size for approximate distinct counts: 2^16 buckets keep the relative error
# near 0.4%, and small cardinalities are counted exactly by the sketch's list mode.
HLL_LG_CONFIG_K = 16


def type_name(data_type: str) -> str:
    """Report name of a Spark type: timestamps with or without zone are 'timestamp'."""
    return "timestamp" if data_type.startswith("timestamp") else data_type


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _per_column(df: DataFrame, table: str, stat, value_name: str) -> DataFrame:
    """One aggregation over ``df`` giving ``stat(column)`` per column, as rows."""
    names = df.columns
    one_row = df.agg(*[stat(n).alias(f"c{i}") for i, n in enumerate(names)])
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("column_name"),
                        F.lit(i + 1).cast("long").alias("position"),
                        F.col(f"c{i}").alias(value_name))
               for i, n in enumerate(names)]
    return one_row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _top_per_table(rows: DataFrame, value: str, k: int) -> DataFrame:
    order = Window.partitionBy("table_name").orderBy(F.col(value).desc(), F.col("column_name"))
    return (rows.withColumn("__rank", F.row_number().over(order))
            .where(F.col("__rank") <= k).drop("__rank"))


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, position, null_count) for every column."""
    return _union([_per_column(df, name, lambda c: F.count_if(F.col(c).isNull()), "null_count")
                   for name, df in tables.items()])


def profile_null_counts(tables: Mapping[str, DataFrame], k: int = TOP_COLUMNS) -> DataFrame:
    """Per table, the ``k`` columns with the most NULLs (ties by column name)."""
    return _top_per_table(null_counts(tables), "null_count", k).select(
        "table_name", "column_name", "null_count")


def _normalised_value(df: DataFrame, column: str) -> Column:
    kind = dict(df.dtypes)[column]
    col = F.col(column)
    if kind in ("double", "float"):
        # -0.0 and 0.0 are one value.
        return F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col


def distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact distinct non-NULL values per column.

    Spark plans several distinct counts of one table as one expanded aggregation
    whose partial step de-duplicates inside each task before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        parts.append(_per_column(
            df, name, lambda c, df=df: F.count_distinct(_normalised_value(df, c)),
            "distinct_count"))
    return _union(parts)


def profile_cardinality(tables: Mapping[str, DataFrame], k: int = TOP_COLUMNS) -> DataFrame:
    """Per table, the ``k`` columns with the most distinct values (exact counts)."""
    return _top_per_table(distinct_counts(tables), "distinct_count", k).select(
        "table_name", "column_name", "distinct_count")


def _sketchable(df: DataFrame, column: str) -> Column:
    """The column in a type the HLL sketch accepts (long, string), value-preserving."""
    kind = dict(df.dtypes)[column]
    col = F.col(column)
    if kind in ("bigint", "int", "smallint", "tinyint", "string"):
        return col
    if kind in ("double", "float"):
        return F.when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))
    return col.cast("string")


def profile_cardinality_approx(tables: Mapping[str, DataFrame],
                               lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Approximate distinct non-NULL counts for every column of every table.

    Uses mergeable HLL sketches: each task builds a fixed-size sketch per column and
    only sketches are shuffled, so memory does not grow with the data.
    """
    parts = []
    for name, df in tables.items():
        def stat(c, df=df):
            sketch = F.hll_sketch_agg(_sketchable(df, c), lg_config_k)
            return F.coalesce(F.hll_sketch_estimate(sketch).cast("double"), F.lit(0.0))
        parts.append(_per_column(df, name, stat, "approx_distinct"))
    return _union(parts).select("table_name", "column_name", "approx_distinct")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns, NULL cells and a type histogram per table."""
    parts = []
    for name, df in tables.items():
        histogram: dict[str, int] = {}
        for _, kind in df.dtypes:
            histogram[type_name(kind)] = histogram.get(type_name(kind), 0) + 1
        type_map = F.create_map(*[x for k, v in sorted(histogram.items())
                                  for x in (F.lit(k), F.lit(v).cast("long"))])
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), nulls.cast("long").alias("null_cells"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(len(df.columns)).cast("long").alias("columns"),
                             "null_cells", type_map.alias("type_counts")))
    return _union(parts)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, non-NULL count and date-candidate mark (by name) per column."""
    parts = []
    for name, df in tables.items():
        kinds = dict(df.dtypes)
        counts = _per_column(df, name, lambda c: F.count(F.col(c)), "non_null")
        types = F.create_map(*[x for c in df.columns
                               for x in (F.lit(c), F.lit(type_name(kinds[c])))])
        lowered = F.lower(F.col("column_name"))
        parts.append(counts.select(
            "table_name", "column_name", "position",
            types[F.col("column_name")].alias("data_type"), "non_null",
            (lowered.contains("date") | lowered.contains("timestamp")).alias("date_candidate")))
    return _union(parts)


def key_duplicates(tables: Mapping[str, DataFrame],
                   keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Surplus rows per key (k copies of a key add k-1); NULL key parts are equal."""
    parts = []
    for name, key in keys.items():
        if name not in tables:
            continue
        parts.append(surplus_rows(tables[name], key).select(
            F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
            F.col("violations").alias("duplicates")))
    return _union(parts)


def critical_nulls(tables: Mapping[str, DataFrame],
                   columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """NULL counts for selected columns of selected tables."""
    parts = []
    for name, cols in columns.items():
        if name not in tables:
            continue
        df = tables[name].select(*cols)
        parts.append(_per_column(df, name, lambda c: F.count_if(F.col(c).isNull()),
                                 "null_count").select("table_name", "column_name", "null_count"))
    return _union(parts)


def duplicate_rows(tables: Mapping[str, DataFrame], ignore: Sequence[str] = ()) -> DataFrame:
    """Surplus fully identical rows per table, ignoring columns such as file positions."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in ignore]
        parts.append(surplus_rows(df.select(*cols), cols).select(
            F.lit(name).alias("table_name"), F.col("violations").alias("duplicates")))
    return _union(parts)


@dataclass(frozen=True)
class Relation:
    """A child key that should be found among parent keys."""

    name: str
    child: DataFrame
    child_key: str
    parent: DataFrame
    parent_key: str


def _child_key_counts(rel: Relation) -> DataFrame:
    """Child rows per key value, counted inside each task first: a hot key (one
    product holding a large share of all lines) becomes one partial row per task."""
    return rel.child.groupBy(F.col(rel.child_key).alias("__key")).agg(
        F.count(F.lit(1)).alias("__rows"))


def _matched(rel: Relation) -> DataFrame:
    parents = rel.parent.select(F.col(rel.parent_key).alias("__parent")).distinct()
    counts = _child_key_counts(rel)
    return counts.join(parents, counts["__key"] == parents["__parent"], "left") \
        .select("__rows", F.col("__parent").isNotNull().alias("found"))


def foreign_key_outcomes(relations: Sequence[Relation]) -> DataFrame:
    """(relation, found, rows): child rows with and without a parent; a NULL child key
    is not found.  Only outcomes that occur are listed."""
    parts = [_matched(rel).groupBy("found").agg(F.sum("__rows").cast("long").alias("rows"))
             .select(F.lit(rel.name).alias("relation"), "found", "rows")
             for rel in relations]
    return _union(parts)


def foreign_key_orphans(relations: Sequence[Relation]) -> DataFrame:
    """(relation, child_rows, orphan_rows) for every relation."""
    parts = [_matched(rel).agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(~F.col("found"), F.col("__rows"))), F.lit(0))
        .cast("long").alias("orphan_rows"))
        .select(F.lit(rel.name).alias("relation"), "child_rows", "orphan_rows")
        for rel in relations]
    return _union(parts)


def column_stats(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """Per column of every table, from one aggregation per table: position, type,
    rows, null_count, non_null and (exact) distinct_count.

    The reports below derive from this frame, so a profile of many columns scans each
    table once.  ``distinct=False`` skips the exact distinct counts, the costly part.
    """
    parts = []
    for name, df in tables.items():
        kinds = dict(df.dtypes)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            if distinct:
                aggs.append(F.count_distinct(_normalised_value(df, c)).alias(f"d{i}"))
        entries = ", ".join(
            f"{sql_text(c)}, {i + 1}L, {sql_text(type_name(kinds[c]))}, "
            f"n{i}, {f'd{i}' if distinct else 'CAST(NULL AS BIGINT)'}"
            for i, c in enumerate(df.columns))
        rows = F.expr(f"stack({len(df.columns)}, {entries}) AS "
                      "(column_name, position, data_type, null_count, distinct_count)")
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "rows", rows)
                     .withColumn("non_null", F.col("rows") - F.col("null_count")))
    return _union(parts)


def null_counts_from(stats: DataFrame, k: int = TOP_COLUMNS) -> DataFrame:
    return _top_per_table(stats, "null_count", k).select("table_name", "column_name",
                                                         "null_count")


def cardinality_from(stats: DataFrame, k: int = TOP_COLUMNS) -> DataFrame:
    return _top_per_table(stats, "distinct_count", k).select("table_name", "column_name",
                                                             "distinct_count")


def columns_from(stats: DataFrame) -> DataFrame:
    lowered = F.lower(F.col("column_name"))
    return stats.select("table_name", "column_name", "position", "data_type", "non_null",
                        (lowered.contains("date") | lowered.contains("timestamp"))
                        .alias("date_candidate"))


def tables_from(stats: DataFrame) -> DataFrame:
    """Rows, columns, NULL cells and type histogram per table, from column stats."""
    per_type = stats.groupBy("table_name", "data_type").agg(F.count(F.lit(1)).alias("n"))
    histogram = per_type.groupBy("table_name").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("data_type", "n"))))
        .alias("type_counts"))
    shape = stats.groupBy("table_name").agg(
        F.first("rows").alias("rows"), F.count(F.lit(1)).alias("columns"),
        F.sum("null_count").cast("long").alias("null_cells"))
    return shape.join(histogram, "table_name").select(
        "table_name", "rows", "columns", "null_cells", "type_counts")


SANITY_SCHEMA = StructType([StructField("table_name", StringType(), False),
                            StructField("present", BooleanType(), False),
                            StructField("rows", LongType(), True)])

TYPE_COUNTS = MapType(StringType(), LongType())


def table_presence(spark: SparkSession, names: Sequence[str], database: str | None = None
                   ) -> DataFrame:
    """Whether each catalog table exists and its row count (NULL when absent).

    The rows are counted when the report is read, so a report that nobody reads costs no scan.
    """
    report = spark.createDataFrame([], SANITY_SCHEMA)
    for name in names:
        qualified = f"{database}.{name}" if database else name
        present = spark.catalog.tableExists(qualified)
        rows = (spark.table(qualified).agg(F.count(F.lit(1)).alias("rows")) if present
                else spark.range(1).select(F.lit(None).cast("long").alias("rows")))
        report = report.unionByName(
            rows.select(F.lit(name).alias("table_name"), F.lit(present).alias("present"), "rows"))
    return report
