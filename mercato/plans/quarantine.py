"""Ingest raw tables without stopping at bad rows.

A row that breaks a rule of its table is set aside, and so is a row that refers to nothing that
was accepted.  As parents come first, rejection spreads from customers to their orders and on to
lines and reviews.  Every row ends in exactly one place: the Bronze table or the rows set aside,
with their raw values and every reason, so that they can be mended and ingested later.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.operators.contracts import observed_metrics
from mercato.plans.layers import bronze_checked
from mercato.session import new_run_dir
from mercato.sources import tables as T

# For each table: its column and the parent table and column that must hold the value.
PARENTS = {
    T.ORDERS: [("customer_id", T.CUSTOMERS, "customer_id")],
    T.ITEMS: [("order_id", T.ORDERS, "order_id"), ("product_id", T.PRODUCTS, "product_id"),
              ("seller_id", T.SELLERS, "seller_id")],
    T.REVIEWS: [("order_id", T.ORDERS, "order_id")],
}

REPORT_SCHEMA = "table_name string, rows_read bigint, accepted bigint, broken bigint, orphans bigint"


def judged(raw: DataFrame, name: str, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """The Bronze columns of a raw table with what is wrong with each row.

    ``broken_rules`` lists each broken rule as "column rule", ``missing_parents`` each column whose
    value is NULL or in no row of ``accepted[parent]``.  ``raw`` holds the row as it arrived.
    """
    typed, rules, helpers = bronze_checked(raw.withColumn("_raw", F.struct("*")), name)
    broken = F.array_compact(F.array(*[F.when(rule.violated(), f"{rule.column} {rule.rule}") for rule in rules]))
    rows = typed.withColumn("_broken", broken).drop(*helpers)
    missing = []
    for i, (column, parent, key) in enumerate(PARENTS.get(name, [])):
        known = accepted[parent].select(F.col(key).alias(f"_key{i}")).where(f"_key{i} is not null").distinct()
        rows = rows.join(known, F.col(column) == F.col(f"_key{i}"), "left")
        missing.append(F.when(F.col(f"_key{i}").isNull(), f"{column} not in {parent}"))
    return rows.withColumn("_missing", F.array_compact(F.array(*missing).cast("array<string>"))).drop(
        *[f"_key{i}" for i in range(len(missing))])


def ingest_with_quarantine(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write accepted rows to ``<out_dir>/bronze/<table>``, all others to ``<out_dir>/set_aside/<table>``.

    Rows set aside have the columns broken_rules, missing_parents and raw.  A row that breaks a
    rule counts as broken, whether or not its parents are missing too.  Returns for each table
    rows_read, accepted, broken and orphans.  A table whose parents are not in ``raw`` cannot be
    judged and raises KeyError.
    """
    accepted: dict[str, DataFrame] = {}
    counts: dict[str, tuple] = {}

    def ingest(name: str) -> None:
        rows = judged(raw[name], name, accepted)
        good = (F.size("_broken") == 0) & (F.size("_missing") == 0)
        path, seen = f"{out_dir}/bronze/{name}", Observation(f"set_aside_{name}")
        rows.where(good).drop("_raw", "_broken", "_missing").write.parquet(path)
        (rows.where(~good).select(F.col("_broken").alias("broken_rules"), F.col("_missing").alias("missing_parents"),
                                  F.col("_raw").alias("raw"))
         .observe(seen, F.count_if(F.size("broken_rules") > 0).alias("broken"), F.count(F.lit(1)).alias("rows"))
         .write.parquet(f"{out_dir}/set_aside/{name}"))
        accepted[name] = spark.read.parquet(path)
        aside = observed_metrics(seen) or {"broken": 0, "rows": 0}
        counts[name] = (name, raw[name].count(), accepted[name].count(), aside["broken"], aside["rows"] - aside["broken"])

    left = [name for name in T.SOURCE_TABLES if name in raw]
    with ThreadPoolExecutor(max_workers=8) as pool:
        while left:
            ready = [n for n in left if not any(parent in left for _, parent, _ in PARENTS.get(n, []))]
            list(pool.map(ingest, ready))
            left = [n for n in left if n not in ready]
    return spark.createDataFrame([counts[name] for name in T.SOURCE_TABLES if name in counts], REPORT_SCHEMA)


def raw_quarantine_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw tables of ``folder`` into a new folder of the shared one."""
    return ingest_with_quarantine(spark, T.read_tables(spark, folder), new_run_dir(spark, "quarantine"))
