"""Profiling and integrity audits of the raw marketplace tables.

These look at the tables as stored, before any contract: null tokens are still text.
They report and never raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import date_key
from mercato.operators import profiling as P
from mercato.operators.discovery import find_candidate_keys, find_references
from mercato.operators.star import dim_date
from mercato.sources import tables as T

# Primary keys of the keyed source tables.
PRIMARY_KEYS = {
    T.CUSTOMERS: ("customer_id",),
    T.ORDERS: ("order_id",),
    T.ITEMS: ("order_id", "order_item_id"),
    T.PRODUCTS: ("product_id",),
    T.SELLERS: ("seller_id",),
    T.REVIEWS: ("review_id",),
}

# Identifier columns the star schema depends on.
CRITICAL_COLUMNS = {
    T.CUSTOMERS: ("customer_id", "customer_unique_id"),
    T.ORDERS: ("order_id", "customer_id"),
    T.ITEMS: ("order_id", "product_id", "seller_id"),
    T.PRODUCTS: ("product_id",),
    T.SELLERS: ("seller_id",),
}


def key_duplicates(raw: dict[str, DataFrame]) -> DataFrame:
    return P.key_duplicates(raw, PRIMARY_KEYS)


def critical_nulls(raw: dict[str, DataFrame]) -> DataFrame:
    return P.critical_nulls(raw, CRITICAL_COLUMNS)


def duplicate_rows(raw: dict[str, DataFrame]) -> DataFrame:
    return P.duplicate_rows(raw, ignore=(T.ORDER_COLUMN,))


def source_relations(raw: dict[str, DataFrame]) -> list[P.Relation]:
    """Orders to customers, lines to orders, lines to products."""
    return [
        P.Relation("orders_customers", raw[T.ORDERS], "customer_id",
                   raw[T.CUSTOMERS], "customer_id"),
        P.Relation("items_orders", raw[T.ITEMS], "order_id", raw[T.ORDERS], "order_id"),
        P.Relation("items_products", raw[T.ITEMS], "product_id", raw[T.PRODUCTS], "product_id"),
    ]


def foreign_keys(raw: dict[str, DataFrame]) -> DataFrame:
    return P.foreign_key_outcomes(source_relations(raw))


def all_relations(raw: dict[str, DataFrame]) -> list[P.Relation]:
    """Every documented source relation and every foreign key of the star schema."""
    orders, items = raw[T.ORDERS], raw[T.ITEMS]
    calendar = dim_date(orders, items).select("date_id")
    line_orders = items.select("order_id").join(
        orders.select("order_id", "customer_id",
                      date_key(F.col("order_purchase_timestamp")).alias("purchase_date_id")),
        "order_id", "left")
    order_days = orders.select(date_key(F.col("order_purchase_timestamp")).alias("date_id"))
    shipping_days = items.select(date_key(F.col("shipping_limit_date")).alias("date_id"))
    return source_relations(raw) + [
        P.Relation("items_sellers", items, "seller_id", raw[T.SELLERS], "seller_id"),
        P.Relation("reviews_orders", raw[T.REVIEWS], "order_id", orders, "order_id"),
        P.Relation("items_customers", line_orders, "customer_id",
                   raw[T.CUSTOMERS], "customer_id"),
        P.Relation("orders_dates", order_days, "date_id", calendar, "date_id"),
        P.Relation("items_purchase_dates", line_orders, "purchase_date_id",
                   calendar, "date_id"),
        P.Relation("items_shipping_dates", shipping_days, "date_id", calendar, "date_id"),
    ]


def all_foreign_keys(raw: dict[str, DataFrame]) -> DataFrame:
    return P.foreign_key_orphans(all_relations(raw))


def raw_profile(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every raw-data profile and audit, by report name (lazy DataFrames).

    The four column profiles share one statistics pass per table; its result (one row
    per column) is cached, so each table is scanned once for all four.
    """
    stats = P.column_stats(raw).cache()
    return {
        "profile_tables": P.tables_from(stats),
        "profile_columns": P.columns_from(stats),
        "profile_null_counts": P.null_counts_from(stats),
        "profile_cardinality": P.cardinality_from(stats),
        "audit_key_duplicates": key_duplicates(raw),
        "audit_critical_nulls": critical_nulls(raw),
        "audit_foreign_keys": foreign_keys(raw),
        "audit_duplicate_rows": duplicate_rows(raw),
    }


# --- Statements in DuckDB SQL over the raw tables ---------------------------

_POSITIONED = (T.ORDERS, T.REVIEWS, T.GEOLOCATION)


def _surplus_sql(table: str, keys: str) -> str:
    return (f"(SELECT coalesce(sum(n - 1), 0)::BIGINT FROM "
            f"(SELECT count(*) AS n FROM {table} GROUP BY {keys}))")


AUDIT_KEY_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"{_surplus_sql(t, ', '.join(k))} AS duplicates"
    for t, k in PRIMARY_KEYS.items())

AUDIT_CRITICAL_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM {t}"
    for t, cols in CRITICAL_COLUMNS.items() for c in cols)


def _duplicates_sql(table: str) -> str:
    columns = "* EXCLUDE (ingest_seq)" if table in _POSITIONED else "*"
    return (f"SELECT '{table}' AS table_name, coalesce(sum(n - 1), 0)::BIGINT AS duplicates "
            f"FROM (SELECT {columns}, count(*) AS n FROM {table} GROUP BY ALL)")


AUDIT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(_duplicates_sql(t) for t in T.RAW_TABLES)

_SOURCE_RELATIONS = (
    ("orders_customers", "market_orders", "customer_id", "customers", "customer_id"),
    ("items_orders", "order_items", "order_id", "market_orders", "order_id"),
    ("items_products", "order_items", "product_id", "products", "product_id"),
)


def _found_sql(name: str, child: str, child_key: str, parent: str, parent_key: str) -> str:
    return (f"SELECT '{name}' AS relation, p.k IS NOT NULL AS found, count(*)::BIGINT AS rows "
            f"FROM {child} c LEFT JOIN (SELECT DISTINCT {parent_key} AS k FROM {parent}) p "
            f"ON c.{child_key} = p.k GROUP BY 2")


AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_found_sql(*r) for r in _SOURCE_RELATIONS)

_STAR_CHILDREN = """
WITH line_orders AS (
  SELECT i.order_id, o.customer_id,
         (year(o.order_purchase_timestamp) * 10000 + month(o.order_purchase_timestamp) * 100
          + day(o.order_purchase_timestamp))::BIGINT AS purchase_date_id
  FROM order_items i LEFT JOIN market_orders o ON i.order_id = o.order_id
),
days AS (
  SELECT order_purchase_timestamp::DATE AS d FROM market_orders
  UNION SELECT shipping_limit_date::DATE FROM order_items
),
calendar AS (SELECT (year(d) * 10000 + month(d) * 100 + day(d))::BIGINT AS date_id
             FROM days WHERE d IS NOT NULL),
order_days AS (
  SELECT (year(order_purchase_timestamp) * 10000 + month(order_purchase_timestamp) * 100
          + day(order_purchase_timestamp))::BIGINT AS date_id FROM market_orders),
shipping_days AS (
  SELECT (year(shipping_limit_date) * 10000 + month(shipping_limit_date) * 100
          + day(shipping_limit_date))::BIGINT AS date_id FROM order_items)
"""

_ALL_RELATIONS = _SOURCE_RELATIONS + (
    ("items_sellers", "order_items", "seller_id", "sellers", "seller_id"),
    ("reviews_orders", "order_reviews", "order_id", "market_orders", "order_id"),
    ("items_customers", "line_orders", "customer_id", "customers", "customer_id"),
    ("orders_dates", "order_days", "date_id", "calendar", "date_id"),
    ("items_purchase_dates", "line_orders", "purchase_date_id", "calendar", "date_id"),
    ("items_shipping_dates", "shipping_days", "date_id", "calendar", "date_id"),
)


def _orphans_sql(name: str, child: str, child_key: str, parent: str, parent_key: str) -> str:
    return (f"SELECT '{name}' AS relation, count(*)::BIGINT AS child_rows, "
            f"count(*) FILTER (WHERE p.k IS NULL)::BIGINT AS orphan_rows "
            f"FROM {child} c LEFT JOIN (SELECT DISTINCT {parent_key} AS k FROM {parent}) p "
            f"ON c.{child_key} = p.k")


AUDIT_ALL_FOREIGN_KEYS_SQL = _STAR_CHILDREN + "\nUNION ALL\n".join(
    _orphans_sql(*r) for r in _ALL_RELATIONS)


def foreign_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the raw tables refer to which, found from their values."""
    return find_references(T.read_tables(spark, folder, T.RAW_TABLES))


def candidate_key_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every smallest set of columns that identifies a row of each raw table."""
    return find_candidate_keys(spark, T.read_tables(spark, folder, T.RAW_TABLES))
