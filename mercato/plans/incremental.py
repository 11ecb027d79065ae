"""Bring a loaded star schema up to date with the order change feed.

A new version of an order changes the order's row, the customer and purchase day on its lines,
and perhaps which days the calendar needs.  Only rows of orders in the feed are compared, and
only tables that change are written again, so most days leave the larger part of the warehouse
alone.  (Parquet cannot replace single rows, so a table that does change is written whole.)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import star
from mercato.operators.contracts import enforce
from mercato.operators.upsert import latest_versions
from mercato.plans import layers
from mercato.session import new_run_dir
from mercato.sources import tables as T
from mercato.sources import warehouse
from mercato.sources.files import delete_tree

REPORT_SCHEMA = "table_name string, inserted bigint, updated bigint, deleted bigint, rows bigint"


@dataclass
class TableChange:
    """The new rows of a table and how many of its rows differ from before."""

    rows: DataFrame
    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    @property
    def any(self) -> bool:
        return bool(self.inserted or self.updated or self.deleted)


def _differing(new: DataFrame, old: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with other values; two NULLs are equal."""
    values = F.struct(*[c for c in new.columns if c not in key])
    before = old.select(*key, values.alias("_before"), F.lit(True).alias("_known"))
    joined = new.join(before, key, "left")
    return joined.where(F.col("_known").isNull() | ~values.eqNullSafe(F.col("_before"))).select(
        *new.columns, F.col("_known").isNull().alias("_new"))


def _upserted(current: DataFrame, incoming: DataFrame, key: list[str], path: str) -> TableChange:
    """``current`` with the rows of ``incoming``, which has at most one for each key."""
    _differing(incoming, current, key).write.parquet(path)
    changed = current.sparkSession.read.parquet(path)
    inserted, total = changed.agg(F.count_if("_new"), F.count("*")).first()
    rows = current.join(changed.select(*key), key, "left_anti").select(*current.columns).unionByName(
        changed.drop("_new"))
    return TableChange(rows, inserted, total - inserted)


def _replaced(current: DataFrame, new: DataFrame, key: list[str], path: str) -> TableChange:
    """``new`` in place of ``current``; it is written once, to be compared and loaded from there."""
    new.write.parquet(path)
    new = current.sparkSession.read.parquet(path)
    inserted, total = _differing(new, current, key).agg(F.count_if("_new"), F.count("*")).first()
    return TableChange(new, inserted, total - inserted, current.join(new, key, "left_anti").count())


def apply_order_updates(spark: SparkSession, updates: DataFrame, database: str | None = None) -> DataFrame:
    """Merge the latest version of each order in ``updates`` into the star schema of ``database``.

    The tables then hold what a full refresh with the merged orders would give.  Returns one row
    per table: table_name, inserted, updated, deleted and rows (afterwards).  The order and
    splitting of the feed do not matter, and applying it again changes nothing.

    The feed must keep the contracts of the orders table and the changed tables those of the
    star schema; all changed tables are complete and checked before the first is replaced.
    Otherwise :class:`~mercato.operators.contracts.ContractViolation` leaves everything as it was.
    """
    current = {name: spark.table(warehouse.qualified(name, database)) for name in star.GOLD_TABLES}
    work = new_run_dir(spark, "order-updates")
    try:
        latest = latest_versions(updates, ["order_id"], "extracted_at", star.ORDER_COLUMNS)
        latest.select(*star.ORDER_COLUMNS).write.parquet(f"{work}/latest")
        orders, report = layers.bronze_table(spark.read.parquet(f"{work}/latest"), T.ORDERS)
        enforce(report)
        orders = star.fact_orders(orders)
        changes = {"fact_orders": _upserted(current["fact_orders"], orders, ["order_id"], f"{work}/orders")}
        lines = current["fact_order_items"].join(orders.select("order_id"), "order_id", "left_semi")
        lines = star.fact_order_items(lines.drop("customer_id", "purchase_date_id"), orders)
        changes["fact_order_items"] = _upserted(
            current["fact_order_items"], lines, ["order_id", "order_item_id"], f"{work}/lines")
        if any(change.any for change in changes.values()):
            days = star.dim_date(changes["fact_orders"].rows, changes["fact_order_items"].rows)
            changes["dim_date"] = _replaced(current["dim_date"], days, ["date_id"], f"{work}/days")
        changed = {name: change.rows for name, change in changes.items() if change.any}
        if changed:
            warehouse.publish(spark, changed, [n for n in star.GOLD_TABLES if n in changed], database,
                              warehouse.bucket_count(spark, warehouse.qualified("fact_orders", database)))
    finally:
        delete_tree(spark, work)
    rows = {r.table_name: r.rows for r in warehouse.load_sanity_report(spark, database).collect()}
    none = TableChange(updates)
    return spark.createDataFrame(
        [(name, c.inserted, c.updated, c.deleted, rows[name])
         for name in star.GOLD_TABLES for c in [changes.get(name, none)]], REPORT_SCHEMA)
