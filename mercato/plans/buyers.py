"""Distinct buyers over any span of months, from one small stored summary per month.

A summary is a sketch of the people who bought in that month.  Sketches of several months, or
of several deliveries of the same month, merge into that of all their people, and merging the
same orders again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import new_run_dir
from mercato.sources.files import is_complete, list_children
from mercato.sources.tables import Marketplace

# 2^14 buckets: at most 16 KB a month, with a standard error below 1 %.
SKETCH_SIZE = 14
_VERSION = "version="


def monthly_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One sketch of buyers per purchase month; orders of unknown customers are left out."""
    people = customers.select("customer_id", "customer_unique_id").distinct()
    return (orders.select("customer_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
            .where("month is not null").join(people, "customer_id")
            .groupBy("month").agg(F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers")))


def _newest_version(spark: SparkSession, store: str) -> int | None:
    complete = [int(name[len(_VERSION):]) for name, is_dir in list_children(spark, store)
                if is_dir and name.startswith(_VERSION) and is_complete(spark, f"{store}/{name}")]
    return max(complete, default=None)


def _version_path(store: str, version: int) -> str:
    return f"{store}/{_VERSION}{version:06d}"


def stored_sketches(spark: SparkSession, store: str) -> DataFrame:
    """The summaries in the folder ``store``."""
    version = _newest_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"no buyer summaries under {store}")
    return spark.read.parquet(_version_path(store, version))


def merge_sketches(spark: SparkSession, sketches: DataFrame, store: str) -> None:
    """Merge ``sketches`` into those in the folder ``store``, which may be new.

    The result is a new version beside the old one, which readers see until the new one is
    complete.  A run that stops on its way changes nothing; its version is written anew.
    """
    version = _newest_version(spark, store)
    if version is not None:
        sketches = stored_sketches(spark, store).unionByName(sketches)
    (sketches.groupBy("month").agg(F.hll_union_agg("buyers").alias("buyers")).coalesce(1)
     .write.mode("overwrite").parquet(_version_path(store, 0 if version is None else version + 1)))


def buyers_by_span(sketches: DataFrame) -> DataFrame:
    """Distinct buyers from each month to each later one, both included.

    Each first month adds one month after another to its sketch.
    """
    so_far = Window.orderBy("month")  # one row per month
    spans = (sketches.withColumn("first_months", F.collect_list("month").over(so_far))
             .withColumn("first_month", F.explode("first_months")))
    growing = Window.partitionBy("first_month").orderBy("month")
    merged = spans.select("first_month", F.col("month").alias("last_month"),
                          F.hll_union_agg("buyers").over(growing).alias("buyers"))
    # A sketch that was never merged is estimated from the order of its input; this one never is.
    return merged.withColumn("buyers", F.hll_sketch_estimate(F.hll_union("buyers", "buyers")).cast("double"))


def sales_sketch_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Summarise the buyers of all orders, merge the change feed in, and answer every span.

    The summaries live in ``store``, by default a new folder of the shared one.
    """
    m = Marketplace(spark, folder)
    store = store or new_run_dir(spark, "buyer-sketches")
    for orders in (m.orders, m.order_updates):
        merge_sketches(spark, monthly_sketches(orders, m.customers), store)
    return buyers_by_span(stored_sketches(spark, store))
