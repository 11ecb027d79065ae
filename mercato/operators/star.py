"""The star schema: four dimensions, two facts and two auxiliary tables.

Builders are lazy DataFrame plans.  Nothing here validates; contracts are applied by
the Gold job (``mercato.plans.layers``) so that a broken key fails the run instead of
silently picking a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import date_key
from mercato.operators.cleaning import REVIEW_COLUMNS, reviews_canonical, zip_as_number

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date")

DIMENSIONS = ("dim_customers", "dim_products", "dim_sellers", "dim_date")
FACTS = ("fact_orders", "fact_order_items")
AUXILIARIES = ("aux_order_payments", "aux_order_reviews")
GOLD_TABLES = DIMENSIONS + FACTS + AUXILIARIES


def dim_customers(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, city, state), values as stored."""
    return customers.select("customer_id", "customer_city", "customer_state").distinct()


def one_row_per_key(dimension: DataFrame, key: str) -> DataFrame:
    """``dimension`` as it is, or a failing job if rows with one key differ."""
    others = F.struct(*[c for c in dimension.columns if c != key])
    grouped = dimension.groupBy(key).agg(F.min(others).alias("row"), F.max(others).alias("other"))
    differs = F.concat(F.lit(f"conflicting rows for {key} "), F.col(key))
    checked = F.when(F.col("row") == F.col("other"), F.col("row")).otherwise(F.raise_error(differs))
    return grouped.select(key, checked.alias("row")).select(
        *[F.col(c) if c == key else F.col(f"row.{c}") for c in dimension.columns])


def required(facts: DataFrame, columns: tuple[str, ...], key: str) -> DataFrame:
    """``facts`` as they are, or a failing job if one of ``columns`` is NULL somewhere."""
    def value(name: str) -> Column:
        missing = F.concat(F.lit(f"no {name} for {key} "), F.col(key))
        return F.coalesce(F.col(name), F.raise_error(missing).cast(facts.schema[name].dataType))

    return facts.withColumns({name: value(name) for name in columns})


def dim_products(products_translated: DataFrame) -> DataFrame:
    """Distinct (product_id, category, English category) of translated products."""
    return products_translated.select(
        "product_id", "product_category_name", "product_category_name_english").distinct()


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct (seller_id, zip as a number, city, state)."""
    numbered = zip_as_number(sellers, "seller_zip_code_prefix")
    return numbered.select("seller_id", "seller_zip_code_prefix", "seller_city",
                           "seller_state").distinct()


def calendar_from_days(days: DataFrame, day: str = "day_value") -> DataFrame:
    """Calendar rows (date_id, date, year, month, day) for a column of dates."""
    d = F.col(day)
    return days.select(
        date_key(d).alias("date_id"),
        d.cast("timestamp_ntz").alias("date"),
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
    )


def dim_date(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Calendar of the days the facts use: purchase days and shipping-limit days.

    Days without an event are absent.  The distinct runs on dates (a few thousand
    values), so each task sends at most that many rows to the shuffle.
    """
    purchase = orders.select(F.to_date("order_purchase_timestamp").alias("day_value"))
    shipping = items.select(F.to_date("shipping_limit_date").alias("day_value"))
    days = purchase.unionByName(shipping).where(F.col("day_value").isNotNull()).distinct()
    return calendar_from_days(days)


def dim_date_extended(calendar: DataFrame) -> DataFrame:
    """Calendar with quarter, ISO week (weeks start Monday) and ISO week-year."""
    d = F.col("date")
    iso_week = F.weekofyear(d).cast("long")
    # The ISO year is the year of the Thursday of the date's week.
    thursday = F.date_add(F.to_date(d), 3 - ((F.dayofweek(d) + 5) % 7))
    return calendar.select(
        "date_id", "date", "year", "month", "day",
        F.quarter(d).cast("long").alias("quarter"),
        iso_week.alias("iso_week"),
        F.year(thursday).cast("long").alias("iso_year"),
    )


def dim_date_from_orders(orders: DataFrame, position: str = "ingest_seq") -> DataFrame:
    """Calendar of purchase days; ``date`` keeps the full purchase time of that day's
    first order read.  A hot day (a promotion burst) is reduced inside each task."""
    ts = F.col("order_purchase_timestamp")
    firsts = (orders.where(ts.isNotNull())
              .groupBy(F.to_date(ts).alias("day_value"))
              .agg(F.min_by(ts, F.col(position)).alias("first_ts")))
    return firsts.select(
        date_key(F.col("day_value")).alias("date_id"),
        F.col("first_ts").cast("timestamp_ntz").alias("date"),
        F.year("day_value").cast("long").alias("year"),
        F.month("day_value").cast("long").alias("month"),
        F.dayofmonth("day_value").cast("long").alias("day"),
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    """One row per order with its purchase date key; no filter, no deduplication."""
    return orders.select(
        "order_id", "customer_id",
        date_key(F.col("order_purchase_timestamp")).alias("purchase_date_id"),
        "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line with its order's customer and purchase date key.

    A left join keeps the line count; an orphan line gets NULL keys and is rejected
    by the Gold contract instead of being dropped.
    """
    order_keys = orders.select(
        F.col("order_id").alias("__order_id"), "customer_id",
        date_key(F.col("order_purchase_timestamp")).alias("purchase_date_id"))
    joined = items.join(order_keys, items["order_id"] == order_keys["__order_id"], "left")
    return joined.select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_id",
        "shipping_limit_date", "price", "freight_value", "purchase_date_id",
        date_key(F.col("shipping_limit_date")).alias("shipping_limit_date_id"),
    )


def aux_order_payments(payments: DataFrame) -> DataFrame:
    """Payments at their own grain; repeated rows stay repeated."""
    return payments.select("order_id", "payment_sequential", "payment_type",
                           "payment_installments", "payment_value")


def aux_order_reviews(reviews: DataFrame, already_canonical: bool = False) -> DataFrame:
    """The canonical version of each review, seven columns."""
    canonical = reviews if already_canonical else reviews_canonical(reviews)
    ordered = ("review_id", "order_id", "review_score", "review_creation_date",
               "review_answer_timestamp", "review_comment_title", "review_comment_message")
    assert set(ordered) == set(REVIEW_COLUMNS)
    return canonical.select(*ordered)
