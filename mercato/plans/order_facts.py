"""Order-level building blocks shared by the sales and delivery reports.

Lines, payments and reviews are each reduced to one row per order *before* they are
joined to anything, so no join multiplies rows, and the reduction runs as a partial
(map-side) aggregation in the same shuffle the join on ``order_id`` needs anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import day_span
from mercato.functions.money import cents, line_amount_cents
from mercato.operators.cleaning import reviews_canonical


def with_amount(items: DataFrame) -> DataFrame:
    """Order lines with ``amount_cents``: price plus freight (NULL freight as 0)."""
    return items.withColumn("amount_cents", line_amount_cents(F.col("price"),
                                                              F.col("freight_value")))


def order_baskets(items: DataFrame) -> DataFrame:
    """One row per order that has lines: ``lines`` and ``basket_cents``.

    ``basket_cents`` is the exact sum of the order's line amounts, NULL when every
    amount is NULL.
    """
    return (with_amount(items).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount_cents").alias("basket_cents")))


def ordered_ids(items: DataFrame) -> DataFrame:
    """Distinct order ids that have at least one line."""
    return items.select("order_id").distinct()


def orders_with_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that have at least one line (a semi-join, so each order stays once)."""
    return orders.join(ordered_ids(items), "order_id", "left_semi")


def customer_states(customers: DataFrame) -> DataFrame:
    """(customer_id, customer_state), identical repeated customer rows counted once."""
    return customers.select("customer_id", "customer_state").distinct()


def delivery_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with lines and a customer delivery time, with delivery measures.

    ``delivery_days``: delivery day minus purchase day.  ``has_estimate``: an estimate
    is present.  ``is_late``: delivered on a later calendar day than estimated (NULL
    without an estimate).  ``late_days``: whole days past the estimate.
    """
    delivered = orders_with_lines(orders, items).where(
        F.col("order_delivered_customer_date").isNotNull())
    late_days = day_span(F.col("order_estimated_delivery_date"),
                         F.col("order_delivered_customer_date"))
    return delivered.select(
        "order_id", "customer_id",
        day_span(F.col("order_purchase_timestamp"),
                 F.col("order_delivered_customer_date")).alias("delivery_days"),
        F.col("order_estimated_delivery_date").isNotNull().alias("has_estimate"),
        (late_days > 0).alias("is_late"),
        late_days.alias("late_days"),
    )


def order_delivery(orders: DataFrame) -> DataFrame:
    """Every order with its delivery measures, which are NULL unless it was delivered and
    had an estimate.  For callers whose other side already limits the orders."""
    late_days = day_span(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    days = day_span(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    return orders.select("order_id", "customer_id",
                         F.when(late_days.isNotNull(), days).alias("delivery_days"),
                         (late_days > 0).alias("is_late"), late_days.alias("late_days"))


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Per order: sum and count of the scores of its canonical reviews."""
    canonical = reviews_canonical(reviews, columns=("order_id", "review_score"))
    return (canonical.where(F.col("review_score").isNotNull())
            .groupBy("order_id")
            .agg(F.sum("review_score").alias("score_sum"),
                 F.count("review_score").alias("score_count")))


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: exact paid cents (every row, repeats included) and max instalments."""
    return (payments.groupBy("order_id")
            .agg(F.sum(cents(F.col("payment_value"))).alias("paid_cents"),
                 F.max("payment_installments").alias("max_installments"),
                 F.count(F.lit(1)).alias("payment_rows")))
