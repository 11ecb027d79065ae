"""How many orders wait in each fulfilment stage, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_BACKLOG_DAILY_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM market_orders),
open_orders AS (
    SELECT day, o.*, day + INTERVAL 1 DAY AS midnight
    FROM days JOIN market_orders o
      ON o.order_purchase_timestamp < day + INTERVAL 1 DAY
     AND (o.order_delivered_customer_date IS NULL OR o.order_delivered_customer_date >= day + INTERVAL 1 DAY)
    WHERE o.order_status NOT IN ('canceled', 'unavailable')
      AND NOT (o.order_status = 'delivered' AND o.order_delivered_customer_date IS NULL)),
staged AS (
    SELECT day, CASE WHEN order_delivered_carrier_date < midnight THEN 3
                     WHEN order_approved_at < midnight THEN 2 ELSE 1 END AS stage,
           order_estimated_delivery_date::DATE <= day AS late
    FROM open_orders)
SELECT d.day, count(*) FILTER (stage = 1) AS awaiting_approval, count(*) FILTER (stage = 2) AS awaiting_carrier,
       count(*) FILTER (stage = 3) AS in_transit, count(*) FILTER (late) AS overdue
FROM days d LEFT JOIN staged s ON s.day = d.day
GROUP BY d.day
"""


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """Orders open at the end of each day, by stage, and how many of them are overdue.

    The days run from the first to the last purchase.  An order is open from its purchase to its
    delivery.  Canceled and unavailable orders, and delivered ones without a delivery time, have
    no known end and are left out.  Times before the purchase count as reached with it.

    Each order adds one to a count on the day it enters a stage and takes one away on the day it
    leaves.  These changes are summed per day before they are shuffled, and the counts are their
    running totals, so an order costs the same however long it stays open.
    """
    never = F.lit("9999-12-31").cast("date")
    bought = F.to_date("order_purchase_timestamp")
    ended = F.coalesce(F.to_date("order_delivered_customer_date"), never)

    def reached(column: str) -> Column:
        return F.least(F.greatest(F.coalesce(F.to_date(column), never), "bought"), "ended")

    known_end = ~F.col("order_status").isin("canceled", "unavailable") & ~(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())
    moments = (orders.where(known_end).withColumns({"bought": bought, "ended": ended}).where("bought < ended")
               .select("bought", "ended", reached("order_delivered_carrier_date").alias("shipped"),
                       reached("order_approved_at").alias("approved"), reached("order_estimated_delivery_date").alias("due"))
               .withColumn("approved", F.least("approved", "shipped")))
    steps = {"awaiting_approval": ("bought", "approved"), "awaiting_carrier": ("approved", "shipped"),
             "in_transit": ("shipped", "ended"), "overdue": ("due", "ended")}
    changes = moments.select(F.explode(F.array(*[
        F.struct(F.col(day).alias("day"), F.lit(name).alias("count"), F.lit(by).alias("by"))
        for name, days in steps.items() for day, by in zip(days, (1, -1), strict=True)])).alias("change")).select("change.*")
    per_day = changes.groupBy("day").agg(*[F.sum(F.when(F.col("count") == name, F.col("by"))).alias(name) for name in steps])
    days = orders.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).select(
        F.explode(F.expr("sequence(first, last)")).alias("day"))
    so_far = Window.orderBy("day")  # one row per day
    return days.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in steps])
