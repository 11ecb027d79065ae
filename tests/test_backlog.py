"""The daily backlog, worked out by hand."""

from __future__ import annotations

from mercato.plans.backlog import order_backlog_daily

_SCHEMA = ("order_status string, order_purchase_timestamp string, order_approved_at string, "
           "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string")


def _orders(spark, rows):
    frame = spark.createDataFrame(rows, _SCHEMA)
    return frame.select("order_status", *[frame[c].cast("timestamp_ntz").alias(c) for c in frame.columns[1:]])


def test_stages_day_by_day(spark):
    got = order_backlog_daily(_orders(spark, [
        # One day in each stage, delivered at the midnight that ends 3 January.
        ("delivered", "2018-01-01 09:00", "2018-01-02 00:00", "2018-01-03 10:00", "2018-01-04 00:00", "2018-01-03 00:00"),
        # Shipped without approval, never delivered.
        ("shipped", "2018-01-02 23:59", None, "2018-01-02 08:00", None, "2018-01-05 00:00"),
        # Never open: delivered on the day of purchase, and before it.
        ("delivered", "2018-01-02 09:00", None, None, "2018-01-02 10:00", "2018-01-01 00:00"),
        ("delivered", "2018-01-02 09:00", None, None, "2017-12-30 10:00", "2018-01-01 00:00"),
        # Without a known end; the last one sets the last day.
        ("delivered", "2018-01-01 09:00", None, None, None, "2018-01-01 00:00"),
        ("canceled", "2018-01-05 09:00", None, None, None, "2018-01-01 00:00"),
    ]))
    assert [(r.day.day, *r[1:]) for r in got.orderBy("day").collect()] == [
        (1, 1, 0, 0, 0), (2, 0, 1, 1, 0), (3, 0, 0, 2, 1), (4, 0, 0, 1, 0), (5, 0, 0, 1, 1)]


def test_no_orders(spark):
    assert order_backlog_daily(_orders(spark, [])).isEmpty()
