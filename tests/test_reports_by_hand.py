"""Reports over three small orders, with results worked out by hand.

``o1`` arrives a day late, ``o2`` in time, and ``o3`` is still on its way.  The first two
belong to one person.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from mercato.operators.upsert import version_history
from mercato.plans import analytics as A


def _day(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2017, month, day, hour)


@pytest.fixture(scope="module")
def t(spark):
    # All rows are made up for the test.
    time = "timestamp_ntz"
    return SimpleNamespace(
        orders=spark.createDataFrame([
            ("o1", "c1", "delivered", _day(1, 1, 12), _day(1, 2, 12), _day(1, 3, 12), _day(1, 5, 12), _day(1, 4)),
            ("o2", "c2", "delivered", _day(1, 10), _day(1, 10, 12), _day(1, 12, 12), _day(1, 14), _day(1, 20)),
            ("o3", "c3", "shipped", _day(2, 1), _day(2, 2, 12), None, None, _day(2, 20))],
            f"order_id string, customer_id string, order_status string, order_purchase_timestamp {time}, "
            f"order_approved_at {time}, order_delivered_carrier_date {time}, "
            f"order_delivered_customer_date {time}, order_estimated_delivery_date {time}"),
        items=spark.createDataFrame([
            ("o1", 1, "p1", "s1", _day(1, 3), 10.0, 2.0), ("o1", 2, "p2", "s2", _day(1, 4), 20.0, 0.0),
            ("o2", 1, "p1", "s1", _day(1, 13), 30.0, None), ("o3", 1, "p1", "s1", _day(2, 5), 5.0, 1.0)],
            "order_id string, order_item_id long, product_id string, seller_id string, "
            f"shipping_limit_date {time}, price double, freight_value double"),
        customers=spark.createDataFrame(
            [("c1", "ana", "SP"), ("c1", "ana", "SP"), ("c2", "ana", "SP"), ("c3", "rui", "RJ")],
            "customer_id string, customer_unique_id string, customer_state string"),
        sellers=spark.createDataFrame([("s1", "SP"), ("s2", "RJ")], "seller_id string, seller_state string"),
        products=spark.createDataFrame(
            [("p1", "A"), ("p2", None)], "product_id string, product_category_name string"),
        payments=spark.createDataFrame([
            ("o1", 1, "credit_card", 3, 20.0), ("o1", 2, "voucher", 1, 12.0),
            ("o2", 1, "boleto", 1, 30.0), ("o3", 1, "credit_card", 2, 6.0)],
            "order_id string, payment_sequential long, payment_type string, "
            "payment_installments long, payment_value double"),
        reviews=spark.createDataFrame([
            ("r1", "o1", 1, None, "Chegou ATRASADO e com defeito", _day(1, 6), _day(1, 7, 12), 1),
            ("r2", "o2", 5, None, None, _day(1, 15), _day(1, 16), 2),
            ("r3", "o3", 4, "atrasado", None, _day(2, 3), _day(2, 5), 3)],
            "review_id string, order_id string, review_score long, review_comment_title string, "
            f"review_comment_message string, review_creation_date {time}, "
            f"review_answer_timestamp {time}, ingest_seq long"))


def test_history_merges_equal_versions_and_closes_periods(spark):
    from pyspark.sql import functions as F
    current = spark.createDataFrame([("o1", "created"), ("o2", "created"), ("o3", None)], "id string, status string")
    batch = spark.createDataFrame([
        ("o1", "shipped", 7), ("o1", "shipped", 7), ("o1", "shipped", 8), ("o1", "created", 9),
        ("o2", "canceled", 5), ("o2", "early", 2), ("o4", "new", 6)], "id string, status string, at int")
    history = version_history(current, batch, "id", "at", ["id", "status"], F.lit(5))
    assert sorted(map(tuple, history.collect())) == [
        ("o1", "created", 5, 7, False), ("o1", "created", 9, None, True), ("o1", "shipped", 7, 9, False),
        ("o2", "canceled", 5, None, True), ("o2", "early", 2, 5, False),
        ("o3", None, 5, None, True), ("o4", "new", 6, None, True)]
