"""Table contracts: each negative case breaks one rule and names it."""

from __future__ import annotations

import datetime as dt

import pytest

from mercato.operators.contracts import ContractViolation, contract_report, enforce
from mercato.plans import layers as L
from mercato.plans.contracts import bronze_contracts, gold_contracts, silver_contracts

D = dt.datetime


def _violations(report):
    return {(r.table_name, r.column_name, r.rule): r.violations for r in report.collect()}


def test_bronze_orders_accept_text_timestamps_and_nulls(spark):
    # One delivered order whose times arrive as text; approval and carrier missing.
    raw = spark.createDataFrame(
        [("o1", "c1", "delivered", "2017-01-01 12:00:00", None, None,
          "2017-01-05 15:30:00", "2017-01-10 00:00:00")],
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string")
    typed, report = L.bronze_table(raw, "market_orders")
    enforce(report)
    assert dict(typed.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    assert typed.first().order_delivered_customer_date == D(2017, 1, 5, 15, 30)


def test_bronze_rejects_uncastable_time_and_unknown_status(spark):
    raw = spark.createDataFrame(
        [("o1", "c1", "lost", "not a time", None, None, None, None)],
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string")
    _, report = L.bronze_table(raw, "market_orders")
    found = _violations(report)
    assert found[("market_orders", "order_status", "allowed")] == 1
    assert found[("market_orders", "order_purchase_timestamp", "coerce")] == 1
    with pytest.raises(ContractViolation):
        enforce(report)


def _review(spark, score):
    return spark.createDataFrame(
        [("r1", "o1", score, None, None, D(2017, 1, 5), None)],
        "review_id string, order_id string, review_score long, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz")


def test_silver_review_score_range(spark):
    contract = silver_contracts()["order_reviews"]
    assert _violations(contract_report(_review(spark, 5), contract))[
        ("order_reviews", "review_score", "range")] == 0
    bad = _violations(contract_report(_review(spark, 8), contract))
    assert bad[("order_reviews", "review_score", "range")] == 1
    assert bad[("order_reviews", "review_id", "not_null")] == 0


def test_review_answer_before_creation_is_a_row_rule(spark):
    reviews = spark.createDataFrame(
        [("r1", "o1", 5, None, None, D(2017, 1, 5), D(2017, 1, 4)),
         ("r2", "o1", 5, None, None, None, D(2017, 1, 4))],
        "review_id string, order_id string, review_score long, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz")
    found = _violations(contract_report(reviews, bronze_contracts()["order_reviews"]))
    assert found[("order_reviews", "*", "answer_after_creation")] == 1


def _line(spark, rows):
    return spark.createDataFrame(rows, "order_id string, order_item_id long, product_id string, "
                                       "seller_id string, customer_id string, "
                                       "shipping_limit_date timestamp_ntz, price double, "
                                       "freight_value double, purchase_date_id long, "
                                       "shipping_limit_date_id long")


def test_gold_line_fact_key(spark):
    line = ("o1", 1, "p1", "s1", "c1", D(2017, 1, 6), 10.0, 2.0, 20170101, 20170106)
    contract = gold_contracts()["fact_order_items"]
    ok = _violations(contract_report(_line(spark, [line]), contract))
    assert not any(ok.values())
    twice = _violations(contract_report(_line(spark, [line, line]), contract))
    assert twice[("fact_order_items", "order_id,order_item_id", "unique")] == 1
    orphan = ("o2", 1, "p1", "s1", None, None, 1.0, None, None, None)
    missing = _violations(contract_report(_line(spark, [line, orphan]), contract))
    assert missing[("fact_order_items", "customer_id", "not_null")] == 1
    assert missing[("fact_order_items", "purchase_date_id", "not_null")] == 1


def test_unique_counts_surplus_rows_and_null_keys_are_equal(spark):
    customers = spark.createDataFrame(
        [("c1", "Rennes", "RN"), ("c1", "Rennes", "RN"), ("c1", "X", "SP"), (None, "a", "SP"),
         (None, "b", "SP"), ("c2", "Nantes", "NA")],
        "customer_id string, customer_city string, customer_state string")
    found = _violations(contract_report(customers, gold_contracts()["dim_customers"]))
    assert found[("dim_customers", "customer_id", "unique")] == 3
    assert found[("dim_customers", "customer_id", "not_null")] == 2


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([("r1", 5)], "review_id string, review_score long")
    with pytest.raises(ContractViolation):
        L.bronze_table(df, "order_reviews")


def test_product_counts_with_a_fraction_fail_bronze(spark):
    products = spark.createDataFrame(
        [("p1", "x", "12.0", "3.5", "n/a", 1.0, 1.0, 1.0, 1.0)],
        "product_id string, product_category_name string, product_name_lenght string, "
        "product_description_lenght string, product_photos_qty string, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double")
    typed, report = L.bronze_table(products, "products")
    found = _violations(report)
    assert found[("products", "product_description_lenght", "whole_number")] == 1
    assert typed.first()["product_name_lenght"] == 12
    with pytest.raises(ContractViolation):
        enforce(report)


def test_lenient_int_cast_query_fails_on_a_fraction(spark, scratch_dir):
    import os

    from mercato.plans import runs
    from mercato.sources import tables as T
    folder = os.path.join(scratch_dir, "raw")
    # Made up for the test: one product whose description length has a fraction.
    products = spark.createDataFrame(
        [("p1", "x", "12.0", "40", " 3 ", 1.0, 1.0, 1.0, 1.0),
         ("p2", "x", "n/a", "3.5", None, 1.0, 1.0, 1.0, 1.0)],
        "product_id string, product_category_name string, product_name_lenght string, "
        "product_description_lenght string, product_photos_qty string, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double")
    products.write.parquet(T.table_path(folder, "products"))
    with pytest.raises(Exception) as failure:
        runs.lenient_int_cast(spark, folder).collect()
    assert "fractional" in str(failure.value)
    ok = runs.lenient_int_cast(spark, folder).where("product_id = 'p1'").collect()
    assert tuple(ok[0]) == ("p1", 12, 40, 3)
