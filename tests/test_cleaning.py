"""Deduplication, quality flags and lookups on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercato.operators import cleaning as C
from mercato.operators.dedup import first_per_key, mark_winner, pick_per_key

D = dt.datetime


def test_geolocation_keeps_first_row_read_with_its_coordinates(spark):
    rows = [("12345", 1.0, 2.0, "A", "SP", 5), ("12345", 9.0, 9.0, "A", "SP", 3),
            ("012345", None, None, "A", "SP", 1), ("54321", 5.0, 6.0, "B", "RJ", 2),
            ("54321", 7.0, 8.0, "b", "RJ", 4), ("11111", 1.0, 1.0, None, "SP", 7),
            ("11111", 2.0, 2.0, None, "SP", 6)]
    geo = spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_lat double, "
                                      "geolocation_lng double, geolocation_city string, "
                                      "geolocation_state string, ingest_seq long")
    out = sorted(tuple(r) for r in C.geolocation_dedup(geo).collect())
    # '012345' and '12345' are one zip; case matters in cities; NULL cities group together.
    assert out == [(11111, 2.0, 2.0, None, "SP"), (12345, None, None, "A", "SP"),
                   (54321, 5.0, 6.0, "B", "RJ"), (54321, 7.0, 8.0, "b", "RJ")]


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "review_id string, order_id string, review_score long, "
                                       "review_comment_title string, review_comment_message string, "
                                       "review_creation_date timestamp_ntz, "
                                       "review_answer_timestamp timestamp_ntz, ingest_seq long")


def test_reviews_canonical_latest_date_undated_first_ties_to_last_read(spark):
    rows = [
        ("r1", "o1", 3, None, None, D(2017, 1, 1), D(2017, 1, 2), 1),
        ("r1", "o1", 5, None, None, D(2017, 1, 5), D(2017, 1, 6), 2),
        ("r2", "o2", 4, "NA", "ok", D(2017, 2, 1), D(2017, 2, 2), 3),
        ("r3", "o3", 1, None, None, D(2017, 3, 1), D(2017, 3, 2), 4),
        ("r3", "o4", 2, None, None, D(2017, 3, 1), D(2017, 3, 2), 5),
        ("r4", "o5", 5, None, None, D(2017, 4, 9), D(2017, 4, 9), 6),
        ("r4", "o5", 1, None, None, None, D(2017, 4, 9), 7),
        ("r4", "o6", 2, None, None, None, D(2017, 4, 9), 8),
    ]
    out = {r.review_id: r for r in C.reviews_canonical(_reviews(spark, rows)).collect()}
    assert out["r1"].review_score == 5
    assert out["r2"].review_comment_title is None and out["r2"].review_comment_message == "ok"
    assert (out["r3"].order_id, out["r3"].review_score) == ("o4", 2)
    assert (out["r4"].order_id, out["r4"].review_score) == ("o6", 2)
    last = {r.review_id: r.review_score for r in C.reviews_keep_last(_reviews(spark, rows)).collect()}
    assert last == {"r1": 5, "r2": 4, "r3": 2, "r4": 2}


def test_mark_canonical_marks_one_of_identical_copies(spark):
    rows = [("r1", "o1", 3, None, None, D(2017, 1, 1), D(2017, 1, 2), 1)] * 3 + [
        ("r1", "o1", 2, None, None, D(2016, 1, 1), D(2017, 1, 2), 2)]
    df = _reviews(spark, rows).withColumn("uid", F.monotonically_increasing_id())
    marked = mark_winner(df, ["review_id"], C.review_rank(), row_id="uid", flag="is_canonical")
    flags = sorted((r.ingest_seq, r.is_canonical) for r in marked.collect())
    assert flags == [(1, False), (1, False), (1, True), (2, False)]


def test_pick_per_key_is_independent_of_partitioning(spark):
    rows = [(k % 7, i, f"v{i}") for i, k in enumerate(range(200))]
    df = spark.createDataFrame(rows, "k long, pos long, v string")
    one = sorted(tuple(r) for r in first_per_key(df, ["k"], "pos").collect())
    many = sorted(tuple(r) for r in first_per_key(df.repartition(13), ["k"], "pos").collect())
    assert one == many == [(k, k, f"v{k}") for k in range(7)]
    largest = pick_per_key(df, ["k"], [F.col("pos")], ["v"])
    assert sorted(tuple(r) for r in largest.collect())[0] == (0, "v196")


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, order_status string, "
                                       "order_purchase_timestamp timestamp_ntz, "
                                       "order_approved_at timestamp_ntz, "
                                       "order_delivered_carrier_date timestamp_ntz, "
                                       "order_delivered_customer_date timestamp_ntz, "
                                       "order_estimated_delivery_date timestamp_ntz")


def test_quality_flags(spark):
    p = D(2017, 1, 1, 12)
    rows = [
        ("ok", "delivered", p, D(2017, 1, 1, 13), D(2017, 1, 2), D(2017, 1, 5), D(2017, 1, 10)),
        ("no_delivery", "delivered", p, p, D(2017, 1, 2), None, D(2017, 1, 10)),
        ("no_carrier", "invoiced", p, p, None, None, D(2017, 1, 10)),
        ("no_approval", "created", p, None, None, None, D(2017, 1, 10)),
        ("backwards", "delivered", p, D(2016, 12, 31), D(2017, 1, 2), D(2017, 1, 3), D(2017, 1, 10)),
        ("late_same_day", "delivered", p, p, D(2017, 1, 2), D(2017, 1, 10, 15), D(2017, 1, 10)),
        ("approved_after_carrier", "shipped", p, D(2017, 1, 3), D(2017, 1, 2), None, D(2017, 1, 10)),
        ("null_status", None, p, p, None, None, D(2017, 1, 10)),
        ("upper_case", "Delivered", p, p, D(2017, 1, 2), None, D(2017, 1, 10)),
    ]
    out = {r.order_id: tuple(r[f] for f in C.QUALITY_FLAGS)
           for r in C.add_quality_flags(_orders(spark, rows)).collect()}
    assert out["ok"] == (False, False, False, False)
    assert out["no_delivery"] == (True, False, False, False)
    assert out["no_carrier"] == (False, True, False, False)
    assert out["no_approval"] == (False, False, True, False)
    assert out["backwards"] == (False, False, False, True)
    assert out["late_same_day"] == (False, False, False, True)
    assert out["approved_after_carrier"] == (False, False, False, False)
    assert out["null_status"] == (False, False, False, False)
    assert out["upper_case"] == (False, False, False, False)


def test_translation_is_exact_and_never_multiplies(spark):
    products = spark.createDataFrame(
        [("p1", "beleza_saude"), ("p2", None), ("p3", "Beleza_saude"), ("p4", "sem_traducao")],
        "product_id string, product_category_name string")
    names = spark.createDataFrame([("beleza_saude", "health_beauty")],
                                  "product_category_name string, product_category_name_english string")
    out = dict((r.product_id, r.product_category_name_english)
               for r in C.translate_categories(products, names).collect())
    assert out == {"p1": "health_beauty", "p2": None, "p3": None, "p4": None}


def test_impute_approval(spark):
    p = D(2017, 1, 1, 12)
    rows = [("a", "delivered", p, None, None, None, None), ("b", "delivered", p, D(2017, 1, 2), None, None, None)]
    out = {r.order_id: tuple(r)[1:] for r in C.impute_approval(_orders(spark, rows)).collect()}
    assert out == {"a": (p, True, "imputed_from_purchase"), "b": (D(2017, 1, 2), False, "observed")}


def test_milestones_in_order(spark):
    p = D(2017, 1, 1, 12)
    rows = [("fine", "x", p, None, D(2017, 1, 2), D(2017, 1, 3), None),
            ("carrier_before_approval", "x", p, D(2017, 1, 5), D(2017, 1, 2), None, None),
            ("delivery_before_purchase", "x", p, None, None, D(2016, 1, 1), None)]
    orders = _orders(spark, rows)
    kept = [r.order_id for r in orders.where(C.milestones_in_order(orders)).collect()]
    assert kept == ["fine"]
