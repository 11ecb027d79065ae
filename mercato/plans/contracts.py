"""The marketplace's table contracts for the Bronze, Silver and Gold layers.

Bronze holds the raw values, typed: rules catch impossible raw values.  Silver is
looser (each table's first column, review scores and numeric zips) because cleaning
follows it.  Gold states the star schema's keys and required columns.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.operators.contracts import (
    TableContract,
    allowed,
    at_least,
    between,
    castable_whole,
    digits_only,
    length_between,
    not_blank,
    not_null,
    row_check,
    unique,
)
from mercato.sources import tables as T

# Order statuses of the marketplace.
ORDER_STATUSES = ("created", "approved", "invoiced", "processing", "shipped", "delivered",
                  "canceled", "unavailable")

# Payment types of the marketplace.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# The 27 two-letter codes of Brazil's states and federal district.
STATE_CODES = ("AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG",
               "PA", "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE",
               "TO")

TS = "timestamp_ntz"

_ORDER_TYPES = {
    "order_id": "string", "customer_id": "string", "order_status": "string",
    "order_purchase_timestamp": TS, "order_approved_at": TS,
    "order_delivered_carrier_date": TS, "order_delivered_customer_date": TS,
    "order_estimated_delivery_date": TS,
}

_TYPES = {
    T.CUSTOMERS: {"customer_id": "string", "customer_unique_id": "string",
                  "customer_zip_code_prefix": "string", "customer_city": "string",
                  "customer_state": "string"},
    T.ORDERS: _ORDER_TYPES,
    T.ITEMS: {"order_id": "string", "order_item_id": "bigint", "product_id": "string",
              "seller_id": "string", "shipping_limit_date": TS, "price": "double",
              "freight_value": "double"},
    T.PAYMENTS: {"order_id": "string", "payment_sequential": "bigint",
                 "payment_type": "string", "payment_installments": "bigint",
                 "payment_value": "double"},
    T.REVIEWS: {"review_id": "string", "order_id": "string", "review_score": "bigint",
                "review_comment_title": "string", "review_comment_message": "string",
                "review_creation_date": TS, "review_answer_timestamp": TS},
    T.PRODUCTS: {"product_id": "string", "product_category_name": "string",
                 "product_name_lenght": "bigint", "product_description_lenght": "bigint",
                 "product_photos_qty": "bigint", "product_weight_g": "double",
                 "product_length_cm": "double", "product_height_cm": "double",
                 "product_width_cm": "double"},
    T.SELLERS: {"seller_id": "string", "seller_zip_code_prefix": "string",
                "seller_city": "string", "seller_state": "string"},
    T.GEOLOCATION: {"geolocation_zip_code_prefix": "string", "geolocation_lat": "double",
                    "geolocation_lng": "double", "geolocation_city": "string",
                    "geolocation_state": "string"},
    T.TRANSLATION: {"product_category_name": "string",
                    "product_category_name_english": "string"},
}

PRODUCT_COUNTS = ("product_name_lenght", "product_description_lenght", "product_photos_qty")
PRODUCT_SIZES = ("product_length_cm", "product_height_cm", "product_width_cm")

ZIP_COLUMNS = {
    T.CUSTOMERS: "customer_zip_code_prefix",
    T.SELLERS: "seller_zip_code_prefix",
    T.GEOLOCATION: "geolocation_zip_code_prefix",
}


def _answer_before_creation():
    return F.col("review_answer_timestamp") < F.col("review_creation_date")


def bronze_contracts() -> dict[str, TableContract]:
    """Bronze: typed raw values with their value rules."""
    geo_zip = "geolocation_zip_code_prefix"
    rules = {
        T.CUSTOMERS: [not_null("customer_id"), not_null("customer_zip_code_prefix"),
                      not_null("customer_city"), not_null("customer_state")],
        T.ORDERS: [not_null("order_id"), allowed("order_status", ORDER_STATUSES)],
        T.ITEMS: [not_null("order_id"), at_least("order_item_id", 1),
                  at_least("price", 0), at_least("freight_value", 0)],
        T.PAYMENTS: [not_null("order_id"), at_least("payment_sequential", 1),
                     at_least("payment_installments", 0), at_least("payment_value", 0),
                     allowed("payment_type", PAYMENT_TYPES)],
        T.REVIEWS: [not_null("review_id"), between("review_score", 1, 5),
                    row_check("answer_after_creation", _answer_before_creation)],
        T.PRODUCTS: ([not_null("product_id")] + [at_least(c, 0) for c in PRODUCT_COUNTS]
                     + [between("product_weight_g", 0, 100000)]
                     + [between(c, 0, 200) for c in PRODUCT_SIZES]),
        T.SELLERS: [not_null("seller_id"), digits_only("seller_zip_code_prefix"),
                    length_between("seller_zip_code_prefix", 3, 8),
                    allowed("seller_state", STATE_CODES)],
        T.GEOLOCATION: [not_null(geo_zip), digits_only(geo_zip), length_between(geo_zip, 3, 8),
                        allowed("geolocation_state", STATE_CODES),
                        between("geolocation_lat", -90, 90),
                        between("geolocation_lng", -180, 180)],
        T.TRANSLATION: [not_null("product_category_name"),
                        not_blank("product_category_name"),
                        not_blank("product_category_name_english")],
    }
    return {name: TableContract(name, dict(_TYPES[name]), rules[name]) for name in T.SOURCE_TABLES}


def silver_contracts() -> dict[str, TableContract]:
    """Silver, checked on Bronze values before cleaning.

    Each table's first column is required, review scores lie in 1-5 and zip prefixes
    must be whole numbers; the zips become ``bigint`` in Silver.
    """
    contracts = {}
    for name in T.SOURCE_TABLES:
        types = dict(_TYPES[name])
        first = next(iter(types))
        rules = [not_null(first)]
        if name == T.REVIEWS:
            rules.append(between("review_score", 1, 5))
        if name in ZIP_COLUMNS:
            rules.append(castable_whole(ZIP_COLUMNS[name]))
            types[ZIP_COLUMNS[name]] = "bigint"
        contracts[name] = TableContract(name, types, rules)
    return contracts


def gold_contracts() -> dict[str, TableContract]:
    """Gold: keys of the star schema and its required columns."""
    return {
        "dim_customers": TableContract("dim_customers", {
            "customer_id": "string", "customer_city": "string", "customer_state": "string"},
            [not_null("customer_id"), unique("customer_id")]),
        "dim_products": TableContract("dim_products", {
            "product_id": "string", "product_category_name": "string",
            "product_category_name_english": "string"},
            [not_null("product_id"), unique("product_id")]),
        "dim_sellers": TableContract("dim_sellers", {
            "seller_id": "string", "seller_zip_code_prefix": "bigint",
            "seller_city": "string", "seller_state": "string"},
            [not_null("seller_id"), unique("seller_id")]),
        "dim_date": TableContract("dim_date", {
            "date_id": "bigint", "date": TS, "year": "bigint", "month": "bigint",
            "day": "bigint"},
            [not_null("date_id"), unique("date_id"), not_null("date"), not_null("year"),
             not_null("month"), not_null("day")]),
        "fact_orders": TableContract("fact_orders", {
            "order_id": "string", "customer_id": "string", "purchase_date_id": "bigint",
            **{k: v for k, v in _ORDER_TYPES.items() if k not in ("order_id", "customer_id")}},
            [not_null("order_id"), unique("order_id"), not_null("customer_id"),
             not_null("purchase_date_id")]),
        "fact_order_items": TableContract("fact_order_items", {
            "order_id": "string", "order_item_id": "bigint", "product_id": "string",
            "seller_id": "string", "customer_id": "string", "shipping_limit_date": TS,
            "price": "double", "freight_value": "double", "purchase_date_id": "bigint",
            "shipping_limit_date_id": "bigint"},
            [unique("order_id", "order_item_id"), not_null("order_id"),
             not_null("order_item_id"), not_null("product_id"), not_null("seller_id"),
             not_null("customer_id"), not_null("purchase_date_id")]),
        "aux_order_payments": TableContract("aux_order_payments", dict(_TYPES[T.PAYMENTS]),
                                            [not_null("order_id")]),
        "aux_order_reviews": TableContract("aux_order_reviews", dict(_TYPES[T.REVIEWS]),
                                           [not_null("review_id"), unique("review_id"),
                                            between("review_score", 1, 5)]),
    }
