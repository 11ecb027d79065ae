"""Cleaning operators of the Silver layer: deduplication, quality flags and lookups.

None of them drops a value it keeps: flags mark doubtful rows, deduplication keeps one
whole original row, and lookups add columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.casts import whole_number
from mercato.functions.text import null_if_token
from mercato.operators.dedup import first_per_key, mark_winner, pick_per_key

GEO_ZIP = "geolocation_zip_code_prefix"
GEO_KEY = (GEO_ZIP, "geolocation_city", "geolocation_state")
GEO_COLUMNS = (GEO_ZIP, "geolocation_lat", "geolocation_lng", "geolocation_city",
               "geolocation_state")

REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_comment_title",
                  "review_comment_message", "review_creation_date", "review_answer_timestamp")
REVIEW_TEXT = ("review_comment_title", "review_comment_message")

QUALITY_FLAGS = ("qc_missing_delivered_customer_date", "qc_missing_carrier_date",
                 "qc_missing_approved_at", "qc_temporal_inconsistency")

# Statuses for which a carrier hand-over time is expected.
CARRIER_STATUSES = ("shipped", "invoiced", "delivered")


def zip_as_number(df: DataFrame, column: str) -> DataFrame:
    """Read a zip prefix as a whole number: '04571' and '4571' both give 4571."""
    if dict(df.dtypes).get(column) == "string":
        return df.withColumn(column, whole_number(F.col(column)))
    return df.withColumn(column, F.col(column).cast("long"))


def geolocation_dedup(geolocation: DataFrame, position: str = "ingest_seq") -> DataFrame:
    """First observed row per (zip, city, state), with its own coordinates.

    City and state are compared as stored (no trimming or case folding); NULL keys
    are equal.  The zip prefix is compared as a number.
    """
    geo = zip_as_number(geolocation, GEO_ZIP)
    kept = first_per_key(geo, GEO_KEY, position,
                         ["geolocation_lat", "geolocation_lng", position])
    return kept.select(*GEO_COLUMNS)


def geolocation_dedup_rounded(geolocation: DataFrame, digits: int = 3,
                              position: str = "ingest_seq") -> DataFrame:
    """First observed row per (zip, city, coordinates rounded to ``digits`` decimals)."""
    lat_name, lng_name = f"lat_{digits}", f"lng_{digits}"
    geo = (zip_as_number(geolocation, GEO_ZIP)
           .withColumn(lat_name, F.round("geolocation_lat", digits))
           .withColumn(lng_name, F.round("geolocation_lng", digits)))
    key = (GEO_ZIP, "geolocation_city", lat_name, lng_name)
    return first_per_key(geo, key, position,
                         ["geolocation_state", "geolocation_lat", "geolocation_lng"])


def normalise_review_text(reviews: DataFrame) -> DataFrame:
    """Turn null tokens in the two comment columns into NULL."""
    return reviews.withColumns({c: null_if_token(c) for c in REVIEW_TEXT
                                if c in reviews.columns})


def review_rank(created: str = "review_creation_date", position: str = "ingest_seq",
                undated_first: bool = True) -> list[Column]:
    """Order of review versions: latest creation date, then the last row read.

    With ``undated_first`` a version without a creation date outranks every dated one.
    """
    created_col = F.col(created)
    missing = created_col.isNull() if undated_first else created_col.isNotNull()
    return [missing, created_col, F.col(position)]


def reviews_canonical(reviews: DataFrame, created: str = "review_creation_date",
                      position: str = "ingest_seq", undated_first: bool = True,
                      columns: tuple[str, ...] = REVIEW_COLUMNS) -> DataFrame:
    """One version per review id: the latest creation date, ties to the last row read.

    ``columns`` limits the output (``review_id`` is always kept); a report that needs
    only scores then never carries the comment text through the shuffle.  Without a
    creation-date column this falls back to :func:`reviews_keep_last`.
    """
    if created not in reviews.columns:
        return reviews_keep_last(reviews, position)
    wanted = ["review_id"] + [c for c in columns if c != "review_id"]
    cleaned = normalise_review_text(reviews.select(
        *{c: None for c in wanted + [created, position] if c in reviews.columns}))
    kept = pick_per_key(cleaned, ["review_id"], review_rank(created, position, undated_first),
                        [c for c in wanted if c != "review_id"])
    return kept.select(*wanted)


def reviews_keep_last(reviews: DataFrame, position: str = "ingest_seq") -> DataFrame:
    """The last version read per review id, dates ignored."""
    if "review_id" not in reviews.columns:
        return reviews
    cleaned = normalise_review_text(reviews)
    kept = pick_per_key(cleaned, ["review_id"], [F.col(position)],
                        [c for c in REVIEW_COLUMNS if c != "review_id" and c in cleaned.columns])
    return kept.select(*[c for c in REVIEW_COLUMNS if c in kept.columns])


def reviews_mark_canonical(reviews: DataFrame, created: str = "review_creation_date",
                           position: str = "ingest_seq", row_id: str | None = None) -> DataFrame:
    """Every review version, with ``is_canonical`` marking the canonical one per id.

    ``row_id`` names a column unique per row; without it ``position`` must be unique.
    Identical repeats of the canonical row are marked false.
    """
    return mark_winner(reviews, ["review_id"], review_rank(created, position),
                       row_id=row_id or position, flag="is_canonical")


def _before(a: str, b: str, columns: Sequence[str]) -> Column:
    """``a < b`` where both columns exist; NULL comparisons count as false."""
    if a not in columns or b not in columns:
        return F.lit(False)
    return F.coalesce(F.col(a) < F.col(b), F.lit(False))


def quality_flags(orders: DataFrame) -> dict[str, Column]:
    """The four order quality flags as a mapping name -> never-NULL boolean Column."""
    cols = orders.columns
    status = F.col("order_status") if "order_status" in cols else F.lit(None).cast("string")

    def missing(column: str) -> Column:
        return F.col(column).isNull() if column in cols else F.lit(False)

    delivered = status.eqNullSafe("delivered")
    carrier_expected = F.coalesce(status.isin(*CARRIER_STATUSES), F.lit(False))
    purchase, approved = "order_purchase_timestamp", "order_approved_at"
    carrier, customer = "order_delivered_carrier_date", "order_delivered_customer_date"
    estimated = "order_estimated_delivery_date"
    inconsistent = (_before(approved, purchase, cols) | _before(carrier, purchase, cols)
                    | _before(customer, purchase, cols) | _before(customer, carrier, cols)
                    | _before(estimated, customer, cols))
    return {
        "qc_missing_delivered_customer_date":
            (delivered & missing(customer)) if customer in cols else F.lit(False),
        "qc_missing_carrier_date":
            (carrier_expected & missing(carrier)) if carrier in cols else F.lit(False),
        "qc_missing_approved_at": missing(approved) if approved in cols else F.lit(False),
        "qc_temporal_inconsistency": inconsistent,
    }


def add_quality_flags(orders: DataFrame) -> DataFrame:
    """Orders with the four ``qc_*`` flags added; every order and value is kept."""
    return orders.withColumns(quality_flags(orders))


def translate_categories(products: DataFrame, translation: DataFrame,
                         category: str = "product_category_name",
                         english: str = "product_category_name_english") -> DataFrame:
    """Add the English category name by exact match; no match gives NULL.

    The translation table has one row per category, so no product row multiplies.
    It is a small lookup, but it is left to adaptive execution to broadcast it from
    its measured size rather than forcing a broadcast of a table that could grow.
    """
    names = translation.select(F.col(category).alias("__category"), F.col(english))
    joined = products.join(names, products[category] == names["__category"], "left")
    return joined.drop("__category")


def impute_approval(orders: DataFrame) -> DataFrame:
    """Fill a missing approval time from the purchase time and record the source."""
    raw = F.col("order_approved_at")
    return orders.select(
        "order_id",
        F.coalesce(raw, F.col("order_purchase_timestamp")).alias("order_approved_at"),
        raw.isNull().alias("approved_at_missing"),
        F.when(raw.isNull(), F.lit("imputed_from_purchase"))
        .otherwise(F.lit("observed")).alias("approved_at_source"),
    )


def milestones_in_order(orders: DataFrame) -> Column:
    """True unless a later milestone (approval, carrier, delivery) precedes an earlier one.

    Only pairs with both sides present are compared.
    """
    chain = ["order_purchase_timestamp", "order_approved_at",
             "order_delivered_carrier_date", "order_delivered_customer_date"]
    backwards = F.lit(False)
    for i, earlier in enumerate(chain):
        for later in chain[i + 1:]:
            backwards = backwards | _before(later, earlier, orders.columns)
    return ~backwards
