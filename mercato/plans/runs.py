"""Runnable jobs and reports over one folder of raw marketplace tables.

Every function here takes a session and the folder holding the raw Parquet extracts
and returns a DataFrame.  Jobs that write (layers, exports, the warehouse, the merged
orders) write under the session's shared folder (``spark.checkpoint.dir``) and return
their report.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mercato.functions.casts import lenient_int, lenient_int_fraction
from mercato.functions.text import null_if_token
from mercato.operators import cities
from mercato.operators import cleaning as C
from mercato.operators import profiling as P
from mercato.operators import star as S
from mercato.operators.upsert import keyed_upsert, version_history
from mercato.plans import analytics as A
from mercato.plans import audits as AU
from mercato.plans import backlog
from mercato.plans import behaviour as B
from mercato.plans import kpis as K
from mercato.plans import layers as L
from mercato.plans.incremental import apply_order_updates
from mercato.plans.contracts import PRODUCT_COUNTS
from mercato.plans.duckdb_sql import NULL_TOKENS_SQL
from mercato.session import new_run_dir, shared_dir
from mercato.sources import csv as CSV
from mercato.sources import tables as T
from mercato.sources import warehouse as W
from mercato.sources.files import delete_tree
from mercato.sources.tables import Marketplace
from mercato.streaming.orders_stream import apply_change_feed

DEFAULT_DATABASE = "marketplace"
EXPORT_DATABASE = "silver_csv"

# When the marketplace's base extract was taken.
BASE_EXTRACT_TIME = "2018-10-01 00:00:00"

# --- Sales and delivery indicators ----------------------------------------------------


def monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.monthly_orders(m.items, m.orders)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.monthly_revenue(m.items, m.orders)


def monthly_sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.monthly_sales_overview(m.items, m.orders)


def basket_stats(spark: SparkSession, folder: str) -> DataFrame:
    return K.basket_stats(Marketplace(spark, folder).items)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.top_categories(m.items, m.products)


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.top_sellers(m.items, m.sellers)


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.revenue_by_state(m.items, m.orders, m.customers)


def avg_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.avg_delivery_days(m.orders, m.items)


def late_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.late_delivery_rate(m.orders, m.items)


def avg_late_days(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.avg_late_days(m.orders, m.items)


def delivery_kpis_clean(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.delivery_kpis_clean(m.orders, m.items)


def monthly_orders_all(spark: SparkSession, folder: str) -> DataFrame:
    return K.monthly_orders_all(Marketplace(spark, folder).orders)


def delivery_vs_estimate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return K.delivery_vs_estimate_by_state(m.orders, m.customers)


# --- Further analyses -----------------------------------------------------------------


def quality_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.quality_flag_summary(Marketplace(spark, folder).orders)


def sales_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.sales_seasonality(m.items, m.orders)


def late_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.late_rate_by_state(m.orders, m.items, m.customers)


def seller_responsiveness(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.seller_responsiveness(m.items, m.orders)


def fulfilment_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    return A.fulfilment_stage_durations(Marketplace(spark, folder).orders)


def review_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.review_score_distribution(Marketplace(spark, folder).reviews)


def review_score_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.review_score_by_lateness(m.orders, m.items, m.reviews)


def review_score_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.review_score_by_category(m.items, m.products, m.reviews)


def dissatisfaction_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return A.dissatisfaction_reasons(Marketplace(spark, folder).reviews)


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.payment_mix(Marketplace(spark, folder).payments)


def payment_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.payment_mix_by_state(m.payments, m.orders, m.customers)


def basket_by_installments(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.basket_by_installments(m.items, m.payments)


def order_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.order_level_summary(m.orders, m.customers, m.items, m.payments, m.reviews)


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.seller_scorecard(m.items, m.orders, m.reviews)


def repeat_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.repeat_customer_share(m.orders, m.customers)


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.shipping_lanes(m.items, m.sellers, m.orders, m.customers)


def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    return A.review_response_time(Marketplace(spark, folder).reviews)


def freight_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.freight_share_by_category(m.items, m.products)


def category_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.category_monthly_trend(m.items, m.orders, m.products)


def late_delivery_by_seller_state(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.late_delivery_by_seller_state(m.items, m.sellers, m.orders)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.cohort_retention(m.orders, m.customers)


def freight_by_weight_band(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.freight_by_weight_band(m.items, m.products)


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.seller_customer_distance(m.items, m.sellers, m.orders, m.customers,
                                      m.geolocation)


def installment_interest(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.installment_interest(m.items, m.payments)


def order_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.order_status_mix(Marketplace(spark, folder).orders)


def delivery_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return A.delivery_time_percentiles(m.orders, m.items, m.customers)


def order_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.order_backlog_daily(Marketplace(spark, folder).orders)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return B.customer_lifetime_value(m.orders, m.customers, m.payments)


def seller_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return B.seller_cohort_activity(m.items, m.orders)


def categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return B.categories_bought_together(m.items, m.products)


def complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    return B.complaint_words(Marketplace(spark, folder).reviews)


def sales_cube_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard table of sales with every subtotal, and return it."""
    m = Marketplace(spark, folder)
    target = new_run_dir(spark, "sales_cube")
    B.sales_cube(m.items, m.orders, m.customers, m.products).write.parquet(target)
    return spark.read.parquet(target)


# --- Cleaning operators on the raw tables ---------------------------------------------


def geolocation_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return C.geolocation_dedup(Marketplace(spark, folder).geolocation)


def geolocation_dedup_rounded(spark: SparkSession, folder: str) -> DataFrame:
    return C.geolocation_dedup_rounded(Marketplace(spark, folder).geolocation).select(
        C.GEO_ZIP, "geolocation_city", "lat_3", "lng_3", "geolocation_state",
        "geolocation_lat", "geolocation_lng")


def reviews_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return C.reviews_canonical(Marketplace(spark, folder).reviews)


def reviews_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    return C.reviews_keep_last(Marketplace(spark, folder).reviews)


def reviews_mark_canonical(spark: SparkSession, folder: str) -> DataFrame:
    reviews = T.with_row_identity(Marketplace(spark, folder).reviews)
    marked = C.reviews_mark_canonical(reviews, row_id=T.ROW_IDENTITY)
    return marked.select("ingest_seq", "review_id", "is_canonical")


def order_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    flagged = C.add_quality_flags(Marketplace(spark, folder).orders)
    return flagged.select("order_id", *C.QUALITY_FLAGS)


def products_translated(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return C.translate_categories(m.products, m.translation).select(
        "product_id", "product_category_name", "product_category_name_english")


def impute_approval(spark: SparkSession, folder: str) -> DataFrame:
    return C.impute_approval(Marketplace(spark, folder).orders)


def null_token_normalise(spark: SparkSession, folder: str) -> DataFrame:
    reviews = Marketplace(spark, folder).reviews
    return reviews.select("ingest_seq", "review_id",
                          *[null_if_token(F.col(c)).alias(c) for c in C.REVIEW_TEXT])


def lenient_int_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Product counts as integers; a number with a fraction fails the job on the
    executor that meets it, without a separate validation pass."""
    products = Marketplace(spark, folder).products

    def counted(c: str):
        text = F.col(c).cast("string")
        failure = F.raise_error(F.concat(F.lit(f"{c} has a fractional value: "), text))
        return F.when(lenient_int_fraction(text), failure).otherwise(lenient_int(text)).alias(c)

    return products.select("product_id", *[counted(c) for c in PRODUCT_COUNTS])


# --- Star schema built straight from the raw tables -----------------------------------


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return S.one_row_per_key(S.dim_customers(Marketplace(spark, folder).customers), "customer_id")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return S.dim_products(C.translate_categories(m.products, m.translation))


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_sellers(Marketplace(spark, folder).sellers)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return S.dim_date(m.orders, m.items)


def dim_date_extended(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return S.dim_date_extended(S.dim_date(m.orders, m.items))


def dim_date_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_date_from_orders(Marketplace(spark, folder).orders)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return S.required(S.fact_orders(Marketplace(spark, folder).orders),
                      ("customer_id", "order_purchase_timestamp"), "order_id")


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return S.required(S.fact_order_items(m.items, m.orders),
                      ("customer_id", "purchase_date_id"), "order_id")


def aux_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return S.aux_order_payments(Marketplace(spark, folder).payments)


def aux_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return S.aux_order_reviews(Marketplace(spark, folder).reviews)


# --- Contracts ------------------------------------------------------------------------


def bronze_contract_report(spark: SparkSession, folder: str) -> DataFrame:
    return L.bronze_report(T.read_tables(spark, folder))


def silver_contract_report(spark: SparkSession, folder: str) -> DataFrame:
    bronze, _ = L.bronze_layer(T.read_tables(spark, folder))
    return L.silver_report(bronze)


def gold_contract_report(spark: SparkSession, folder: str) -> DataFrame:
    bronze, _ = L.bronze_layer(T.read_tables(spark, folder))
    return L.gold_report(L.gold_layer(L.silver_layer(bronze)))


# --- Profiling and audits of the raw tables -------------------------------------------


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return T.read_tables(spark, folder, T.RAW_TABLES)


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_null_counts(_raw(spark, folder))


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_cardinality(_raw(spark, folder))


def profile_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_cardinality_approx(_raw(spark, folder))


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_tables(_raw(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_columns(_raw(spark, folder))


def audit_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return AU.key_duplicates(_raw(spark, folder))


def audit_critical_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return AU.critical_nulls(_raw(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return AU.foreign_keys(_raw(spark, folder))


def audit_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return AU.duplicate_rows(_raw(spark, folder))


def audit_all_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return AU.all_foreign_keys(_raw(spark, folder))


def raw_data_profile_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw-data profile and audit as one frame of (report, row as JSON)."""
    reports = AU.raw_profile(_raw(spark, folder))
    parts = [W.as_json_rows(name, df) for name, df in reports.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- Layer jobs, exports and the warehouse --------------------------------------------


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return L.bronze_ingest(spark, folder)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    return L.silver_build(spark, folder)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    return L.gold_build(spark, folder)


EXPORT_SCHEMA = StructType([StructField("table_name", StringType(), False),
                            StructField("rows", LongType(), True)])


def export_silver_csv(spark: SparkSession, silver_paths: dict[str, str],
                      out_dir: str) -> DataFrame:
    """Write each Silver table as a CSV folder (no ``ingest_seq``); rows per table.

    The nine exports are independent and run as concurrent jobs; each one's row count
    is observed during its write.
    """
    def export(name: str, path: str) -> tuple[str, int]:
        observation = Observation(f"csv_rows_{name}")
        table = spark.read.parquet(path).observe(observation, F.count(F.lit(1)).alias("rows"))
        CSV.write_csv_table(table, f"{out_dir}/{name}", drop=(T.ORDER_COLUMN,))
        return name, int(observation.get["rows"])

    with ThreadPoolExecutor(max_workers=L.LAYER_WRITERS) as pool:
        rows = list(pool.map(lambda item: export(*item), silver_paths.items()))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def publish_csv_export(spark: SparkSession, silver_paths: dict[str, str], out_dir: str,
                       database: str = EXPORT_DATABASE) -> None:
    """Make the CSV folders under ``out_dir`` the tables of ``database``, in place of those
    of an earlier export.  Readers find the latest export there, whatever its folder."""
    W.ensure_database(spark, database)
    for name, path in silver_paths.items():
        table = spark.read.parquet(path).drop(T.ORDER_COLUMN)
        W.replace_csv_table(spark, f"{database}.{name}", table.schema, f"{out_dir}/{name}")


def silver_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export Silver as CSV; the tables of ``silver_csv`` then show this export."""
    work = new_run_dir(spark, "layers")
    bronze = L.run_bronze(spark, folder, f"{work}/bronze")
    silver = L.run_silver(spark, bronze, f"{work}/silver")
    report = export_silver_csv(spark, silver, f"{work}/silver_csv")
    publish_csv_export(spark, silver, f"{work}/silver_csv")
    _drop_layers(spark, work)
    return report


def _drop_layers(spark: SparkSession, work: str) -> None:
    """Remove the Bronze and Silver files that this run wrote on its way."""
    for layer in ("bronze", "silver"):
        delete_tree(spark, f"{work}/{layer}")


def refresh_warehouse(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE,
                      work_dir: str | None = None, raw_format: str = "parquet",
                      csv_prefix: str = "", csv_suffix: str = "",
                      csv_single_line: Collection[str] = ()) -> DataFrame:
    """Full refresh: Bronze, Silver with CSV export, Gold, recreate and load the star
    schema, then report the eight catalog tables.

    ``raw_format`` is ``parquet`` (one ``<table>.parquet`` per table) or ``csv`` (one
    ``<prefix><table><suffix>.csv`` per table, read as text and typed by Bronze;
    files of the tables in ``csv_single_line`` hold no line breaks in fields and are split).

    Gold is built once, beside the tables in use, and replaces them when every contract
    holds; a failure leaves the previous run's tables as they were.  The CSV export and
    the Gold load only read Silver, so they run side by side.  The Bronze and Silver files
    stay only if ``work_dir`` says where to keep them.
    """
    work = work_dir or new_run_dir(spark, "refresh")
    raw = (L.read_csv_extract(spark, folder, csv_prefix, csv_suffix, csv_single_line)
           if raw_format == "csv" else None)
    bronze = L.run_bronze(spark, folder, f"{work}/bronze", raw)
    silver = L.run_silver(spark, bronze, f"{work}/silver")
    with ThreadPoolExecutor(max_workers=1) as pool:
        export = pool.submit(export_silver_csv, spark, silver, f"{work}/silver_csv")
        W.gold_load(spark, L.gold_layer(L.read_layer(spark, silver)), "replace", database,
                    W.fact_buckets(silver.rows[T.ITEMS]))
        export.result()
    publish_csv_export(spark, silver, f"{work}/silver_csv")
    if work_dir is None:
        _drop_layers(spark, work)
    return W.load_sanity_report(spark, database)


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_warehouse(spark, folder)


def warehouse_incremental_refresh(spark: SparkSession, folder: str,
                                  database: str = DEFAULT_DATABASE) -> DataFrame:
    """Load the warehouse from ``folder``, then apply its change feed without a second refresh."""
    refresh_warehouse(spark, folder, database)
    return apply_order_updates(spark, T.read_table(spark, folder, T.ORDER_UPDATES), database)


def kpi_report(spark: SparkSession, database: str | None = None,
               views: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The nine indicator SQL files shipped with the package, run on a loaded warehouse
    (``database``) or on star tables given as ``views``."""
    from mercato.plans.sql import KPI_FILES
    return {name: W.sql_file_query(spark, path, views, database)
            for name, path in KPI_FILES.items()}


def star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star schema over the raw tables of ``folder``, computed as far as it is read."""
    bronze, _ = L.bronze_layer(T.read_tables(spark, folder))
    return L.gold_layer(L.silver_layer(bronze))


def kpi_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nine indicator SQL files over the star schema of ``folder`` as one
    reporting job; returns (report, row as JSON)."""
    reports = kpi_report(spark, views=star_tables(spark, folder))
    parts = [W.as_json_rows(name, df) for name, df in reports.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- Keyed merge of the order change feed ---------------------------------------------


def merge_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """The orders table with the feed merged in: latest extracted version wins."""
    return keyed_upsert(orders, updates, ["order_id"], "extracted_at", S.ORDER_COLUMNS)


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the orders and write the result to a new location."""
    m = Marketplace(spark, folder)
    merged = merge_order_updates(m.orders.select(*S.ORDER_COLUMNS), m.order_updates)
    target = new_run_dir(spark, "orders_merged")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dim_cities(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return cities.dim_cities(m.customers, m.sellers, m.geolocation)


def order_history_build(spark: SparkSession, folder: str,
                        extract_time: str = BASE_EXTRACT_TIME) -> DataFrame:
    """Write the history of every order, showing which version was valid when.

    ``extract_time`` is when the orders table was extracted; the change feed has its own times.
    """
    m = Marketplace(spark, folder)
    history = version_history(m.orders, m.order_updates, "order_id", "extracted_at",
                              S.ORDER_COLUMNS, F.lit(extract_time).cast("timestamp_ntz"))
    target = new_run_dir(spark, "order_history")
    history.write.parquet(target)
    return spark.read.parquet(target)


def orders_change_stream(spark: SparkSession, folder: str,
                         work_dir: str | None = None) -> DataFrame:
    """Apply the change feed as a stream to the orders table.

    The table and the stream's progress live in ``work_dir``, by default a folder of the
    shared one that belongs to this feed, so a later call goes on where this one stopped.
    """
    feed = T.table_path(folder, T.ORDER_UPDATES)
    work = work_dir or f"{shared_dir(spark)}/orders_stream-{sha256(feed.encode()).hexdigest()[:12]}"
    return apply_change_feed(spark, feed, Marketplace(spark, folder).orders.select(*S.ORDER_COLUMNS),
                             f"{work}/table", f"{work}/checkpoint")


def gold_load(spark: SparkSession, folder: str, mode: str = "replace",
              database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build Gold from ``folder`` and load it into the catalog, if it keeps its contracts."""
    work = new_run_dir(spark, "layers")
    bronze = L.run_bronze(spark, folder, f"{work}/bronze")
    silver = L.run_silver(spark, bronze, f"{work}/silver")
    report = W.gold_load(spark, L.gold_layer(L.read_layer(spark, silver)), mode, database,
                         W.fact_buckets(silver.rows[T.ITEMS]))
    _drop_layers(spark, work)
    return report


def load_sanity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse from ``folder`` and report its eight tables."""
    refresh_warehouse(spark, folder)
    return W.load_sanity_report(spark, DEFAULT_DATABASE)


def sql_file_query(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Run one SQL file (by default the shipped monthly revenue query) over the star schema
    of ``folder``.  Only the tables that the SQL names are built."""
    from mercato.plans.sql import KPI_FILES
    return W.sql_file_query(spark, path or KPI_FILES["monthly_revenue"], star_tables(spark, folder))


# --- Statements in DuckDB SQL over the raw tables ---------------------------

_ZIP_NUMBER = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
               "THEN trim({c})::BIGINT END")

GEOLOCATION_DEDUP_SQL = f"""
WITH g AS (
  SELECT {_ZIP_NUMBER.format(c="geolocation_zip_code_prefix")} AS zip, *
  FROM geolocation
)
SELECT zip AS geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       geolocation_city, geolocation_state
FROM g
QUALIFY row_number() OVER (PARTITION BY zip, geolocation_city, geolocation_state
                           ORDER BY ingest_seq) = 1
"""

GEOLOCATION_DEDUP_ROUNDED_SQL = f"""
WITH g AS (
  SELECT {_ZIP_NUMBER.format(c="geolocation_zip_code_prefix")} AS zip,
         round(geolocation_lat, 3) AS lat_3, round(geolocation_lng, 3) AS lng_3, *
  FROM geolocation
)
SELECT zip AS geolocation_zip_code_prefix, geolocation_city, lat_3, lng_3,
       geolocation_state, geolocation_lat, geolocation_lng
FROM g
QUALIFY row_number() OVER (PARTITION BY zip, geolocation_city, lat_3, lng_3
                           ORDER BY ingest_seq) = 1
"""

REVIEWS_CANONICAL_SQL = f"""
WITH {A.CANONICAL_REVIEWS_SQL.strip()}
SELECT * FROM canonical
"""

_ORDER_COLUMNS = ", ".join(S.ORDER_COLUMNS)

ORDER_HISTORY_BUILD_SQL = f"""
WITH versions AS (
  SELECT {_ORDER_COLUMNS}, TIMESTAMP '{BASE_EXTRACT_TIME}' AS valid_from, 0 AS newer FROM market_orders
  UNION SELECT {_ORDER_COLUMNS}, extracted_at, 1 FROM order_updates
),
single AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY order_id, valid_from ORDER BY newer DESC) = 1
),
changed AS (
  SELECT * FROM single
  QUALIFY row({_ORDER_COLUMNS}) IS DISTINCT FROM
          lag(row({_ORDER_COLUMNS})) OVER (PARTITION BY order_id ORDER BY valid_from)
)
SELECT {_ORDER_COLUMNS}, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM changed
"""

REVIEWS_KEEP_LAST_SQL = REVIEWS_CANONICAL_SQL.replace(
    "ORDER BY (review_creation_date IS NULL) DESC, review_creation_date DESC, ingest_seq DESC",
    "ORDER BY ingest_seq DESC")

REVIEWS_MARK_CANONICAL_SQL = """
SELECT ingest_seq, review_id,
       row_number() OVER (
         PARTITION BY review_id
         ORDER BY (review_creation_date IS NULL) DESC, review_creation_date DESC,
                  ingest_seq DESC) = 1 AS is_canonical
FROM order_reviews
"""

ORDER_QUALITY_FLAGS_SQL = A.FLAGS_SQL.replace("flags AS (\n  SELECT ", "flags AS (\n  SELECT order_id, ")
ORDER_QUALITY_FLAGS_SQL = f"WITH {ORDER_QUALITY_FLAGS_SQL.strip()}\nSELECT * FROM flags\n"

PRODUCTS_TRANSLATED_SQL = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english
FROM products p
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

IMPUTE_APPROVAL_SQL = """
SELECT order_id, coalesce(order_approved_at, order_purchase_timestamp) AS order_approved_at,
       order_approved_at IS NULL AS approved_at_missing,
       CASE WHEN order_approved_at IS NULL THEN 'imputed_from_purchase' ELSE 'observed' END
         AS approved_at_source
FROM market_orders
"""

NULL_TOKEN_NORMALISE_SQL = f"""
SELECT ingest_seq, review_id,
       CASE WHEN review_comment_title IN ({NULL_TOKENS_SQL}) THEN NULL
            ELSE review_comment_title END AS review_comment_title,
       CASE WHEN review_comment_message IN ({NULL_TOKENS_SQL}) THEN NULL
            ELSE review_comment_message END AS review_comment_message
FROM order_reviews
"""

_LENIENT = ("CASE WHEN TRY_CAST(trim({c}) AS DECIMAL(38,10)) = "
            "floor(TRY_CAST(trim({c}) AS DECIMAL(38,10))) "
            "THEN TRY_CAST(trim({c}) AS DECIMAL(38,10))::BIGINT END AS {c}")

LENIENT_INT_CAST_SQL = ("SELECT product_id, "
                        + ", ".join(_LENIENT.format(c=c) for c in PRODUCT_COUNTS)
                        + " FROM products")

DIM_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, customer_city, customer_state FROM customers
"""

DIM_PRODUCTS_SQL = f"SELECT DISTINCT * FROM ({PRODUCTS_TRANSLATED_SQL})"

DIM_SELLERS_SQL = f"""
SELECT DISTINCT seller_id, {_ZIP_NUMBER.format(c="seller_zip_code_prefix")}
         AS seller_zip_code_prefix, seller_city, seller_state
FROM sellers
"""

_DAYS_SQL = """
WITH days AS (
  SELECT order_purchase_timestamp::DATE AS d FROM market_orders
  UNION
  SELECT shipping_limit_date::DATE FROM order_items
)"""

_CALENDAR_COLUMNS = """(year(d) * 10000 + month(d) * 100 + day(d))::BIGINT AS date_id,
       d::TIMESTAMP AS date, year(d)::BIGINT AS year, month(d)::BIGINT AS month,
       day(d)::BIGINT AS day"""

DIM_DATE_SQL = f"""{_DAYS_SQL}
SELECT {_CALENDAR_COLUMNS}
FROM days WHERE d IS NOT NULL
"""

DIM_DATE_EXTENDED_SQL = f"""{_DAYS_SQL}
SELECT {_CALENDAR_COLUMNS},
       quarter(d)::BIGINT AS quarter, week(d)::BIGINT AS iso_week, isoyear(d)::BIGINT AS iso_year
FROM days WHERE d IS NOT NULL
"""

DIM_DATE_FROM_ORDERS_SQL = """
WITH firsts AS (
  SELECT order_purchase_timestamp::DATE AS d,
         arg_min(order_purchase_timestamp, ingest_seq) AS first_ts
  FROM market_orders WHERE order_purchase_timestamp IS NOT NULL
  GROUP BY 1
)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::BIGINT AS date_id, first_ts AS date,
       year(d)::BIGINT AS year, month(d)::BIGINT AS month, day(d)::BIGINT AS day
FROM firsts
"""

_DATE_KEY = "(year({c}) * 10000 + month({c}) * 100 + day({c}))::BIGINT"

FACT_ORDERS_SQL = f"""
SELECT order_id, customer_id,
       {_DATE_KEY.format(c="order_purchase_timestamp")} AS purchase_date_id,
       order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date
FROM market_orders
"""

FACT_ORDER_ITEMS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
       i.shipping_limit_date, i.price, i.freight_value,
       {_DATE_KEY.format(c="o.order_purchase_timestamp")} AS purchase_date_id,
       {_DATE_KEY.format(c="i.shipping_limit_date")} AS shipping_limit_date_id
FROM order_items i LEFT JOIN market_orders o ON i.order_id = o.order_id
"""

AUX_ORDER_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments
"""

AUX_ORDER_REVIEWS_SQL = f"""
WITH {A.CANONICAL_REVIEWS_SQL.strip()}
SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp,
       review_comment_title, review_comment_message
FROM canonical
"""

ORDERS_UPSERT_SQL = """
WITH latest AS (
  SELECT * FROM order_updates
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date
FROM market_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date
FROM latest
"""

ORDERS_CHANGE_STREAM_SQL = ORDERS_UPSERT_SQL

DIM_CITIES_SQL = cities.DIM_CITIES_SQL.format(null_tokens=NULL_TOKENS_SQL)
