"""The marketplace's raw tables and how to read them.

Each raw extract is one Parquet file (or folder) named after the table inside a
folder given by the caller.  Reads are lazy: Catalyst prunes the columns a job does
not use and pushes its filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDERS = "market_orders"
CUSTOMERS = "customers"
ITEMS = "order_items"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"
PRODUCTS = "products"
SELLERS = "sellers"
GEOLOCATION = "geolocation"
TRANSLATION = "category_translation"
ORDER_UPDATES = "order_updates"

# The nine tables of a base extract, in ingestion order.
SOURCE_TABLES = (
    CUSTOMERS, ORDERS, ITEMS, PAYMENTS, REVIEWS, PRODUCTS, SELLERS, GEOLOCATION, TRANSLATION,
)

# The base extract plus the order change feed: everything that arrives raw.
RAW_TABLES = SOURCE_TABLES + (ORDER_UPDATES,)

# Column holding each row's position in its extract, where the extract records it.
ORDER_COLUMN = "ingest_seq"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


ROW_IDENTITY = "__row_identity"


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add a unique, deterministic identity per row of a file scan.

    The identity is the file and the row's index inside it, so identical repeated rows
    stay distinguishable and a recomputed task yields the same identities.  Only valid
    directly on a DataFrame read from Parquet files.
    """
    return df.withColumn(ROW_IDENTITY, F.struct(F.col("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("row")))


def read_tables(spark: SparkSession, folder: str,
                names: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read several raw tables into a name -> DataFrame mapping."""
    return {name: read_table(spark, folder, name) for name in names}


@dataclass
class Marketplace:
    """Lazy handles on the raw tables of one extract folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def items(self) -> DataFrame:
        return self.table(ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.table(PAYMENTS)

    @property
    def reviews(self) -> DataFrame:
        return self.table(REVIEWS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def sellers(self) -> DataFrame:
        return self.table(SELLERS)

    @property
    def geolocation(self) -> DataFrame:
        return self.table(GEOLOCATION)

    @property
    def translation(self) -> DataFrame:
        return self.table(TRANSLATION)

    @property
    def order_updates(self) -> DataFrame:
        return self.table(ORDER_UPDATES)
