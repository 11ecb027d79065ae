"""Forecast how long a delivery takes from what is known when the order is placed."""

from __future__ import annotations

from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.tables import Marketplace

# Orders purchased from this time on are forecast from those delivered before it.
FORECAST_FROM = "2018-07-01 00:00:00"

_MEASURES = ["promised_days", "lines", "log_weight", "log_freight", "purchase_hour"]
_GROUPS = ["customer_state", "seller_state", "within_state", "weekday"]


def purchase_features(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame,
                      sellers: DataFrame) -> DataFrame:
    """One row per order: its id, purchase and delivery time and what was known at purchase.

    Lines are reduced to their order before anything is joined to it.  Orders without lines, and
    values that are missing, keep a row with neutral measures and the group "unknown".
    """
    lines = (items.join(products.select("product_id", "product_weight_g"), "product_id", "left")
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .groupBy("order_id").agg(
                 F.count("*").alias("lines"), F.sum("product_weight_g").alias("weight"),
                 F.sum("freight_value").alias("freight"), F.min_by("seller_state", "order_item_id").alias("seller_state")))
    people = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    bought = F.col("order_purchase_timestamp")
    known = orders.join(lines, "order_id", "left").join(people, "customer_id", "left")
    within = F.coalesce((F.col("customer_state") == F.col("seller_state")).cast("string"), F.lit("unknown"))
    return known.select(
        "order_id", bought.alias("purchased"), F.col("order_delivered_customer_date").alias("delivered"),
        F.datediff("order_estimated_delivery_date", bought).cast("long").alias("promised_days"),
        F.coalesce("lines", F.lit(0)).alias("lines"), F.hour(bought).alias("purchase_hour"),
        *[F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0))).alias(f"log_{c}") for c in ("weight", "freight")],
        *[F.coalesce(c, F.lit("unknown")).alias(c) for c in ("customer_state", "seller_state")],
        within.alias("within_state"), F.dayofweek(bought).cast("string").alias("weekday"))


def forecast_deliveries(features: DataFrame, start: str = FORECAST_FROM) -> DataFrame:
    """Forecast every order purchased from ``start`` on: order_id, promised_days, forecast_days.

    A linear regression on the logarithm of the delivery days learns from all orders purchased and
    delivered before ``start``.  Few very late parcels weigh little on that scale, so the forecast
    is near the median.  Without an order to learn from, the promised days are the forecast.
    """
    begins = F.lit(start).cast("timestamp_ntz")
    days = F.greatest(F.datediff("delivered", "purchased"), F.lit(0))
    learned = features.where((F.col("purchased") < begins) & (F.col("delivered") < begins)).withColumn(
        "log_days", F.log1p(days))
    asked = features.where(F.col("purchased") >= begins)
    if learned.isEmpty():
        return asked.select("order_id", "promised_days",
                            F.greatest("promised_days", F.lit(0)).cast("double").alias("forecast_days"))
    # A constant group has nothing to compare and cannot be encoded.
    varied = learned.agg(*[(F.min(c) != F.max(c)).alias(c) for c in _GROUPS]).first()
    terms = _MEASURES + [c for c in _GROUPS if varied[c]]
    formula = RFormula(formula=f"log_days ~ {' + '.join(terms)}", handleInvalid="keep").fit(learned)
    model = LinearRegression(solver="normal", regParam=0.001).fit(formula.transform(learned))
    forecast = F.greatest(F.expm1(F.least("prediction", F.lit(7.0))), F.lit(0.0))
    return model.transform(formula.transform(asked)).select("order_id", "promised_days", forecast.alias("forecast_days"))


def delivery_forecast(spark: SparkSession, folder: str) -> DataFrame:
    m = Marketplace(spark, folder)
    return forecast_deliveries(purchase_features(m.orders, m.customers, m.items, m.products, m.sellers))
