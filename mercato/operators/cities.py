"""One row for each real city, however its name is spelled."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.functions.text import null_if_token

_COMBINING = "".join(map(chr, range(0x300, 0x370)))
_ACCENTED = {c: base for c in map(chr, range(0xC0, 0x250))
             if len(base := unicodedata.normalize("NFD", c).rstrip(_COMBINING)) == 1 and base != c}

# Width in degrees of the ranges in which a median is looked up, about a kilometre.
_BIN = 0.01


def without_accents(text: Column) -> Column:
    """``text`` with accented Latin letters as plain ones, and loose accents removed."""
    return F.translate(text, "".join(_ACCENTED) + _COMBINING, "".join(_ACCENTED.values()))


def city_name(name: Column) -> Column:
    """Lower case, no accents, single inner spaces; NULL for a blank name."""
    spaced = F.trim(F.regexp_replace(without_accents(F.lower(name)), r"(?U)\s+", " "))
    return F.when(spaced != "", spaced)


def group_medians(values: DataFrame, group: list[str], column: str, width: float) -> DataFrame:
    """The exact median of ``column`` for each group (equal NULLs are one group).

    Counts per range of ``width`` tell where the middle lies, and only the values of that range
    are gathered, so a group may hold a large share of all rows.
    """
    binned = values.where(F.col(column).isNotNull()).select(*group, column, F.floor(F.col(column) / width).alias("_bin"))
    by_bin = Window.partitionBy(*group).orderBy("_bin")
    upto, total = F.sum("count").over(by_bin), F.sum("count").over(Window.partitionBy(*group))
    middle = (binned.groupBy(*group, "_bin").count()
              .select(*group, "_bin", (upto - F.col("count")).alias("_before"), upto.alias("_upto"), total.alias("_total"))
              .where("_upto > (_total - 1) div 2 and _before <= _total div 2"))
    bins = middle.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_bin").alias("_at"), "_before", "_total")
    same = F.col("_bin") == F.col("_at")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    near = binned.join(bins, same).groupBy(*group).agg(
        F.sort_array(F.collect_list(column)).alias("_near"), F.min("_before").alias("_before"), F.max("_total").alias("_total"))
    low, high = (F.expr(f"get(_near, cast({rank} div 2 - _before as int))") for rank in ("(_total - 1)", "_total"))
    return near.select(*group, ((low + high) / 2).alias(column))


def dim_cities(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Cities of all three tables with their customers, sellers and position.

    Names that agree in state and city after :func:`city_name` are one city; names that are NULL,
    blank or a null token are left out.  ``spellings`` counts the names as stored.  The position
    is the median of the city's distinct points, NULL if it has none.
    """
    def places(table: DataFrame, prefix: str, *others: str) -> DataFrame:
        stored = null_if_token(F.col(f"{prefix}_city"))
        return table.select(null_if_token(F.col(f"{prefix}_state")).alias("state"), city_name(stored).alias("city"),
                            stored.alias("spelling"), *others).where("city is not null")

    city = ["state", "city"]
    bought, sold = places(customers, "customer", "customer_id"), places(sellers, "seller", "seller_id")
    seen = places(geolocation, "geolocation", F.col("geolocation_lat").alias("latitude").cast("double"),
                  F.col("geolocation_lng").alias("longitude").cast("double"))
    names = bought.select(*city, "spelling").unionByName(sold.select(*city, "spelling")).unionByName(
        seen.select(*city, "spelling")).distinct().groupBy(*city).agg(F.count("*").alias("spellings"))
    points = seen.where("latitude is not null and longitude is not null").select(*city, "latitude", "longitude").distinct()
    parts = [bought.where("customer_id is not null").select(*city, "customer_id").distinct().groupBy(*city).agg(F.count("*").alias("customers")),
             sold.where("seller_id is not null").select(*city, "seller_id").distinct().groupBy(*city).agg(F.count("*").alias("sellers")),
             *[group_medians(points, city, c, _BIN) for c in ("latitude", "longitude")]]
    cities = names
    for part in parts:
        renamed = part.withColumnsRenamed({c: f"_{c}" for c in city})
        same = F.col("state").eqNullSafe(F.col("_state")) & (F.col("city") == F.col("_city"))
        cities = cities.join(renamed, same, "left").drop("_state", "_city")
    return cities.fillna(0, ["customers", "sellers"])


DIM_CITIES_SQL = r"""
WITH seen AS (
  SELECT customer_state AS state, customer_city AS spelling, customer_id, NULL AS seller_id,
         NULL::DOUBLE AS lat, NULL::DOUBLE AS lng FROM customers
  UNION ALL SELECT seller_state, seller_city, NULL, seller_id, NULL, NULL FROM sellers
  UNION ALL SELECT geolocation_state, geolocation_city, NULL, NULL, geolocation_lat, geolocation_lng FROM geolocation
),
named AS (
  SELECT *, trim(regexp_replace(strip_accents(lower(spelling)), '\s+', ' ', 'g')) AS city
  FROM seen WHERE spelling IS NOT NULL AND spelling NOT IN ({null_tokens})
),
points AS (SELECT DISTINCT state, city, lat, lng FROM named WHERE lat IS NOT NULL AND lng IS NOT NULL),
middles AS (SELECT state, city, median(lat) AS latitude, median(lng) AS longitude FROM points GROUP BY ALL),
counts AS (
  SELECT state, city, count(DISTINCT spelling) AS spellings, count(DISTINCT customer_id) AS customers,
         count(DISTINCT seller_id) AS sellers
  FROM named WHERE city != '' GROUP BY ALL
)
SELECT c.state, c.city, spellings, customers, sellers, latitude, longitude
FROM counts c LEFT JOIN middles m ON c.state IS NOT DISTINCT FROM m.state AND c.city = m.city
"""
