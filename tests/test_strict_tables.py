"""Tables that must fail rather than return broken rows, and inputs at their limits."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from mercato.functions.money import percent
from mercato.operators import star
from mercato.operators.contracts import coerce
from mercato.plans import layers
from mercato.plans.contracts import bronze_contracts
from mercato.sources import tables as T


def test_percent_is_exact_at_large_totals(spark):
    row = spark.range(1).select(
        percent(F.lit(10 ** 17 // 3), F.lit(10 ** 17)).alias("a"),
        percent(F.lit(5 * 10 ** 14), F.lit(4 * 10 ** 15)).alias("b")).first()
    assert (row.a, row.b) == (decimal.Decimal("33.33"), decimal.Decimal("12.50"))


def test_conflicting_dimension_rows_fail(spark):
    schema = "customer_id string, customer_city string, customer_state string"
    same = spark.createDataFrame([("a", "x", None), ("b", "y", "SP")], schema)
    assert sorted(star.one_row_per_key(same, "customer_id").collect()) == sorted(same.collect())
    conflict = same.union(spark.createDataFrame([("b", "z", "SP")], schema))
    with pytest.raises(Exception, match="conflicting rows for customer_id b"):
        star.one_row_per_key(conflict, "customer_id").collect()


def test_missing_required_value_fails(spark):
    facts = spark.createDataFrame([("o1", "c1"), ("o2", None)], "order_id string, customer_id string")
    assert star.required(facts.limit(1), ("customer_id",), "order_id").count() == 1
    with pytest.raises(Exception, match="no customer_id for order_id o2"):
        star.required(facts, ("customer_id",), "order_id").collect()


def test_fraction_in_an_integer_column_is_a_violation(spark):
    contract = bronze_contracts()[T.REVIEWS]
    scores = spark.createDataFrame([(4.0,), (4.7,), (None,)], "review_score double")
    typed, rules = coerce(scores, contract)
    broken = typed.where(rules[0].violated()).count()
    assert broken == 1


def test_silver_accepts_an_empty_table(spark, sf0001, scratch_dir):
    raw = T.read_tables(spark, sf0001)
    raw[T.GEOLOCATION].limit(0).write.parquet(f"{scratch_dir}/empty")
    raw[T.GEOLOCATION] = spark.read.parquet(f"{scratch_dir}/empty")
    bronze = layers.run_bronze(spark, sf0001, f"{scratch_dir}/bronze", raw)
    assert layers.run_silver(spark, bronze, f"{scratch_dir}/silver").rows[T.GEOLOCATION] == 0
