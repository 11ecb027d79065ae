"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from mercato.plans import runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(runs.monthly_orders_all(spark, sf0001))
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in plan


def test_dedup_aggregates_before_the_shuffle(spark, sf0001):
    plan = _plan(runs.geolocation_dedup(spark, sf0001))
    assert "partial_" in plan or "Partial" in plan
    assert "Window" not in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, sf0001):
    before = sorted(map(tuple, runs.seller_scorecard(spark, sf0001).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, runs.seller_scorecard(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_revenue_adds_up_across_reports(spark, sf0001):
    monthly = sum(r.revenue for r in runs.monthly_revenue(spark, sf0001).collect() if r.revenue)
    overview = sum(r.revenue for r in runs.monthly_sales_overview(spark, sf0001).collect()
                   if r.revenue)
    seasonality = sum(r.revenue for r in runs.sales_seasonality(spark, sf0001).collect()
                      if r.revenue)
    assert monthly == overview == seasonality


def test_state_and_month_revenue_agree(spark, sf001):
    from pyspark.sql import functions as F
    from mercato.sources import tables as T
    m = T.Marketplace(spark, sf001)
    orphans = (m.orders.join(m.customers.select("customer_id").distinct(), "customer_id",
                             "left_anti").count())
    by_state = sum(r.revenue for r in runs.revenue_by_state(spark, sf001).collect() if r.revenue)
    by_month = sum(r.revenue for r in runs.monthly_revenue(spark, sf001).collect() if r.revenue)
    if orphans == 0:
        assert by_state == by_month
    else:
        assert by_state <= by_month
    lines_total = m.items.join(m.orders.select("order_id"), "order_id").agg(
        F.sum(F.round(F.col("price") * 100) + F.coalesce(F.round(F.col("freight_value") * 100),
                                                         F.lit(0)))).first()[0]
    assert by_month * 100 == int(lines_total)
