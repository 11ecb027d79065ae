"""Incremental refresh, quarantine, city dimension and delivery forecast."""

from __future__ import annotations

import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from mercato.operators.cities import city_name, group_medians
from mercato.operators.contracts import ContractViolation
from mercato.plans import forecast, incremental, quarantine, runs
from mercato.plans import layers as L
from mercato.sources import tables as T
from mercato.sources import warehouse as W


def _same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    """The report of a first update, and the star schema that a full build gives."""
    folder = os.path.join(data_root, "sf0.001")
    report = {r.table_name: r for r in runs.warehouse_incremental_refresh(spark, folder, "updated_db").collect()}
    raw = T.read_tables(spark, folder) | {T.ORDERS: runs.orders_upsert(spark, folder)}
    return folder, report, L.gold_layer(L.silver_layer(L.bronze_layer(raw)[0]))


def test_update_equals_full_build(spark, refreshed):
    _, report, gold = refreshed
    for name, expected in gold.items():
        assert _same_rows(spark.table(f"updated_db.{name}"), expected), name
        assert report[name].rows == expected.count()
    assert report["fact_orders"].inserted and report["fact_orders"].updated
    assert not any(report["aux_order_payments"][1:4])


def test_repeated_feed_changes_nothing(spark, refreshed):
    folder, _, gold = refreshed
    feed = T.read_table(spark, folder, T.ORDER_UPDATES)
    again = incremental.apply_order_updates(spark, feed.unionByName(feed).repartition(5), "updated_db")
    assert not any(r.inserted or r.updated or r.deleted for r in again.collect())
    assert _same_rows(spark.table("updated_db.fact_orders"), gold["fact_orders"])


def test_moved_orders_change_lines_and_days(spark, refreshed, monkeypatch):
    """A made-up feed moves every order of one day to a day of its own and to another customer."""
    folder, _, _ = refreshed
    W.gold_load(spark, runs.star_tables(spark, folder), "replace", "moved_db")
    orders = T.read_table(spark, folder, T.ORDERS)
    day = orders.join(T.read_table(spark, folder, T.ITEMS), "order_id").select(
        F.to_date("order_purchase_timestamp").alias("d")).first().d
    moved = orders.where(F.to_date("order_purchase_timestamp") == F.lit(day)).withColumns({
        "order_purchase_timestamp": F.lit("2015-02-03 04:05:06").cast("timestamp_ntz"),
        "customer_id": F.lit("c" * 32), "extracted_at": F.lit("2019-01-01").cast("timestamp_ntz")})
    calendar_files, publish = [], incremental.warehouse.publish

    def recorded(spark, tables, *more):
        calendar_files.extend(tables["dim_date"].inputFiles())
        publish(spark, tables, *more)

    monkeypatch.setattr(incremental.warehouse, "publish", recorded)
    report = {r.table_name: r for r in incremental.apply_order_updates(spark, moved, "moved_db").collect()}
    # The new calendar is computed once, not again from the facts for each use.
    assert calendar_files and all("/days/" in file for file in calendar_files)
    assert report["fact_orders"].updated == moved.count()
    lines = spark.table("moved_db.fact_order_items").where("purchase_date_id = 20150203 and customer_id like 'ccc%'")
    assert report["fact_order_items"].updated == lines.count() > 0
    assert report["dim_date"].inserted == 1
    merged = runs.merge_order_updates(orders, moved)
    raw = T.read_tables(spark, folder) | {T.ORDERS: merged}
    for name, expected in L.gold_layer(L.silver_layer(L.bronze_layer(raw)[0])).items():
        assert _same_rows(spark.table(f"moved_db.{name}"), expected), name


@pytest.mark.parametrize("column", ["order_status", "customer_id"])
def test_failed_update_leaves_all_tables(spark, refreshed, column):
    """Made-up bad versions: an unknown status breaks a raw rule, a missing customer a Gold one."""
    folder, _, _ = refreshed
    bad = T.read_table(spark, folder, T.ORDER_UPDATES).withColumn(
        column, F.lit("lost" if column == "order_status" else None).cast("string"))
    before = {n: spark.table(f"updated_db.{n}").inputFiles() for n in L.gold_contracts()}
    with pytest.raises(ContractViolation):
        incremental.apply_order_updates(spark, bad, "updated_db")
    assert {n: spark.table(f"updated_db.{n}").inputFiles() for n in before} == before


def test_failed_takeover_restores_names(spark):
    """The second table is missing, so the first must get its old name back."""
    spark.sql("CREATE DATABASE IF NOT EXISTS swap_db")
    for name, value in (("used", 1), ("used_new", 2)):
        location = f"{runs.new_run_dir(spark, 'swap')}"
        spark.range(value).write.option("path", location).saveAsTable(f"swap_db.{name}")
    with pytest.raises(Exception, match="missing"):
        W._take_over(spark, {"`swap_db`.`used_new`": "`swap_db`.`used`", "`swap_db`.`missing`": "`swap_db`.`other`"}, "r")
    assert spark.table("swap_db.used").count() == 1


def test_appending_the_same_keys_fails(spark, refreshed):
    _, _, gold = refreshed
    before = spark.table("updated_db.dim_sellers").count()
    with pytest.raises(ContractViolation):
        W.gold_load(spark, {n: gold[n] for n in ("dim_sellers", "aux_order_payments")}, "append", "updated_db")
    assert spark.table("updated_db.dim_sellers").count() == before
    assert spark.table("updated_db.aux_order_payments").count() == gold["aux_order_payments"].count()


def test_gold_files_of_a_failed_build_are_removed(spark, refreshed, scratch_dir):
    folder, _, _ = refreshed
    silver = L.run_silver(spark, L.run_bronze(spark, folder, f"{scratch_dir}/b"), f"{scratch_dir}/s")
    spark.read.parquet(silver[T.SELLERS]).withColumn("seller_city", F.lit("x")).write.mode("append").parquet(
        silver[T.SELLERS])
    with pytest.raises(ContractViolation):
        L.run_gold(spark, silver, f"{scratch_dir}/g")
    assert not any(os.path.exists(f"{scratch_dir}/g/{n}") for n in L.gold_contracts())


def test_quarantine_spreads_from_parents_to_children(spark, refreshed, scratch_dir):
    """Made-up faults: a customer without a city, an unknown status and a fractional count."""
    folder, _, _ = refreshed
    raw = T.read_tables(spark, folder)
    order = raw[T.ORDERS].join(raw[T.ITEMS], "order_id").select("order_id", "customer_id").orderBy("order_id").first()
    other = raw[T.ORDERS].where(F.col("order_id") != order.order_id).orderBy("order_id").first()
    product = raw[T.PRODUCTS].orderBy("product_id").first()
    raw[T.CUSTOMERS] = raw[T.CUSTOMERS].withColumn("customer_city", F.when(
        F.col("customer_id") != order.customer_id, F.col("customer_city")))
    raw[T.ORDERS] = raw[T.ORDERS].withColumn("order_status", F.when(
        F.col("order_id") == other.order_id, "lost").otherwise(F.col("order_status")))
    raw[T.PRODUCTS] = raw[T.PRODUCTS].withColumn("product_photos_qty", F.when(
        F.col("product_id") == product.product_id, "1.5").otherwise(F.col("product_photos_qty")))
    report = {r.table_name: r for r in quarantine.ingest_with_quarantine(spark, raw, scratch_dir).collect()}
    assert all(r.rows_read == r.accepted + r.broken + r.orphans == raw[n].count() for n, r in report.items())
    assert (report[T.ORDERS].broken, report[T.ORDERS].orphans, report[T.PRODUCTS].broken) == (1, 1, 1)
    rows = {n: {n: r for n, r in raw[n].toPandas().groupby("order_id")} for n in (T.ITEMS, T.REVIEWS)}
    gone = {order.order_id, other.order_id}
    for name in (T.ITEMS, T.REVIEWS):
        aside = spark.read.parquet(f"{scratch_dir}/set_aside/{name}").where("array_contains(missing_parents, 'order_id not in market_orders')")
        assert aside.count() == sum(len(rows[name].get(i, [])) for i in gone)
    aside = {r.raw.order_id: r for r in spark.read.parquet(f"{scratch_dir}/set_aside/{T.ORDERS}").collect()}
    assert aside[order.order_id].missing_parents == ["customer_id not in customers"]
    assert aside[other.order_id].broken_rules == ["order_status allowed"] and aside[other.order_id].raw.order_status == "lost"
    assert spark.read.parquet(f"{scratch_dir}/set_aside/{T.PRODUCTS}").first().raw.product_photos_qty == "1.5"
    assert L.bronze_table(raw[T.ORDERS], T.ORDERS)[0].columns == spark.read.parquet(f"{scratch_dir}/bronze/{T.ORDERS}").columns


def test_city_names(spark):
    names = {"  São   Paulo ": "sao paulo", "SÃO PAULO": "sao paulo", "Açaí\tdo Sul": "acai do sul", " ": None, None: None}
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", city_name(F.col("name")).alias("city"))
    assert {r.name: r.city for r in rows.collect()} == names


def test_group_medians(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([-1.005, 0.0, 7.5, rng.gauss(0, 0.02)])) for g in ["a", "b", None] for _ in range(rng.randint(40, 90))]
    rows += [("one", 3.25), ("two", 1.0), ("two", 9.0), ("none", None)]
    got = {r.g: r.v for r in group_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", 0.01).collect()}
    assert got == {g: statistics.median(v for h, v in rows if h == g) for g in {g for g, _ in rows} - {"none"}}


def test_forecast_is_accurate_and_looks_at_nothing_later(spark, data_root):
    m = T.Marketplace(spark, os.path.join(data_root, "sf0.1"))
    others = m.customers, m.items, m.products, m.sellers
    start = F.lit(forecast.FORECAST_FROM).cast("timestamp_ntz")
    features = forecast.purchase_features(m.orders, *others)
    got = forecast.forecast_deliveries(features)
    assert got.count() == m.orders.where(F.col("order_purchase_timestamp") >= start).count()
    assert got.where("forecast_days is null or isnan(forecast_days) or forecast_days < 0").isEmpty()
    real = F.datediff("delivered", "purchased")
    usual = features.where(F.col("delivered") < start).agg(F.median(real)).first()[0]
    error = got.join(features.drop("promised_days"), "order_id").where("delivered is not null").agg(
        *[F.avg(F.abs(real - c)) for c in (F.col("forecast_days"), F.col("promised_days"), F.lit(usual))]).first()
    assert error[0] < error[1] / 2 and error[0] < error[2]
    later = F.col("order_purchase_timestamp") >= start
    changed = m.orders.withColumns({c: F.when(~later, F.col(c)) for c in (
        "order_status", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")})
    assert _same_rows(got, forecast.forecast_deliveries(forecast.purchase_features(changed, *others)))


def test_forecast_without_anything_to_learn(spark, data_root):
    m = T.Marketplace(spark, os.path.join(data_root, "sf0.001"))
    features = forecast.purchase_features(m.orders, m.customers, m.items, m.products, m.sellers)
    assert forecast.forecast_deliveries(features.withColumn("delivered", F.lit(None).cast("timestamp_ntz"))).where(
        "forecast_days != promised_days").isEmpty()
