"""Layer jobs and the warehouse: counts, reruns and failure isolation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mercato.operators.contracts import ContractViolation
from mercato.operators.star import GOLD_TABLES
from mercato.plans import layers as L
from mercato.plans import runs
from mercato.session import local_path, shared_dir
from mercato.sources import tables as T
from mercato.sources import warehouse as W


def _counts(df):
    return {r[0]: r[-1] for r in df.collect()}


def test_bronze_keeps_every_row(spark, sf001, scratch_dir):
    counts = _counts(L.bronze_ingest(spark, sf001, scratch_dir))
    raw = {n: T.read_table(spark, sf001, n).count() for n in T.SOURCE_TABLES}
    assert counts == raw


def test_silver_and_gold_counts(spark, sf001, scratch_dir):
    silver = _counts(L.silver_build(spark, sf001, scratch_dir))
    m = T.Marketplace(spark, sf001)
    assert silver["geolocation"] == runs.geolocation_dedup(spark, sf001).count()
    assert silver["order_reviews"] == m.reviews.select("review_id").distinct().count()
    assert silver["market_orders"] == m.orders.count()
    gold = _counts(L.gold_build(spark, sf001, os.path.join(scratch_dir, "again")))
    assert gold["fact_order_items"] == m.items.count()
    assert gold["fact_orders"] == m.orders.count()
    assert gold["aux_order_payments"] == m.payments.count()
    assert gold["aux_order_reviews"] == silver["order_reviews"]
    assert gold["dim_date"] == runs.dim_date(spark, sf001).count()


def test_silver_layer_adds_flags_and_names(spark, sf0001):
    bronze, _ = L.bronze_layer(T.read_tables(spark, sf0001))
    silver = L.silver_layer(bronze)
    assert {"qc_missing_approved_at", "qc_temporal_inconsistency"} <= set(silver["market_orders"].columns)
    assert "product_category_name_english" in silver["products"].columns
    assert dict(silver["sellers"].dtypes)["seller_zip_code_prefix"] == "bigint"
    assert "ingest_seq" not in silver["geolocation"].columns


def test_contract_failure_leaves_catalog_unchanged(spark, sf0001, scratch_dir):
    runs.refresh_warehouse(spark, sf0001, "guarded_db", os.path.join(scratch_dir, "good"))
    before = _counts(W.load_sanity_report(spark, "guarded_db"))
    broken = os.path.join(scratch_dir, "broken_raw")
    for name in T.SOURCE_TABLES:
        df = T.read_table(spark, sf0001, name)
        if name == T.ORDERS:
            # Made up for the test: one status outside the allowed list.
            df = df.withColumn("order_status", F.when(F.col("ingest_seq") == 0, F.lit("lost"))
                               .otherwise(F.col("order_status")))
        df.write.parquet(T.table_path(broken, name))
    with pytest.raises(ContractViolation):
        runs.refresh_warehouse(spark, broken, "guarded_db", os.path.join(scratch_dir, "bad"))
    assert _counts(W.load_sanity_report(spark, "guarded_db")) == before


def test_gold_load_modes(spark, sf0001, scratch_dir):
    gold = L.gold_layer(L.silver_layer(L.bronze_layer(T.read_tables(spark, sf0001))[0]))
    once = _counts(W.gold_load(spark, gold, "replace", "modes_db"))
    twice = _counts(W.gold_load(spark, gold, "replace", "modes_db"))
    assert once == twice
    payments = {"aux_order_payments": gold["aux_order_payments"]}
    doubled = _counts(W.gold_load(spark, payments, "append", "modes_db"))
    assert doubled["aux_order_payments"] == 2 * once["aux_order_payments"]
    with pytest.raises(RuntimeError):
        W.gold_load(spark, gold, "fail", "modes_db")
    report = {r.table_name: r.present for r in W.load_sanity_report(spark, "empty_db").collect()}
    assert report and not any(report.values())


def test_report_counts_rows_when_it_is_read(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS lazy_db")
    spark.range(3).write.mode("overwrite").saveAsTable("lazy_db.dim_sellers")
    spark.sparkContext.setJobGroup("report", "presence of the warehouse tables")
    try:
        report = W.load_sanity_report(spark, "lazy_db")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("report")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r.table_name: (r.present, r.rows) for r in report.collect()} == {
        name: (True, 3) if name == "dim_sellers" else (False, None) for name in GOLD_TABLES}
    spark.sql("DROP TABLE lazy_db.dim_sellers")


def test_load_reads_written_tables_for_their_keys_only(spark, monkeypatch):
    """Rules on single rows are checked during the write, and a failed load still names every broken rule."""
    read_for, report = [], W.contract_report
    monkeypatch.setattr(W, "contract_report", lambda df, contract: read_for.extend(contract.rules) or report(df, contract))
    schema = "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string"
    good = spark.createDataFrame([("a", 1, None, None)], schema)
    bad = spark.createDataFrame([("a", 1, "x", "y"), ("a", 2, "x", "y"), (None, 3, "x", "y")], schema)
    for sellers, rows in ((good, 1), (good.limit(0), 0)):
        assert _counts(W.gold_load(spark, {"dim_sellers": sellers}, "replace", "checked_db")) == {"dim_sellers": rows}
    with pytest.raises(ContractViolation) as broken:
        W.gold_load(spark, {"dim_sellers": bad}, "replace", "checked_db")
    assert broken.value.failures == [("dim_sellers", "seller_id", "not_null", 1), ("dim_sellers", "seller_id", "unique", 1)]
    assert read_for and all(rule.is_unique for rule in read_for)


def _parquet_files(folder):
    return [f for f in os.listdir(folder) if f.endswith(".parquet")]


def test_each_fact_has_one_file_per_bucket(spark, sf0001):
    W.gold_load(spark, runs.star_tables(spark, sf0001), "replace", "buckets_db", buckets=5)
    for name in W.BUCKETED:
        location = {r.col_name: r.data_type for r in
                    spark.sql(f"DESCRIBE EXTENDED buckets_db.{name}").collect()}["Location"]
        assert len(_parquet_files(local_path(location))) == 5
    assert W.fact_buckets(0) == W.LEAST_BUCKETS
    assert W.fact_buckets(100 * W.ROWS_PER_BUCKET + 1) == 101


def test_failed_load_leaves_earlier_tables_and_no_files(spark, sf0001):
    good = runs.star_tables(spark, sf0001)
    before = _counts(W.gold_load(spark, good, "replace", "kept_db"))
    folders = set(os.listdir(local_path(shared_dir(spark))))
    twice = good["dim_sellers"].unionAll(good["dim_sellers"])
    with pytest.raises(ContractViolation):
        W.gold_load(spark, good | {"dim_sellers": twice}, "replace", "kept_db")
    assert {n: spark.table(f"kept_db.{n}").count() for n in before} == before
    assert {t.name for t in spark.catalog.listTables("kept_db")} == set(before)
    assert set(os.listdir(local_path(shared_dir(spark)))) == folders


def test_load_does_not_drop_a_table_that_owns_its_files(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS owned_db")
    spark.range(3).write.mode("overwrite").saveAsTable("owned_db.dim_sellers")
    sellers = {"dim_sellers": runs.star_tables(spark, sf0001)["dim_sellers"]}
    with pytest.raises(RuntimeError, match="would delete"):
        W.gold_load(spark, sellers, "replace", "owned_db")
    assert spark.table("owned_db.dim_sellers").count() == 3


def test_sql_reads_only_the_tables_it_names_and_leaves_the_session_alone(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "sellers.sql")
    with open(path, "w", encoding="utf-8") as out:
        out.write("SELECT count(*) AS n FROM dim_sellers")
    result = runs.sql_file_query(spark, sf0001, path)
    assert {os.path.basename(f) for f in result.inputFiles()} == {"sellers.parquet"}
    assert result.first().n == T.read_table(spark, sf0001, T.SELLERS).count()
    W.ensure_database(spark, "elsewhere_db")
    W.sql_file_query(spark, path, {"dim_sellers": spark.range(2)}, "elsewhere_db")
    assert spark.catalog.currentDatabase() == "default"
    assert not spark.catalog.tableExists("dim_sellers")


def test_second_csv_export_takes_the_place_of_the_first(spark, sf0001, odd):
    runs.silver_csv_export(spark, odd)
    rows = _counts(runs.silver_csv_export(spark, sf0001))
    assert {n: spark.table(f"silver_csv.{n}").count() for n in rows} == rows
    silver = runs.reviews_canonical(spark, sf0001).drop("ingest_seq")
    exported = spark.table("silver_csv.order_reviews").select(*silver.columns)
    assert exported.exceptAll(silver).count() == silver.exceptAll(exported).count() == 0


def test_sql_file_query_tolerates_bom_and_semicolon(spark, scratch_dir):
    path = os.path.join(scratch_dir, "q.sql")
    with open(path, "w", encoding="utf-8") as out:
        out.write("﻿SELECT 1 AS one;\n")
    assert W.sql_file_query(spark, path).first().one == 1


def test_bronze_violation_leaves_no_table(spark, sf0001, scratch_dir):
    broken = os.path.join(scratch_dir, "raw")
    for name in T.SOURCE_TABLES:
        df = T.read_table(spark, sf0001, name)
        if name == T.PAYMENTS:
            # Made up for the test: one payment with a negative value.
            df = df.withColumn("payment_value", F.when(F.col("payment_sequential") == 1, F.lit(-1.0))
                               .otherwise(F.col("payment_value")))
        df.write.parquet(T.table_path(broken, name))
    out = os.path.join(scratch_dir, "bronze")
    with pytest.raises(ContractViolation) as failure:
        L.run_bronze(spark, broken, out)
    assert any(f[:3] == ("order_payments", "payment_value", "min") for f in failure.value.failures)
    assert not os.path.exists(out) or os.listdir(out) == []


def test_full_refresh_from_csv_files(spark, sf0001, scratch_dir):
    from mercato.sources import csv as CSV
    folder = os.path.join(scratch_dir, "csv_extract")
    for name in T.SOURCE_TABLES:
        staging = os.path.join(scratch_dir, "staging", name)
        CSV.write_csv_table(T.read_table(spark, sf0001, name).coalesce(1), staging,
                            quote_all=True)
        part = [f for f in os.listdir(staging) if f.endswith(".csv")][0]
        os.makedirs(folder, exist_ok=True)
        os.link(os.path.join(staging, part), os.path.join(folder, f"raw_{name}.csv"))
    from_csv = _counts(runs.refresh_warehouse(spark, folder, "csv_db",
                                              os.path.join(scratch_dir, "w1"),
                                              raw_format="csv", csv_prefix="raw_",
                                              csv_single_line=["order_items", "geolocation"]))
    from_parquet = _counts(runs.refresh_warehouse(spark, sf0001, "parquet_db",
                                                  os.path.join(scratch_dir, "w2")))
    assert from_csv == from_parquet
    a = spark.table("csv_db.fact_order_items").exceptAll(spark.table("parquet_db.fact_order_items"))
    assert a.count() == 0
    r = spark.table("csv_db.aux_order_reviews").exceptAll(spark.table("parquet_db.aux_order_reviews"))
    assert r.count() == 0
