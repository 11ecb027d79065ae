"""CSV reading and the Silver export round trip."""

from __future__ import annotations

import datetime as dt
import os

from mercato.plans import layers as L
from mercato.plans import runs
from mercato.sources import csv as CSV


def test_read_csv_with_bom_quotes_and_line_breaks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reviews.csv")
    # Made up for the test: review rows with awkward text.
    text = ("﻿review_id, title, message, score\r\n"
            'r1,"Ótimo, chegou","linha um\r\nlinha ""dois"" 😀",5\r\n'
            "r2,   NA,,4\r\n"
            'r3,"  spaced  ",null,3\r\n')
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    df = CSV.read_csv_table(spark, path)
    assert df.columns == ["review_id", "title", "message", "score"]
    rows = {r.review_id: r for r in df.collect()}
    assert rows["r1"].title == "Ótimo, chegou"
    assert rows["r1"].message == 'linha um\r\nlinha "dois" 😀'
    assert rows["r2"].title is None and rows["r2"].message is None
    assert rows["r3"].title == "  spaced  " and rows["r3"].message is None
    assert dict(df.dtypes)["score"] == "string"


def test_table_names_from_files():
    assert CSV.table_name_of("mkt_orders_dataset.csv", "mkt_", "_dataset") == "orders"
    assert CSV.table_name_of("readme.txt", "mkt_", "_dataset") is None


def test_silver_export_reads_back_without_loss(spark, sf0001, scratch_dir):
    bronze = L.run_bronze(spark, sf0001, os.path.join(scratch_dir, "bronze"))
    silver = L.run_silver(spark, bronze, os.path.join(scratch_dir, "silver"))
    counts = {r.table_name: r.rows for r in
              runs.export_silver_csv(spark, silver, os.path.join(scratch_dir, "csv")).collect()}
    for name, path in silver.items():
        table = spark.read.parquet(path)
        table = table.drop("ingest_seq") if "ingest_seq" in table.columns else table
        back = CSV.read_csv_export(spark, os.path.join(scratch_dir, "csv", name), table.schema)
        assert counts[name] == table.count()
        assert sorted(map(tuple, back.collect()), key=repr) == \
            sorted(map(tuple, table.collect()), key=repr), name


def test_export_keeps_empty_text_apart_from_null(spark, scratch_dir):
    df = spark.createDataFrame([("a", "", None, dt.datetime(2017, 1, 2, 3, 4, 5), True)],
                               "k string, empty string, missing string, ts timestamp_ntz, b boolean")
    path = os.path.join(scratch_dir, "one")
    CSV.write_csv_table(df, path)
    back = CSV.read_csv_export(spark, path, df.schema).first()
    assert tuple(back) == ("a", "", None, dt.datetime(2017, 1, 2, 3, 4, 5), True)
    raw = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                  for f in os.listdir(path) if f.endswith(".csv"))
    assert "2017-01-02 03:04:05" in raw and "true" in raw


def test_positions_follow_file_order_without_a_position_column(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "extract")
    os.makedirs(folder)
    # Made up for the test: two geolocation files, rows in a known order.
    for i, rows in enumerate([["01001,1.0,2.0,X,SP", "01001,9.0,9.0,X,SP"],
                              ["02002,3.0,4.0,Y,RJ"]]):
        with open(os.path.join(folder, f"geolocation_{i}.csv"), "w", encoding="utf-8") as out:
            out.write("geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,"
                      "geolocation_city,geolocation_state\n" + "\n".join(rows) + "\n")
    df = L.with_file_position(CSV.read_csv_table(spark, os.path.join(folder, "geolocation_0.csv")))
    seq = [r.ingest_seq for r in df.orderBy("ingest_seq").collect()]
    lats = [r.geolocation_lat for r in df.orderBy("ingest_seq").collect()]
    assert seq == sorted(seq) and len(set(seq)) == 2 and lats == ["1.0", "9.0"]


def test_file_without_line_breaks_in_fields_is_split_between_tasks(spark, scratch_dir):
    for name in ("long", "notes"):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w", encoding="utf-8") as out:
            out.write("n,text\n" + "".join(f"{i},row {i}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        tables = CSV.directory_ingest(spark, scratch_dir, single_line=["long"])
        parts = {name: df.rdd.getNumPartitions() for name, df in tables.items()}
        positions = [r.n for r in L.with_file_position(tables["long"]).orderBy("ingest_seq").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts["notes"] == 1 < parts["long"]
    assert positions == [str(i) for i in range(20_000)]


def test_large_file_with_line_breaks_in_fields_is_read_by_several_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "notes.csv")
    # Made up for the test: every kind of field that may hide or feign a record's end.
    notes = ["plain", 'two\nlines, "quoted"', 'a 5" pipe', "ends, here\r\n\r\n", '"', "\n,\n",
             "long\n" * 400]
    expected = [(str(i), notes[i % len(notes)], f"end {i}") for i in range(300)]
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write('\ufeffn, "note", last\r\n')
        for n, note, last in expected:
            field = note if note.startswith(("plain", "a 5")) else '"' + note.replace('"', '""') + '"'
            out.write(f"{n},{field},{last}\r\n")
    for part_bytes in (700, 5_000):
        df = CSV.read_csv_table(spark, path, part_bytes=part_bytes)
        assert df.columns == ["n", "note", "last"]
        assert df.rdd.getNumPartitions() >= os.path.getsize(path) // part_bytes
        assert [tuple(r) for r in df.collect()] == expected


def test_large_file_without_line_breaks_in_fields_is_found_and_split(spark, scratch_dir):
    path = os.path.join(scratch_dir, "long.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("n,text\n" + "".join(f'{i},"row, {i}"\n' for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = CSV.read_csv_table(spark, path, part_bytes=65536)
        assert df.rdd.getNumPartitions() > 1
        assert [tuple(r) for r in df.collect()] == [(str(i), f"row, {i}") for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_folder_with_a_large_file_keeps_files_and_headers_apart(spark, scratch_dir):
    for name, rows in (("a", 200), ("b", 3)):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w", encoding="utf-8") as out:
            out.write("n,text\n" + "".join(f'{name}{i},"x\ny"\n' for i in range(rows)))
    df = CSV.read_csv_table(spark, scratch_dir, part_bytes=500)
    assert sorted(map(tuple, df.collect())) == sorted(
        (f"{name}{i}", "x\ny") for name, rows in (("a", 200), ("b", 3)) for i in range(rows))
