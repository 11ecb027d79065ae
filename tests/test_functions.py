"""Column functions: money, rounding, casts, tokens, dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions.casts import lenient_int, lenient_int_fraction, whole_number
from mercato.functions.dates import date_key, day_span, seconds_between
from mercato.functions.money import (
    cents_to_money,
    line_amount_cents,
    percent,
    ratio_decimal,
    rounded_quotient,
)
from mercato.functions.text import NULL_TOKENS, clean_column_name, null_if_token


def test_line_amount_null_rules(spark):
    rows = [(10.0, 2.5), (10.0, None), (None, 3.0), (0.29, 0.0), (1.15, 0.1)]
    df = spark.createDataFrame(rows, "price double, freight double")
    got = [r[0] for r in df.select(line_amount_cents(F.col("price"), F.col("freight"))).collect()]
    assert got == [1250, 1000, None, 29, 125]


def test_rounded_quotient_is_exact_and_half_away_from_zero(spark):
    rows = [(1, 8), (5, 2), (-5, 2), (2, 3), (1, 0), (None, 3), (7, None), (10**15 + 5, 10)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(rounded_quotient(F.col("n"), F.col("d"), 2)).collect()]
    # 0.125 -> 0.13, 2.5 -> 2.50, -2.5 -> -2.50, 0.666.. -> 0.67, zero/NULL denominators
    assert got == [13, 250, -250, 67, None, None, None, (10**15 + 5) * 10]
    halves = spark.createDataFrame([(1, 2), (3, 2), (-1, 2)], "n long, d long")
    got = [r[0] for r in halves.select(rounded_quotient(F.col("n"), F.col("d"), 0)).collect()]
    assert got == [1, 2, -1]


def test_percent_and_money_types(spark):
    df = spark.createDataFrame([(1, 3, 12345)], "a long, b long, c long")
    out = df.select(percent(F.col("a"), F.col("b")).alias("p"),
                    ratio_decimal(F.col("a"), F.col("b"), 2, 10).alias("r"),
                    cents_to_money(F.col("c")).alias("m"))
    assert dict(out.dtypes) == {"p": "decimal(5,2)", "r": "decimal(10,2)", "m": "decimal(18,2)"}
    assert out.first() == (Decimal("33.33"), Decimal("0.33"), Decimal("123.45"))


def test_lenient_int(spark):
    values = ["12", "12.0", " 7 ", "12.00", "", " ", "NaN", "n/a", "-", None, "3.5", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(lenient_int(F.col("v")), lenient_int_fraction(F.col("v"))).collect()
    assert [r[0] for r in out] == [12, 12, 7, 12, None, None, None, None, None, None, None, 0]
    assert [r[1] for r in out] == [False] * 10 + [True, False]


def test_whole_number_keeps_value_of_zero_padded_zip(spark):
    df = spark.createDataFrame([("01037",), ("4571",), (" 04571 ",), ("12a",), (None,)], "z string")
    assert [r[0] for r in df.select(whole_number(F.col("z"))).collect()] == [
        1037, 4571, 4571, None, None]


def test_null_tokens_match_exactly(spark):
    values = list(NULL_TOKENS) + ["na", "Null", "  ", "ok", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_if_token(F.col("v"))).collect()]
    assert got == [None] * len(NULL_TOKENS) + ["na", "Null", "  ", "ok", None]


def test_clean_column_name():
    assert clean_column_name("﻿\t order_id  ") == "order_id"
    assert clean_column_name(" a b ") == "a b"


def test_dates_without_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2017, 10, 14, 12, 0), dt.datetime(2017, 10, 15, 12, 0)),
             (dt.datetime(2018, 12, 31, 23, 59), dt.datetime(2019, 1, 1, 0, 1))],
            "a timestamp_ntz, b timestamp_ntz")
        out = df.select(seconds_between(F.col("a"), F.col("b")), day_span(F.col("a"), F.col("b")),
                        date_key(F.col("a"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in out] == [(86400, 1, 20171014), (120, 1, 20181231)]


def test_scale_conf_sizes_partitions():
    from mercato.session import scale_conf
    small = scale_conf(10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_conf(100 * 1024 ** 4, executor_cores=8000)
    partitions = int(big["spark.sql.shuffle.partitions"])
    assert partitions >= 100 * 1024 ** 4 // (128 * 1024 ** 2) and partitions % 8000 == 0
