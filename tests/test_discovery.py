"""Keys and references found from values, and buyers counted from stored sketches."""

from __future__ import annotations

from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercato.functions.text import NULL_TOKENS
from mercato.operators import discovery
from mercato.operators.discovery import find_candidate_keys, find_references
from mercato.plans import audits, buyers
from mercato.sources.tables import ORDER_COLUMN, RAW_TABLES, Marketplace, table_path


def _plain_tables(folder):
    """Columns and rows of each raw table, without file positions."""
    out = {}
    for name in RAW_TABLES:
        table = pq.read_table(table_path(folder, name))
        table = table.select([c for c in table.column_names if c != ORDER_COLUMN])
        out[name] = table.column_names, list(zip(*[c.to_pylist() for c in table.columns], strict=True))
    return out


def _expected_keys(tables):
    keys = set()
    for name, (columns, rows) in tables.items():
        rows, found = set(rows), []
        for size in range(1, len(columns) + 1):
            for chosen in combinations(range(len(columns)), size):
                if rows and not any(set(k) <= set(chosen) for k in found) and len(
                        {tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                    found.append(chosen)
        keys |= {(name, ",".join(sorted(columns[i] for i in k)), any(r[i] is None for r in rows for i in k)) for k in found}
    return keys


def _expected_references(tables):
    held, owners = {}, {}
    for name, (columns, rows) in tables.items():
        for i, column in enumerate(columns):
            values = [(type(r[i]), r[i]) for r in rows if type(r[i]) in (str, int) and r[i] not in NULL_TOKENS]
            held[name, column] = values
            kept = [r[i] for r in set(rows) if type(r[i]) in (str, int) and r[i] not in NULL_TOKENS]
            owners[name, column] = len(kept) == len(set(kept))
    known = {c: set(v) for c, v in held.items()}
    return {(*child, *parent, len(held[child]), sum(v in known[parent] for v in held[child]), owners[parent])
            for child in held for parent in held if child != parent and known[child] & known[parent]}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_raw_tables_equal_brute_force(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    tables = _plain_tables(folder)
    assert {tuple(r) for r in audits.candidate_key_search(spark, folder).collect()} == _expected_keys(tables)
    references = [tuple(r) for r in audits.foreign_key_discovery(spark, folder).collect()]
    assert len(references) == len(set(references))
    assert set(references) == _expected_references(tables)


def test_keys_of_odd_tables(spark):
    tables = {
        "empty": spark.createDataFrame([], "a int"),
        "single": spark.createDataFrame([(1, None), (1, None)], "a int, b int"),
        "swapped": spark.createDataFrame([(None, 1), (1, None), (1, 1), (None, None)], "`a.b` int, c int"),
    }
    got = {tuple(r) for r in find_candidate_keys(spark, tables).collect()}
    assert got == {("single", "a", False), ("single", "b", True), ("swapped", "a.b,c", True)}


def test_references_within_a_table_and_without_values(spark):
    people = spark.createDataFrame([(1, None, "1"), (2, 1, "NA"), (3, 1, "NA"), (3, 1, "NA")], "id int, boss long, note string")
    got = [tuple(r) for r in find_references({"people": people}).collect()]
    assert sorted(got) == [("people", "boss", "people", "id", 3, 3, True), ("people", "id", "people", "boss", 4, 1, False)]
    assert find_references({"people": people.limit(0)}).isEmpty()


def test_buyers_of_every_span(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    got = {(r.first_month, r.last_month): r.buyers for r in buyers.sales_sketch_refresh(spark, folder, scratch_dir).collect()}
    m = Marketplace(spark, folder)
    bought = m.orders.select("customer_id", "order_purchase_timestamp").unionByName(
        m.order_updates.select("customer_id", "order_purchase_timestamp")).join(m.customers, "customer_id").select(
        F.trunc("order_purchase_timestamp", "month"), "customer_unique_id").distinct().collect()
    months = sorted({month for month, _ in bought})
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), count in got.items():
        exact = len({person for month, person in bought if first <= month <= last})
        assert abs(count - exact) <= 0.05 * exact
    # The feed again, in pieces and in another order.
    pieces = buyers.monthly_sketches(m.order_updates, m.customers).orderBy(F.desc("month"))
    for odd in (1, 0):
        buyers.merge_sketches(spark, pieces.where(F.month("month") % 2 == odd), scratch_dir)
    again = buyers.buyers_by_span(buyers.stored_sketches(spark, scratch_dir)).collect()
    assert {(r.first_month, r.last_month): r.buyers for r in again} == got


def test_only_likely_keys_are_measured_on_all_values(spark, monkeypatch):
    measured, count = set(), discovery._distinct_counts

    def recorded(tables, wanted, *more):
        measured.update(columns for _, columns in wanted)
        return count(tables, wanted, *more)

    monkeypatch.setattr(discovery, "_distinct_counts", recorded)
    table = spark.range(20_000).selectExpr("id", "id div 2 as pair", "id % 2 as side", "id div 4 as four")
    got = {r.key_columns for r in find_candidate_keys(spark, {"t": table}).collect()}
    assert got == {"id", "pair,side"}
    assert {"pair"} not in measured and {"four"} not in measured and {"four", "pair"} not in measured


def test_a_key_of_many_columns_needs_few_passes(spark):
    digits = spark.range(10_000).selectExpr(*[f"id div {10 ** i} % 10 as digit{i}" for i in range(4)])
    spark.sparkContext.setJobGroup("long-key", "search for a key of four columns")
    try:
        got = [tuple(r) for r in find_candidate_keys(spark, {"t": digits}).collect()]
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("long-key")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == [("t", "digit0,digit1,digit2,digit3", False)]
    assert len(jobs) <= 12


def test_keys_with_repeated_rows_and_rare_repeats(spark):
    """Two rows of many share a and b; identical rows, a hot value and NULLs do not hide or make a key."""
    table = spark.range(5_000).selectExpr(
        "if(id = 7, 8, id) as a", "if(id < 4000, null, id) as b", "if(id = 7, null, 'x') as c", "id % 3 as d")
    table = table.unionByName(table.where("a % 2 = 0"))
    rows = {tuple(r) for r in table.collect()}
    expected = _expected_keys({"t": (table.columns, rows)})
    assert {tuple(r) for r in find_candidate_keys(spark, {"t": table}).collect()} == expected
    assert expected == {("t", "a,c", True), ("t", "a,d", False)}


def test_digests_that_meet_by_chance_do_not_hide_a_key(spark, monkeypatch):
    table, count = spark.range(100).selectExpr("id", "id % 7 as week"), discovery._distinct_counts
    one, other = (r.row for r in discovery._digests(table.where("id < 2")).collect())

    def meeting(tables, wanted, halves=("high",)):
        found = count(tables, wanted, halves)
        return found if len(halves) == 2 else {s: (1, has_null, {(one, other)}) for s, (_, has_null, _) in found.items()}

    monkeypatch.setattr(discovery, "_distinct_counts", meeting)
    assert [tuple(r) for r in find_candidate_keys(spark, {"t": table}).collect()] == [("t", "id", False)]
