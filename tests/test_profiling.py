"""Profiles and audits: approximate counts within bounds, shared statistics agree."""

from __future__ import annotations

import pytest

from mercato.operators import profiling as P
from mercato.plans import audits, runs
from mercato.sources import tables as T


def _rows(df):
    return sorted((tuple(sorted(r.asDict().items())) for r in df.collect()), key=repr)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approximate_distinct_counts_within_bounds(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    exact = {(r.table_name, r.column_name): r.distinct_count
             for r in P.distinct_counts(T.read_tables(spark, folder, T.RAW_TABLES)).collect()}
    approx = {(r.table_name, r.column_name): r.approx_distinct
              for r in runs.profile_cardinality_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 1000:
            assert abs(approx[key] - n) <= 1, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


def test_shared_statistics_match_single_reports(spark, sf0001):
    raw = T.read_tables(spark, sf0001, T.RAW_TABLES)
    stats = P.column_stats(raw)
    assert _rows(P.null_counts_from(stats)) == _rows(P.profile_null_counts(raw))
    assert _rows(P.cardinality_from(stats)) == _rows(P.profile_cardinality(raw))
    assert _rows(P.columns_from(stats)) == _rows(P.profile_columns(raw))
    assert _rows(P.tables_from(stats)) == _rows(P.profile_tables(raw))


def test_profile_run_holds_every_report(spark, sf0001):
    reports = {r.report for r in runs.raw_data_profile_run(spark, sf0001).collect()}
    assert reports == set(audits.raw_profile(T.read_tables(spark, sf0001, T.RAW_TABLES)))


def test_top_columns_and_date_candidates(spark):
    df = spark.createDataFrame([(None, "x", 1)] * 3 + [("a", None, 2)],
                               "order_approved_at string, shipping_date string, n long")
    nulls = P.profile_null_counts({"t": df}, k=2).collect()
    assert [(r.column_name, r.null_count) for r in nulls] == [
        ("order_approved_at", 3), ("shipping_date", 1)]
    marks = {r.column_name: r.date_candidate for r in P.profile_columns({"t": df}).collect()}
    assert marks == {"order_approved_at": False, "shipping_date": True, "n": False}


def test_foreign_key_outcomes_count_every_child_row(spark):
    parent = spark.createDataFrame([("p1",), ("p1",), ("p2",)], "id string")
    child = spark.createDataFrame([("p1",), ("p1",), ("p3",), (None,)], "pid string")
    rel = P.Relation("child_parent", child, "pid", parent, "id")
    outcomes = {(r.found, r.rows) for r in P.foreign_key_outcomes([rel]).collect()}
    assert outcomes == {(True, 2), (False, 2)}
    orphans = P.foreign_key_orphans([rel]).first()
    assert (orphans.child_rows, orphans.orphan_rows) == (4, 2)


def test_duplicate_rows_ignore_positions(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 4), (None, 5), (None, 6)],
                               "v string, ingest_seq long")
    out = P.duplicate_rows({"t": df}, ignore=("ingest_seq",)).first()
    assert out.duplicates == 3
