"""The star schema in the Spark catalog: create, load, query and check.

Tables are Parquet catalog tables.  Their DDL is generated from the Gold contracts, so
the schema is declared once.  Parquet tables enforce neither keys nor NOT NULL, so a load
builds its tables beside those in use and checks them before they take over.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.operators.contracts import contract_report, enforce, observe_rules, observed_failures
from mercato.operators.profiling import table_presence
from mercato.operators.star import GOLD_TABLES
from mercato.plans.contracts import gold_contracts
from mercato.session import new_run_dir
from mercato.sources.csv import EXPORT_READ_OPTIONS
from mercato.sources.files import delete_tree

LOAD_MODES = ("replace", "append", "fail")

# The two facts are bucketed by order id, so joins of orders with their lines read
# matching buckets side by side instead of shuffling both tables.
BUCKETED = {"fact_orders": "order_id", "fact_order_items": "order_id"}
ROWS_PER_BUCKET = 2_000_000
LEAST_BUCKETS = 8


def fact_buckets(rows: int) -> int:
    """Buckets for facts of up to ``rows`` rows: files of a few hundred MB, and never so
    few that a small warehouse loads in one task."""
    return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def ensure_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def _column_list(name: str) -> str:
    contract = gold_contracts()[name]
    return ", ".join(f"`{c}` {t.upper()}" for c, t in contract.columns.items())


def _table_options(name: str, location: str | None, buckets: int = LEAST_BUCKETS) -> str:
    clustered = (f" CLUSTERED BY (`{BUCKETED[name]}`) INTO {buckets} BUCKETS"
                 if name in BUCKETED else "")
    where = f" LOCATION '{location}'" if location else ""
    return f"USING parquet{clustered}{where}"


def star_schema_ddl(database: str | None = None, location_root: str | None = None,
                    buckets: int = LEAST_BUCKETS) -> list[str]:
    """``CREATE TABLE`` statements of the eight Gold tables, from their contracts.

    With ``location_root`` each table is created at ``<location_root>/<table>``.
    """
    statements = []
    for name in gold_contracts():
        location = f"{location_root.rstrip('/')}/{name}" if location_root else None
        statements.append(f"CREATE TABLE {qualified(name, database)} ({_column_list(name)}) "
                          f"{_table_options(name, location, buckets)}")
    return statements


def _fresh_location(spark: SparkSession, database: str | None) -> str:
    return new_run_dir(spark, f"warehouse-{database or 'default'}")


def star_schema_create(spark: SparkSession, database: str | None = None,
                       location_root: str | None = None,
                       buckets: int = LEAST_BUCKETS) -> None:
    """Drop and recreate the eight Gold tables, empty.

    The tables are created at a new location under the session's shared folder (or
    ``location_root``), so files left by an earlier session never block the create and
    an earlier table's files are never reused.
    """
    ensure_database(spark, database)
    root = location_root or _fresh_location(spark, database)
    for name in GOLD_TABLES:
        _drop_entry(spark, qualified(name, database))
    for statement in star_schema_ddl(database, root, buckets):
        spark.sql(statement)


def _drop_entry(spark: SparkSession, target: str) -> None:
    """Take a table out of the catalog.  Its files stay where they are."""
    if spark.catalog.tableExists(target.replace("`", "")):
        _check_external(spark, target)
        spark.sql(f"DROP TABLE {target}")


def _check_external(spark: SparkSession, target: str) -> None:
    name = target.replace("`", "")
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise RuntimeError(f"{name} was not made by a warehouse load; dropping it would delete its rows")


def _insert(df: DataFrame, name: str, target: str, buckets: int) -> list[tuple]:
    """Add rows to a Gold table; each bucket is written by one task, as one file.

    The rules on single rows are checked during the write.  Returns those that are broken.
    """
    contract = gold_contracts()[name]
    rows = df.select(*contract.columns)
    if name in BUCKETED:
        rows = rows.repartition(buckets, BUCKETED[name])
    rows, observation, rules = observe_rules(rows, name, contract.rules)
    rows.write.insertInto(target.replace("`", ""))
    return observed_failures(name, observation, rules, df.sparkSession.table(target))


def bucket_count(spark: SparkSession, target: str) -> int:
    """How many buckets a catalog table has."""
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {target}").collect()}
    return int(details.get("Num Buckets", 1))


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], names: list[str],
             database: str | None, buckets: int) -> None:
    """Build tables under passing names, check them, then let them take their real names.

    The tables in use are not touched before all new ones are complete and keep their
    contracts.  If anything fails, what was built is removed again.
    """
    root = _fresh_location(spark, database)
    run = root.rsplit("-", 1)[-1]
    staged = {name: qualified(f"{name}_{run}", database) for name in names}

    def build(name: str) -> None:
        spark.sql(f"CREATE TABLE {staged[name]} ({_column_list(name)}) "
                  f"{_table_options(name, f'{root}/{name}', buckets)}")
        broken = _insert(tables[name], name, staged[name], buckets)
        contract = gold_contracts()[name]
        keys = replace(contract, rules=[rule for rule in contract.rules if rule.is_unique])
        enforce(contract_report(spark.table(staged[name]), keys), broken)

    try:
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            list(pool.map(build, names))
    except Exception:
        for target in staged.values():
            spark.sql(f"DROP TABLE IF EXISTS {target}")
        delete_tree(spark, root)
        raise
    _take_over(spark, {staged[n]: qualified(n, database) for n in names}, run)


def _take_over(spark: SparkSession, staged: Mapping[str, str], run: str) -> None:
    """Give new tables the names of those in use, or all their old names if one step fails."""
    retired = {target: f"{target[:-1]}_{run}_old`" for target in staged.values()
               if spark.catalog.tableExists(target.replace("`", ""))}
    for target in retired:
        _check_external(spark, target)
    steps = [step for new, target in staged.items() for step in ((target, retired.get(target)), (new, target)) if step[1]]
    renamed: list[tuple[str, str]] = []
    try:
        for before, after in steps:
            spark.sql(f"ALTER TABLE {before} RENAME TO {after}")
            renamed.append((before, after))
    except Exception:
        for before, after in reversed(renamed):
            spark.sql(f"ALTER TABLE {after} RENAME TO {before}")
        for new in staged:
            spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    for old in retired.values():
        _drop_entry(spark, old)


def gold_load(spark: SparkSession, tables: Mapping[str, DataFrame], mode: str = "replace",
              database: str | None = None, buckets: int = LEAST_BUCKETS) -> DataFrame:
    """Load Gold tables in the order dimensions, facts, auxiliaries.

    ``replace`` leaves exactly the new rows, ``append`` adds them and ``fail`` raises
    if a table exists.  Appended rows must keep the contracts together with those already
    there, so appending the same keys twice fails and changes nothing.  Unknown names are skipped.  New tables are built and checked
    against their contracts before the first one takes its place, so a failed load leaves
    the earlier tables readable.  ``buckets`` is the number of files per fact (see
    :func:`fact_buckets`); appended rows keep the table's own number.  Returns
    (table_name, rows) with each catalog table's row count afterwards.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; use one of {LOAD_MODES}")
    ensure_database(spark, database)
    names = [n for n in GOLD_TABLES if n in tables]
    present = [n for n in names if spark.catalog.tableExists(qualified(n, database).replace("`", ""))]
    if mode == "fail" and present:
        raise RuntimeError(f"tables already exist: {', '.join(present)}")
    if mode == "append":
        for name in present:
            both = spark.table(qualified(name, database)).unionByName(
                tables[name].select(*gold_contracts()[name].columns))
            enforce(contract_report(both, gold_contracts()[name]))
        for name in present:
            target = qualified(name, database)
            _insert(tables[name], name, target, bucket_count(spark, target))
    new = [n for n in names if mode != "append" or n not in present]
    if new:
        publish(spark, tables, new, database, buckets)
    return table_presence(spark, names, database).select("table_name", "rows")


def replace_csv_table(spark: SparkSession, target: str, schema: StructType, path: str) -> None:
    """Make ``target`` the catalog's name for an exported CSV folder."""
    _drop_entry(spark, target)
    spark.catalog.createTable(target, path, "csv", schema, **EXPORT_READ_OPTIONS)


def load_sanity_report(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Whether each of the eight Gold tables exists and its row count."""
    return table_presence(spark, GOLD_TABLES, database)


def strip_sql_text(text: str) -> str:
    """Drop a byte-order mark, outer white space and a final semicolon."""
    text = text.lstrip("﻿").strip()
    while text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def read_sql_file(spark: SparkSession, path: str) -> str:
    """The text of a SQL file, on the driver's disk or on any storage Spark reads."""
    return strip_sql_text(spark.read.text(path, wholetext=True).first()[0])


def sql_file_query(spark: SparkSession, path: str,
                   views: Mapping[str, DataFrame] | None = None,
                   database: str | None = None) -> DataFrame:
    """Run the SQL in ``path`` (byte-order mark tolerated) and return its result.

    Unqualified names reach the tables of ``database``, or the DataFrames in ``views``.
    Both hold for this one statement: the session's current database and its temporary
    views are afterwards as they were.  A view that exists already is an error.
    """
    statement = read_sql_file(spark, path)
    before, added = spark.catalog.currentDatabase(), []
    try:
        for name, df in (views or {}).items():
            df.createTempView(name)
            added.append(name)
        if database:
            spark.catalog.setCurrentDatabase(database)
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(before)
        for name in added:
            spark.catalog.dropTempView(name)


def as_json_rows(name: str, df: DataFrame) -> DataFrame:
    """A report's rows as (report, row) JSON text, to put several reports in one frame."""
    return df.select(F.lit(name).alias("report"),
                     F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"))
