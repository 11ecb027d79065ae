"""The layer jobs: raw -> Bronze -> Silver -> Gold, each written as Parquet.

A broken contract raises :class:`~mercato.operators.contracts.ContractViolation` and no
table of that layer is left behind.  Bronze and Silver rules are per-row checks counted
during the write itself (one scan); Gold's key rules need a grouping and are checked on the
written files, which are removed if one fails.  Each job writes into a folder of its
own run, so a rerun never appends to, or half-overwrites, an earlier result; reading a
layer back from its Parquet files also cuts the lineage between layers.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mercato.functions.casts import lenient_int, lenient_int_fraction
from mercato.functions.text import null_if_token
from mercato.operators import star
from mercato.operators.cleaning import (
    add_quality_flags,
    geolocation_dedup,
    reviews_canonical,
    translate_categories,
    zip_as_number,
)
from mercato.operators.contracts import (
    ContractViolation,
    Rule,
    observe_rules,
    observed_failures, observed_metrics,
    check_columns,
    coerce,
    contract_report,
    drop_coerce_flags,
    enforce,
    union_reports,
)
from mercato.plans.contracts import (
    PRODUCT_COUNTS,
    ZIP_COLUMNS,
    bronze_contracts,
    gold_contracts,
    silver_contracts,
)
from mercato.session import new_run_dir
from mercato.sources import tables as T
from mercato.sources.csv import directory_ingest
from mercato.sources.files import delete_tree, exists

COUNT_SCHEMA = StructType([StructField("table_name", StringType(), False),
                           StructField("rows", LongType(), True)])


def normalise_null_tokens(df: DataFrame) -> DataFrame:
    """Null tokens become NULL in every text column."""
    text = [name for name, kind in df.dtypes if kind == "string"]
    return df.withColumns({c: null_if_token(c) for c in text}) if text else df


def cast_product_counts(products: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """Lenient integer cast of the three product counts, with a rule per column that
    counts numbers having a non-zero fraction."""
    present = [c for c in PRODUCT_COUNTS if c in products.columns]
    flags = {f"__fraction_{c}": lenient_int_fraction(F.col(c).cast("string")) for c in present}
    out = products.withColumns(flags).withColumns(
        {c: lenient_int(F.col(c).cast("string")) for c in present})
    rules = [Rule(c, "whole_number", lambda c=c: F.col(f"__fraction_{c}")) for c in present]
    return out, rules


def bronze_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Bronze view of one raw table and its contract report (both lazy).

    Null tokens become NULL, product counts are cast leniently and the declared
    columns are coerced to their types; rows are neither dropped nor reordered.
    """
    contract = bronze_contracts()[name]
    check_columns(df, contract)
    typed = normalise_null_tokens(df)
    extra: list[Rule] = []
    if name == T.PRODUCTS:
        typed, extra = cast_product_counts(typed)
    typed, coerce_rules = coerce(typed, contract)
    report = contract_report(typed, contract, extra + coerce_rules)
    helper = [c for c in typed.columns if c.startswith("__fraction_")]
    return drop_coerce_flags(typed).drop(*helper), report


def bronze_checked(df: DataFrame, name: str) -> tuple[DataFrame, list[Rule], list[str]]:
    """Bronze view of one raw table with its rules, for checking while writing.

    Returns the typed frame (still carrying the rules' helper columns), the rules, and
    the helper columns to drop once the rules are observed.
    """
    contract = bronze_contracts()[name]
    check_columns(df, contract)
    typed = normalise_null_tokens(df)
    extra: list[Rule] = []
    if name == T.PRODUCTS:
        typed, extra = cast_product_counts(typed)
    typed, coerce_rules = coerce(typed, contract)
    helpers = [c for c in typed.columns if c.startswith(("__fraction_", "__coerce_"))]
    return typed, list(contract.rules) + extra + coerce_rules, helpers


def bronze_layer(raw: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Bronze frames of the raw tables given, plus one combined report."""
    frames, reports = {}, []
    for name in T.SOURCE_TABLES:
        if name in raw:
            frames[name], report = bronze_table(raw[name], name)
            reports.append(report)
    return frames, union_reports(reports)


def bronze_report(raw: dict[str, DataFrame]) -> DataFrame:
    """The Bronze rule report only (the listed value rules), without stopping."""
    reports = []
    for name in T.SOURCE_TABLES:
        if name not in raw:
            continue
        contract = bronze_contracts()[name]
        typed = normalise_null_tokens(raw[name])
        if name == T.PRODUCTS:
            typed, _ = cast_product_counts(typed)
        typed, _ = coerce(typed, contract)
        reports.append(contract_report(typed, contract))
    return union_reports(reports)


def silver_report(bronze: dict[str, DataFrame]) -> DataFrame:
    """Silver rules checked on Bronze values, without stopping."""
    contracts = silver_contracts()
    return union_reports(contract_report(bronze[n], contracts[n])
                         for n in T.SOURCE_TABLES if n in bronze)


def silver_table(name: str, frame: DataFrame, bronze: dict[str, DataFrame]) -> DataFrame:
    """The Silver version of one Bronze table; ``bronze`` supplies lookups (category
    names for products)."""
    if name in ZIP_COLUMNS:
        frame = zip_as_number(frame, ZIP_COLUMNS[name])
    if name == T.GEOLOCATION:
        return geolocation_dedup(frame)
    if name == T.REVIEWS:
        return reviews_canonical(frame)
    if name == T.ORDERS:
        return add_quality_flags(frame)
    if name == T.PRODUCTS and T.TRANSLATION in bronze:
        return translate_categories(frame, bronze[T.TRANSLATION])
    return frame


def silver_layer(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Silver frames from Bronze frames (lazy; contracts are checked by the job).

    Zip prefixes become numbers; geolocation and reviews are deduplicated; orders gain
    the quality flags; products gain English category names.  A partial layer is
    accepted, and tables without a cleaning step pass unchanged.
    """
    return {name: silver_table(name, frame, bronze) for name, frame in bronze.items()}


def gold_layer(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight star-schema tables from Silver frames (lazy, unvalidated)."""
    orders, items = silver[T.ORDERS], silver[T.ITEMS]
    products = silver[T.PRODUCTS]
    if "product_category_name_english" not in products.columns:
        products = translate_categories(products, silver[T.TRANSLATION])
    return {
        "dim_customers": star.dim_customers(silver[T.CUSTOMERS]),
        "dim_products": star.dim_products(products),
        "dim_sellers": star.dim_sellers(silver[T.SELLERS]),
        "dim_date": star.dim_date(orders, items),
        "fact_orders": star.fact_orders(orders),
        "fact_order_items": star.fact_order_items(items, orders),
        "aux_order_payments": star.aux_order_payments(silver[T.PAYMENTS]),
        "aux_order_reviews": star.aux_order_reviews(silver[T.REVIEWS],
                                                    already_canonical=True),
    }


def gold_report(gold: dict[str, DataFrame]) -> DataFrame:
    contracts = gold_contracts()
    return union_reports(contract_report(gold[n], contracts[n]) for n in star.GOLD_TABLES
                         if n in gold)


# --- Jobs that write ------------------------------------------------------------------


LAYER_WRITERS = 8


def _write_one(name: str, df: DataFrame, path: str) -> int:
    """Write one table and return its row count, observed during the write itself."""
    observation = Observation(f"rows_{name}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(observation.get["rows"])


class Layer(dict):
    """Written tables of one layer: name -> Parquet path, plus ``rows`` per name as
    observed during the writes."""

    def __init__(self, paths: dict[str, str], rows: dict[str, int]):
        super().__init__(paths)
        self.rows = rows


def write_layer(frames: dict[str, DataFrame], folder: str,
                drop: tuple[str, ...] = ()) -> Layer:
    """Write each frame as Parquet under ``folder`` (replacing it).

    The tables of a layer are independent, so their write jobs are submitted together
    and share the cluster instead of running one after another.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in frames}
    jobs = {name: df.drop(*[c for c in drop if c in df.columns]) for name, df in frames.items()}
    with ThreadPoolExecutor(max_workers=min(LAYER_WRITERS, max(1, len(jobs)))) as pool:
        futures = {name: pool.submit(_write_one, name, df, paths[name])
                   for name, df in jobs.items()}
        rows = {name: future.result() for name, future in futures.items()}
    return Layer(paths, rows)


def read_layer(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def layer_counts(spark: SparkSession, layer: dict[str, str]) -> DataFrame:
    """(table_name, rows) of written tables: the counts observed while writing, or the
    Parquet footers' counts for tables written elsewhere."""
    observed = getattr(layer, "rows", {})
    rows = [(name, observed[name] if name in observed else spark.read.parquet(path).count())
            for name, path in layer.items()]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def with_file_position(df: DataFrame) -> DataFrame:
    """Give raw CSV rows their extract position ``ingest_seq`` as a number.

    A position already in the file (as text) is cast.  Otherwise it is derived from the
    read: the parts of a split CSV file are equally long but for the last one, and tasks
    take equal parts in file order, so ``monotonically_increasing_id`` increases in file order and files follow
    one another.  The same file listing always gives the same positions.
    """
    if T.ORDER_COLUMN in df.columns:
        return df.withColumn(T.ORDER_COLUMN, F.col(T.ORDER_COLUMN).try_cast("long"))
    return df.withColumn(T.ORDER_COLUMN, F.monotonically_increasing_id())


# Raw tables whose duplicates are resolved by extract position.
POSITIONED = (T.ORDERS, T.REVIEWS, T.GEOLOCATION)


def read_csv_extract(spark: SparkSession, csv_dir: str, prefix: str = "",
                     suffix: str = "", single_line: Collection[str] = ()) -> dict[str, DataFrame]:
    """The raw tables of a folder of CSV files (named prefix + table + suffix + .csv),
    all text, with null tokens as NULL and extract positions where they matter.  Name in
    ``single_line`` the tables without line breaks in their fields, to save a scan for them."""
    tables = directory_ingest(spark, csv_dir, prefix, suffix, single_line=single_line)
    return {name: (with_file_position(df) if name in POSITIONED else df)
            for name, df in tables.items() if name in T.SOURCE_TABLES}


def run_bronze(spark: SparkSession, raw_dir: str, out_dir: str,
               raw: dict[str, DataFrame] | None = None) -> Layer:
    """Type the nine raw tables and write Bronze, checking every Bronze rule during
    the same pass; a violation fails the job and leaves no Bronze table.

    The tables are read from the Parquet extract in ``raw_dir`` unless ``raw`` already
    holds them (for example from :func:`read_csv_extract`)."""
    raw = raw if raw is not None else T.read_tables(spark, raw_dir)
    checked = {}
    for name in T.SOURCE_TABLES:
        if name in raw:
            typed, rules, helpers = bronze_checked(raw[name], name)
            observed, observation, rules = observe_rules(typed, name, rules)
            checked[name] = (observed.drop(*helpers), (observation, rules, typed))
    return write_checked_layer(spark, checked, out_dir)


def run_silver(spark: SparkSession, bronze_paths: dict[str, str], out_dir: str) -> Layer:
    """Clean Bronze into Silver, checking the Silver rules on the Bronze values in the
    same pass; a violation fails the job and leaves no Silver table."""
    bronze = read_layer(spark, bronze_paths)
    contracts = silver_contracts()
    checked = {}
    for name, frame in bronze.items():
        observed, observation, rules = observe_rules(frame, name, contracts[name].rules)
        checked[name] = (silver_table(name, observed, bronze), (observation, rules, frame))
    return write_checked_layer(spark, checked, out_dir)


def write_checked_layer(spark: SparkSession, checked: dict[str, tuple], folder: str) -> Layer:
    """Write frames whose contract rules are observed during the write itself.

    ``checked`` maps a name to (frame, (observation, rules, source)), the observation
    sitting on ``source``, the frame's input.  Each table is therefore scanned once.  If any rule is
    broken, the table folders this call wrote are removed again and
    :class:`ContractViolation` is raised, so no part of the layer is left behind.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in checked}

    def write(name: str) -> tuple[int, list[tuple]]:
        frame, observed = checked[name]
        counted = Observation(f"rows_{name}")
        frame.observe(counted, F.count(F.lit(1)).alias("rows")) \
            .write.mode("errorifexists").parquet(paths[name])
        metrics = observed_metrics(counted)
        rows = metrics["rows"] if metrics else spark.read.parquet(paths[name]).count()
        return int(rows), observed_failures(name, *observed)

    with ThreadPoolExecutor(max_workers=min(LAYER_WRITERS, max(1, len(checked)))) as pool:
        futures = {name: pool.submit(write, name) for name in checked}
        results, errors = {}, []
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as error:
                errors.append(error)
    failures = [f for _, found in results.values() for f in found]
    if errors or failures:
        for name in results:
            delete_tree(spark, paths[name])
        if errors:
            raise errors[0]
        listed = "; ".join(f"{t}.{c} {rule}: {n}" for t, c, rule, n in failures)
        raise ContractViolation(f"contract violations: {listed}", failures)
    return Layer(paths, {name: rows for name, (rows, _) in results.items()})


def run_gold(spark: SparkSession, silver_paths: dict[str, str], out_dir: str) -> Layer:
    """Build and write the star schema, then check the written tables (keys need a grouping).
    A violation removes them again and fails the job, so each table is computed only once."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in star.GOLD_TABLES}
    for path in paths.values():
        if exists(spark, path):
            raise FileExistsError(path)
    gold = write_layer(gold_layer(read_layer(spark, silver_paths)), out_dir)
    try:
        enforce(gold_report(read_layer(spark, gold)))
    except ContractViolation:
        for path in gold.values():
            delete_tree(spark, path)
        raise
    return gold


def bronze_ingest(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bronze job: rows written per raw table."""
    work = work_dir or new_run_dir(spark, "layers")
    return layer_counts(spark, run_bronze(spark, raw_dir, f"{work}/bronze"))


def silver_build(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bronze then Silver: rows written per Silver table."""
    work = work_dir or new_run_dir(spark, "layers")
    bronze = run_bronze(spark, raw_dir, f"{work}/bronze")
    return layer_counts(spark, run_silver(spark, bronze, f"{work}/silver"))


def gold_build(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bronze, Silver, then Gold: rows written per star-schema table."""
    work = work_dir or new_run_dir(spark, "layers")
    bronze = run_bronze(spark, raw_dir, f"{work}/bronze")
    silver = run_silver(spark, bronze, f"{work}/silver")
    return layer_counts(spark, run_gold(spark, silver, f"{work}/gold"))
