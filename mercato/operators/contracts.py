"""Declarative table contracts: typed columns plus named rules.

A contract lists the columns a table must have (with their types) and rules over its
values.  :func:`contract_report` counts the violations of every rule in one
aggregation pass over the table (plus one grouped count per uniqueness rule), and
:func:`enforce` raises when any count is not zero.  Contracts never filter rows.

Value rules skip NULL, like SQL ``CHECK`` constraints; only ``not_null`` looks at
NULLs.  A uniqueness rule counts surplus rows (a key seen k times adds k-1) and treats
NULL key parts as equal to each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mercato.functions.text import has_visible_char

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("rule", StringType(), False),
    StructField("violations", LongType(), True),
])


class ContractViolation(Exception):
    """Raised when a table breaks its contract; carries the offending report rows."""

    def __init__(self, message: str, failures: list[tuple] | None = None):
        super().__init__(message)
        self.failures = failures or []


@dataclass(frozen=True)
class Rule:
    """One named rule.  ``violated`` builds a boolean Column, true on a bad value."""

    column: str
    rule: str
    violated: Callable[[], Column] | None = None
    keys: tuple[str, ...] = ()

    @property
    def is_unique(self) -> bool:
        return bool(self.keys)


def not_null(column: str) -> Rule:
    return Rule(column, "not_null", lambda: F.col(column).isNull())


def allowed(column: str, values: Iterable[str]) -> Rule:
    values = tuple(values)
    return Rule(column, "allowed", lambda: ~F.col(column).isin(*values))


def at_least(column: str, low: float) -> Rule:
    return Rule(column, "min", lambda: F.col(column) < F.lit(low))


def at_most(column: str, high: float) -> Rule:
    return Rule(column, "max", lambda: F.col(column) > F.lit(high))


def between(column: str, low: float, high: float) -> Rule:
    # Spark orders NaN above every number, so NaN falls outside any range.
    return Rule(column, "range", lambda: ~F.col(column).between(F.lit(low), F.lit(high)))


def digits_only(column: str) -> Rule:
    return Rule(column, "digits", lambda: ~F.col(column).rlike(r"\A[0-9]+\z"))


def length_between(column: str, low: int, high: int) -> Rule:
    return Rule(column, "length", lambda: ~F.length(F.col(column)).between(low, high))


def not_blank(column: str) -> Rule:
    return Rule(column, "not_blank", lambda: ~has_visible_char(F.col(column)))


def castable_whole(column: str) -> Rule:
    """A non-NULL value must be a whole number once outer spaces are removed."""
    return Rule(column, "castable",
                lambda: ~F.regexp_replace(F.col(column), r"^\s+|\s+$", "")
                .rlike(r"\A[+-]?[0-9]+\z"))


def row_check(name: str, violated: Callable[[], Column], column: str = "*") -> Rule:
    """A rule across columns; ``violated`` should be NULL (passing) on missing inputs."""
    return Rule(column, name, violated)


def unique(*keys: str) -> Rule:
    return Rule(",".join(keys), "unique", None, tuple(keys))


@dataclass
class TableContract:
    """Columns (name -> Spark SQL type) and rules of one table."""

    table: str
    columns: dict[str, str]
    rules: list[Rule] = field(default_factory=list)
    strict_types: bool = True


def missing_columns(df: DataFrame, contract: TableContract) -> list[str]:
    return [c for c in contract.columns if c not in df.columns]


def check_columns(df: DataFrame, contract: TableContract) -> None:
    """Declared columns must exist (nullable ones too); extra columns are allowed."""
    missing = missing_columns(df, contract)
    if missing:
        raise ContractViolation(f"{contract.table}: missing columns {missing}",
                                [(contract.table, c, "present", 1) for c in missing])


COERCE_PREFIX = "__coerce_"


def _loses_fraction(value: Column, target: str) -> Column:
    """True where an integer type would drop a fraction of the value."""
    if target not in ("tinyint", "smallint", "int", "integer", "bigint", "long"):
        return F.lit(False)
    number = value.try_cast("double")
    return F.coalesce(number != F.floor(number), F.lit(False))


def coerce(df: DataFrame, contract: TableContract) -> tuple[DataFrame, list[Rule]]:
    """Cast declared columns to their types; return the frame and a rule per cast.

    A value that cannot be cast becomes NULL and counts as a ``coerce`` violation
    (non-NULL before, NULL after), and so does a fraction cast to an integer.  The frame carries one ``__coerce_<name>`` flag
    column per cast for the report; :func:`drop_coerce_flags` removes them.
    """
    types = dict(df.dtypes)
    targets = {n: t for n, t in contract.columns.items() if n in types and types[n] != t}
    if not targets:
        return df, []
    flags = {f"{COERCE_PREFIX}{n}": F.col(n).isNotNull() & (
                 F.col(n).try_cast(t).isNull() | _loses_fraction(F.col(n), t))
             for n, t in targets.items()}
    out = df.withColumns(flags).withColumns(
        {n: F.col(n).try_cast(t) for n, t in targets.items()})
    rules = [Rule(n, "coerce", lambda n=n: F.col(f"{COERCE_PREFIX}{n}")) for n in targets]
    return out, rules


def drop_coerce_flags(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(COERCE_PREFIX)])


def sql_text(text: str) -> str:
    """A SQL string literal of ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _value_report(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame | None:
    """All value rules of one table counted in a single aggregation, then turned into
    one row per rule."""
    value_rules = [r for r in rules if not r.is_unique]
    if not value_rules:
        return None
    counts = [F.count_if(F.coalesce(r.violated(), F.lit(False))).alias(f"v{i}")
              for i, r in enumerate(value_rules)]
    entries = ", ".join(f"{sql_text(r.column)}, {sql_text(r.rule)}, CAST(v{i} AS BIGINT)"
                        for i, r in enumerate(value_rules))
    rows = F.expr(f"stack({len(value_rules)}, {entries}) AS (column_name, rule, violations)")
    return df.agg(*counts).select(rows).select(
        F.lit(table).alias("table_name"), "column_name", "rule", "violations")


def surplus_rows(df: DataFrame, keys: Sequence[str]) -> Column:
    """Aggregate: rows whose key was already seen (k copies add k-1).

    Runs as a grouped count: partial counts per task, so a hot key never gathers its
    rows in one place.  NULL key parts group together.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")) \
        .agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("violations"))


def _unique_report(df: DataFrame, table: str, rule: Rule) -> DataFrame:
    return surplus_rows(df, rule.keys).select(
        F.lit(table).alias("table_name"), F.lit(rule.column).alias("column_name"),
        F.lit(rule.rule).alias("rule"), "violations")


def contract_report(df: DataFrame, contract: TableContract,
                    extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Violations per rule: (table_name, column_name, rule, violations)."""
    rules = [r for r in list(contract.rules) + list(extra_rules)
             if r.is_unique or _columns_present(df, r)]
    parts = []
    values = _value_report(df, contract.table, rules)
    if values is not None:
        parts.append(values)
    parts.extend(_unique_report(df, contract.table, r) for r in rules if r.is_unique)
    if not parts:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def _columns_present(df: DataFrame, rule: Rule) -> bool:
    if rule.column == "*":
        return True
    return all(c in df.columns for c in rule.column.split(","))


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    reports = list(reports)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def enforce(report: DataFrame, observed: Sequence[tuple] = ()) -> list[tuple]:
    """Raise :class:`ContractViolation` if any rule has violations; else return rows.

    ``observed`` adds rules found broken while writing (see :func:`observed_failures`).
    Only the report (one row per rule) reaches the driver.
    """
    rows = [tuple(r) for r in report.collect()]
    failures = [*observed, *[r for r in rows if r[3]]]
    if failures:
        listed = "; ".join(f"{t}.{c} {rule}: {n}" for t, c, rule, n in failures)
        raise ContractViolation(f"contract violations: {listed}", failures)
    return rows


def observe_rules(df: DataFrame, table: str, rules: Sequence[Rule]
                  ) -> tuple[DataFrame, Observation, list[Rule]]:
    """Attach the value rules to ``df`` as observed metrics.

    The counts are gathered while ``df`` is written (one pass instead of a separate
    validation scan), together with the row count ``rows``.  Uniqueness rules need a
    grouping and are not observable; they are left out.

    Whether a rule is broken is exact.  When the observed frame feeds a shuffle and an
    executor is lost, recomputed map tasks may add their counts again, so a reported
    violation count can be too high (never too low, and never above zero by mistake).
    """
    value_rules = [r for r in rules if not r.is_unique and _columns_present(df, r)]
    observation = Observation(f"contract_{table}")
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.coalesce(r.violated(), F.lit(False))).alias(f"v{i}")
        for i, r in enumerate(value_rules)]
    return df.observe(observation, *metrics), observation, value_rules


def observed_metrics(observation: Observation) -> dict | None:
    """The metrics of a finished action, or None if it had none.

    Spark drops a step without rows from a running plan, and its metrics with it.
    """
    try:
        return observation.get
    except Py4JJavaError:
        return None


def observed_failures(table: str, observation: Observation, rules: Sequence[Rule],
                      source: DataFrame) -> list[tuple]:
    """Rules with violations, from an observation filled by a finished action.

    Without metrics the rules are counted on ``source``, the frame that was observed.
    """
    got = observed_metrics(observation)
    if got is None and rules:
        got = source.agg(*[F.count_if(F.coalesce(r.violated(), F.lit(False))).alias(f"v{i}")
                           for i, r in enumerate(rules)]).first()
    return [(table, r.column, r.rule, int(got[f"v{i}"]))
            for i, r in enumerate(rules) if got[f"v{i}"]]
