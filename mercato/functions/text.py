"""Text normalisation: null tokens and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that raw extracts use for "no value"; each is matched exactly (case and
# spaces matter) and becomes NULL on ingestion.
NULL_TOKENS = (
    "", " ", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

BYTE_ORDER_MARK = "﻿"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_token(value: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of ``tokens``; otherwise unchanged.

    Given a column name, the test is built as one SQL expression (the optimizer turns
    the list into a hash-set lookup) instead of one literal per token.
    """
    if isinstance(value, str):
        listed = ", ".join(_sql_literal(t) for t in tokens)
        name = "`" + value.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(~value.isin(*tokens) | value.isNull(), value)


def clean_column_name(name: str) -> str:
    """Drop byte-order marks and outer white space from a column name."""
    return name.replace(BYTE_ORDER_MARK, "").strip()


def strip_outer_space(value: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def has_visible_char(value: Column) -> Column:
    """True when the text holds at least one non-white-space character."""
    return value.rlike(r"(?U)\S")
