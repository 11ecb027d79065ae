"""Column expressions shared by the marketplace jobs.

All of them build plain Spark ``Column`` expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from mercato.functions.casts import lenient_int, lenient_int_fraction, whole_number
from mercato.functions.dates import calendar_day, date_key, day_span, seconds_between
from mercato.functions.money import (
    cents,
    cents_to_money,
    line_amount_cents,
    rounded_quotient,
    scaled_to_decimal,
)
from mercato.functions.text import NULL_TOKENS, clean_column_name, null_if_token

__all__ = [
    "NULL_TOKENS",
    "calendar_day",
    "cents",
    "cents_to_money",
    "clean_column_name",
    "date_key",
    "day_span",
    "lenient_int",
    "lenient_int_fraction",
    "line_amount_cents",
    "null_if_token",
    "rounded_quotient",
    "scaled_to_decimal",
    "seconds_between",
    "whole_number",
]
