"""Lenient numeric casts for raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.text import strip_outer_space

_WIDE_DECIMAL = "decimal(38,10)"


def _as_decimal(text: Column) -> Column:
    return strip_outer_space(text).try_cast(_WIDE_DECIMAL)


def lenient_int(text: Column) -> Column:
    """Text to ``bigint``: a number with a zero fraction keeps its value.

    '12', ' 12 ' and '12.0' give 12.  NULL, blanks, null tokens and any other
    non-numeric text give NULL.  A number with a non-zero fraction also gives NULL
    here; :func:`lenient_int_fraction` tells those apart so a contract can reject them.
    """
    number = _as_decimal(text)
    return F.when(number == F.floor(number), number.try_cast("long"))


def lenient_int_fraction(text: Column) -> Column:
    """True when the text is a number with a non-zero fractional part."""
    number = _as_decimal(text)
    return F.coalesce(number != F.floor(number), F.lit(False))


def whole_number(text: Column) -> Column:
    """Text holding a whole number (outer spaces and leading zeros allowed) as ``bigint``.

    '01037' gives 1037; anything else gives NULL.
    """
    stripped = strip_outer_space(text)
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("long"))
