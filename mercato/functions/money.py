"""Exact money and ratio arithmetic.

Prices, freight and payments carry whole cents, so every money value is turned into a
``long`` number of cents once and summed as an integer: sums are exact, independent of
partitioning and row order, and stay inside code-generated integer arithmetic.  Results
are handed out as ``decimal`` values.  Ratios and means are rounded half away from zero
with pure integer arithmetic, which avoids the double rounding a floating or
fixed-scale division would add.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def cents(value: Column) -> Column:
    """A money value as a whole number of cents (NULL stays NULL)."""
    return F.round(value * F.lit(100)).cast("long")


def line_amount_cents(price: Column, freight: Column) -> Column:
    """Line amount in cents: price plus freight, a NULL freight counting as 0.

    A NULL price makes the amount NULL, so the line adds nothing to a sum, not even
    its freight.
    """
    return cents(price) + F.coalesce(cents(freight), F.lit(0).cast("long"))


def scaled_to_decimal(scaled: Column, scale: int, precision: int = 18) -> Column:
    """Turn an integer holding ``value * 10**scale`` into ``decimal(precision, scale)``."""
    step = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    return (scaled.cast(DecimalType(38, 0)) * step).cast(DecimalType(precision, scale))


def cents_to_money(cents_col: Column, precision: int = 18) -> Column:
    """Cents as ``decimal(precision, 2)`` money."""
    return scaled_to_decimal(cents_col, 2, precision)


def rounded_quotient(numerator: Column, denominator: Column, digits: int = 0) -> Column:
    """``round(numerator / denominator, digits) * 10**digits`` as an exact ``long``.

    Both inputs are integers; halves round away from zero.  A NULL or zero denominator
    gives NULL.  The result is the quotient scaled by ``10**digits`` so that the caller
    decides the decimal type (see :func:`scaled_to_decimal`).
    """
    # Decimals of 38 digits, as cents times the scale outgrow a long at large totals.
    num = numerator.cast(DecimalType(38, 0))
    den = denominator.cast(DecimalType(38, 0))
    scale = 10 ** digits
    twice = F.abs(num) * F.lit(2 * scale) + den
    magnitude = F.call_function("div", twice, den * F.lit(2))
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed)


def ratio_decimal(numerator: Column, denominator: Column, digits: int,
                  precision: int) -> Column:
    """Exactly rounded ``numerator / denominator`` as ``decimal(precision, digits)``."""
    return scaled_to_decimal(rounded_quotient(numerator, denominator, digits), digits, precision)


def percent(part: Column, whole: Column, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals, NULL when ``whole`` is 0."""
    return ratio_decimal(part.cast(DecimalType(38, 0)) * F.lit(100), whole, 2, precision)
