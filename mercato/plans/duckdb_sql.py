"""Fragments for stating query results in DuckDB SQL over the raw tables.

The DuckDB statements next to each query use these so that money, rounding and
null tokens are written the same way everywhere: a line amount in whole cents, exact
decimal money, and ratios rounded half away from zero with integer arithmetic.
"""

from __future__ import annotations

from mercato.functions.text import NULL_TOKENS

# A line's amount in cents: price plus freight, NULL freight as 0.
AMOUNT_CENTS = "(round(price * 100)::BIGINT + coalesce(round(freight_value * 100)::BIGINT, 0))"


def money(cents_expr: str, precision: int = 18) -> str:
    """Cents as decimal(precision, 2) money."""
    return f"(({cents_expr})::DECIMAL(38,0) * 0.01)::DECIMAL({precision},2)"


def ratio(num: str, den: str, digits: int, precision: int) -> str:
    """num / den rounded half away from zero to ``digits``; NULL unless den > 0."""
    scale = 10 ** digits
    step = "1" if digits == 0 else "0." + "0" * (digits - 1) + "1"
    q = (f"(sign({num}) * ((2 * abs({num}) * {scale} + ({den})) // (2 * ({den}))))")
    return (f"(CASE WHEN ({den}) > 0 THEN ({q})::DECIMAL(38,0) * {step} END)"
            f"::DECIMAL({precision},{digits})")


def quoted(values) -> str:
    """Comma-separated SQL string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


NULL_TOKENS_SQL = quoted(NULL_TOKENS)
