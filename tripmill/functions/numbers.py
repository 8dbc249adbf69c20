"""SQL expressions for integers, monetary amounts and number formatting."""

from __future__ import annotations

# Doubles in [-bound, bound) fit in a 64-bit integer.
_BIGINT_BOUND = "9223372036854775808D"


def is_not_integer(number: str) -> str:
    """Return true if a double cannot be cast to bigint losslessly, or null for null input."""
    out_of_range = f"{number} >= {_BIGINT_BOUND} OR {number} < -{_BIGINT_BOUND}"
    return f"({number} != rint({number}) OR {out_of_range})"


def to_cents(amount: str) -> str:
    """Convert an amount to whole cents as a decimal, rounding half away from zero.

    Amounts of 1e30 or more become null.
    """
    return f"CAST(try_cast({amount} AS DECIMAL(32, 2)) * 100 AS DECIMAL(32, 0))"


def try_cast_bigint(number: str) -> str:
    """Cast an integral decimal to bigint, returning null on overflow."""
    return f"try_cast({number} AS BIGINT)"


def sum_money(amount: str) -> str:
    """Sum amounts as a decimal, which unlike a sum of doubles is independent of row order.

    Amounts of 1e30 or more are treated as null, and a sum that large is null.
    """
    # Casting double to decimal is slow, so small whole-cent amounts are summed as integers.
    use_fast_path = f"abs({amount}) < 1e4 AND rint({amount} * 100) / 100 = {amount}"
    fast_sum = f"sum(IF({use_fast_path}, bigint(rint({amount} * 100)), NULL)) * 0.01BD"
    slow_amount = f"try_cast(IF({use_fast_path}, NULL, {amount}) AS DECIMAL(38, 8))"
    # At precision 38, Spark would reduce the scale by one to make room for a carry.
    exact_sum = (
        f"try_cast(try_sum({slow_amount}) AS DECIMAL(37, 8)) + coalesce({fast_sum}, 0)"
    )
    fallback_sum = (
        f"try_cast(try_sum({slow_amount}) + coalesce({fast_sum}, 0) AS DECIMAL(38, 8))"
    )
    return f"IF(count({slow_amount}) = 0, {fast_sum}, coalesce({exact_sum}, {fallback_sum}))"


def format_number(number: str, whole_suffix: str = "") -> str:
    """Format a double in plain notation: 1.5 as '1.5', and 1.0 as '1' plus `whole_suffix`."""
    digits = f"CAST(try_cast({number} AS DECIMAL(38, 18)) AS STRING)"
    trimmed = (
        rf"regexp_replace(trim(TRAILING '0' FROM {digits}), r'\.\z', '{whole_suffix}')"
    )
    return f"coalesce({trimmed}, CAST({number} AS STRING))"
