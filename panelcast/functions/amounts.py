"""Arithmetic on monetary amounts and other decimal measures stored in double columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds for exact summation: a double holds whole cents exactly up to the upper bound, and
# fractional cents are tracked down to the lower bound.
_LARGEST_EXACT, _SMALLEST_EXACT = "9e13", "1e-18"


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity (Spark orders NaN above infinity), null for null."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def exact_sum(column: str, over: str = "") -> Column:
    """Sum a column's finite values with decimal precision; return 0 if there are none.

    Each double is treated as its shortest round-trip decimal. These are summed exactly to 18
    decimal places, so offsetting amounts give exactly 0 and the result does not depend on row
    order or partitioning. Whole cents are summed as whole numbers; only values with fractional
    cents use decimal arithmetic, which is several times more expensive. Values below 1e-18, and
    values or totals of 9e13 or more, fall back to floating-point addition.

    Args:
        column: Name of the column to sum.
        over: Optional SQL window specification, to sum over a window frame instead of a group.
    """
    value = f"DOUBLE(`{column}`)"
    over_clause = f" OVER ({over})" if over else ""
    is_exact = f"abs({value}) < {_LARGEST_EXACT} AND abs({value}) >= {_SMALLEST_EXACT}"
    cents = f"rint({value} * 100)"
    fraction = f"CAST({value} AS DECIMAL(32, 18)) - CAST(BIGINT({cents}) AS DECIMAL(16)) * 0.01"
    scaled_fraction = f"BIGINT(CAST({fraction} AS DECIMAL(18, 18)) * {10**18}BD)"
    scaled_fraction = (
        f"IF({is_exact} AND {cents} / 100 != {value}, {scaled_fraction}, 0L)"
    )

    # Sum the high and low digits of the fractions separately to avoid overflow at high row counts.
    cents_sum = f"sum(IF({is_exact}, {cents}, 0D)){over_clause}"
    high, low = (
        f"sum({scaled_fraction} {op} {10**8}){over_clause}" for op in ("DIV", "%")
    )
    float_sum = f"sum(IF({is_exact} OR abs({value}) >= DOUBLE('inf'), NULL, {value})){over_clause}"
    scaled_sum = (
        f"CAST(TRY_CAST({cents_sum} AS BIGINT) AS DECIMAL(19)) * {10**16}BD"
        f" + CAST({high} AS DECIMAL(19)) * {10**8}BD + {low}"
    )
    decimal_sum = (
        f"IF({high} != 0 OR {low} != 0, DOUBLE(({scaled_sum}) || 'e-18'), NULL)"
    )
    return F.expr(
        f"coalesce({decimal_sum}, {cents_sum} / 100, 0) + coalesce({float_sum}, 0)"
    )


def round_cents(value: Column) -> Column:
    """Round half to even at two decimal places. Adding 0.0 normalizes negative zero."""
    return F.rint(value * 100) / 100 + 0.0


def to_thousands(value: Column) -> Column:
    """Convert an amount to thousands without rounding."""
    return value / 1000


def growth_pct(current: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``current``, or null if ``base`` is 0."""
    return (F.try_divide(current, base) - 1) * 100
