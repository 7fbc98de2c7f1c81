"""Booking months and their calendar encodings. A period is the first day of its month."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years outside this range are treated as data entry errors. The range also caps a series at 2,412
# rows, which keeps per-series windows and arrays bounded regardless of order volume.
FIRST_YEAR, LAST_YEAR = 1900, 2100

FOURTH_QUARTER = (10, 11, 12)
PEAK_MONTHS = (11, 12)


def is_valid_month(year: Column, month: Column) -> Column:
    """Check that year and month are in the valid range; never true if either is null."""
    return year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12)


def make_period(year: Column, month: Column) -> Column:
    """Build a period from a year and month, or return null if either is invalid."""
    return F.when(is_valid_month(year, month), F.make_date(year, month, F.lit(1)))


def to_period(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def period_label(period: Column) -> Column:
    """Format a period as ``yyyy-MM``."""
    return F.substring(period.cast("string"), 1, 7)


def month_index(period: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(period) * 12 + F.month(period)


def calendar_parts(period: Column) -> dict[str, Column]:
    """Extract the month of the year (1 to 12) and the quarter (1 to 4)."""
    return {"month_of_year": F.month(period), "quarter": F.quarter(period)}


def cyclical_month(period: Column) -> dict[str, Column]:
    """Encode the month as sine and cosine so that December is adjacent to January."""

    def encode_month(trig_fn: Callable[[float], float]) -> Column:
        by_month = [
            round(trig_fn(math.tau * month / 12), 9) + 0.0 for month in range(1, 13)
        ]
        return F.element_at(F.lit(by_month), F.month(period))

    return {"month_sin": encode_month(math.sin), "month_cos": encode_month(math.cos)}


def season_flags(
    period: Column, q4_months: Sequence[int] = FOURTH_QUARTER
) -> dict[str, Column]:
    """Return 0/1 flags for the fourth quarter and for the November and December peak."""
    month = F.month(period)
    return {
        "is_q4": month.isin(*q4_months).cast("int"),
        "is_nov_dec": month.isin(*PEAK_MONTHS).cast("int"),
    }


def calendar_columns(
    period: Column, q4_months: Sequence[int] = FOURTH_QUARTER
) -> dict[str, Column]:
    """Return all calendar columns derived from the period."""
    return {
        **calendar_parts(period),
        **cyclical_month(period),
        **season_flags(period, q4_months),
    }
