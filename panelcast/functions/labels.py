"""Category encoding and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.amounts import to_thousands

CURRENCY = "R$"
CATEGORY_CODES = 100


def category_code(category: Column) -> Column:
    """Hash the exact category string to a deterministic code from 0 to 99."""
    hash_prefix = F.conv(F.substring(F.md5(category), 1, 8), 16, 10).cast("bigint")
    return (hash_prefix % CATEGORY_CODES).cast("int")


def money_label(amount: Column) -> Column:
    """Format an amount as currency, e.g. ``R$ 1,234.50``."""
    return F.concat(F.lit(f"{CURRENCY} "), F.format_number(amount, 2))


def thousands_label(amount: Column) -> Column:
    """Format an amount in thousands, e.g. ``R$3.2k``."""
    return F.format_string(f"{CURRENCY}%.1fk", to_thousands(amount))


def feature_family(feature: Column) -> Column:
    """Classify a feature as history, calendar or other for feature importance reports."""
    return (
        F.when(feature.rlike(r"_(lag|ma)\d+$"), "history")
        .when(feature.rlike("^month_|_q4$"), "calendar")
        .otherwise("other")
    )
