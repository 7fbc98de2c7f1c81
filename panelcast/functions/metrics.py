"""Forecast error metrics as aggregate expressions. Undefined metrics are null, never NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error as a percentage of ``actual + 1``, so zero-revenue months count."""
    return F.abs(F.try_divide(actual - predicted, actual + 1)) * 100


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(_mean_squared_error(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Return R-squared: null for fewer than two rows; 1 or 0 when the actuals are constant."""
    r_squared = 1 - F.try_divide(
        _mean_squared_error(actual, predicted), F.var_pop(actual)
    )
    return (
        F.when(F.count(actual) < 2, None)
        .when(
            F.min(actual) == F.max(actual),
            F.bool_and(actual == predicted).cast("double"),
        )
        .otherwise(r_squared)
    )


def mape(actual: Column, predicted: Column) -> Column:
    """Return the mean of :func:`percentage_error`, or null if it is undefined for any row."""
    return F.when(F.bool_and(actual != -1), F.avg(percentage_error(actual, predicted)))


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the row count and all four metrics as aliased columns for a single ``agg`` call."""
    return [
        F.count("*").alias("n_rows"),
        rmse(actual, predicted).alias("rmse"),
        mae(actual, predicted).alias("mae"),
        r2(actual, predicted).alias("r2"),
        mape(actual, predicted).alias("mape"),
    ]


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return F.avg(error * error)
