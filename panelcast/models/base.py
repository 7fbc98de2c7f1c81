"""Learner and model protocols. MLlib pipelines and their fitted models satisfy them as is."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREDICTION = "prediction"


class Model(Protocol):
    def transform(self, df: DataFrame, /) -> DataFrame:
        """Return the input with a ``prediction`` column added."""


class Learner(Protocol):
    def fit(self, train: DataFrame, /) -> Model:
        """Fit a model on the training data."""


@dataclass(frozen=True)
class NullModel:
    """The result of fitting on empty data. It returns no rows, so downstream reports are empty."""

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter(F.lit(False)).withColumn(
            PREDICTION, F.lit(None).cast("double")
        )


@dataclass(frozen=True)
class NaiveBaseline:
    """A baseline that uses one feature, such as last month's revenue, as its prediction."""

    feature: str

    def fit(self, train: DataFrame) -> NaiveBaseline:
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, F.col(self.feature).cast("double"))


NAIVE_MODELS = {
    name: NaiveBaseline(name)
    for name in ("revenue_lag1", "revenue_ma3", "revenue_ma12")
}
