"""Ridge regression on standardised features: the linear baseline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, TARGET, ForecastConfig
from panelcast.models.base import PREDICTION, NullModel
from panelcast.models.binning import as_matrix, value_array
from panelcast.models.moments import Moments, compute_moments
from panelcast.session import create_local_df
from panelcast.storage import Store

INTERCEPT = "intercept"
_COEFFICIENTS_SCHEMA = (
    "feature string, feature_mean double, feature_scale double, weight double"
)
RIDGE_TABLE = "ridge_model"

# A feature with a range below this varies only by rounding error and is treated as constant.
_CONSTANT_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class Scaling:
    """Each feature's training mean and scale (population standard deviation, or 1 if constant)."""

    features: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> Scaling:
        return cls(
            moments.columns,
            moments.mean,
            np.where(_is_non_constant(moments), moments.std, 1.0),
        )

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression that standardises each feature."""
        return {
            name: f"(`{name}` - {mean!r}D) / {scale!r}D"
            for name, mean, scale in zip(
                self.features, self.mean.tolist(), self.scale.tolist()
            )
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its standardised value."""
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self.expressions().items()}
        )


@dataclass(frozen=True, eq=False)
class RidgeModel:
    """Fitted weights on standardised features. Scoring uses a native column expression."""

    scaling: Scaling
    weights: np.ndarray
    intercept: float

    def transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = self.scaling.expressions().values()
        terms = [
            f"{expr} * {weight!r}D"
            for expr, weight in zip(scaled_exprs, self.weights.tolist())
        ]
        return df.withColumn(
            PREDICTION, F.expr(" + ".join([f"{self.intercept!r}D", *terms]))
        )

    @property
    def slopes(self) -> np.ndarray:
        """The weights in the original, unscaled feature units."""
        return self.weights / self.scaling.scale

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return predictions for an in-memory feature matrix."""
        return (values - self.scaling.mean) @ self.slopes + self.intercept

    def rmse(self, moments: Moments, target: str = TARGET) -> float:
        """Compute the root mean squared error on a dataset from its moments."""
        moments = moments.select([*self.scaling.features, target])
        residual_weights = np.append(self.slopes, -1.0)
        bias = self.predict(moments.mean[:-1]) - moments.mean[-1]
        return float(
            np.sqrt(
                max(residual_weights @ moments.covariance @ residual_weights, 0.0)
                + bias**2
            )
        )


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights."""

    features: tuple[str, ...] = DEFAULT.features
    penalty: float = 10.0
    target: str = TARGET

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns whose moments :meth:`solve` needs."""
        return (*self.features, self.target)

    def fit(self, train_df: DataFrame) -> RidgeModel | NullModel:
        moments = compute_moments(train_df, self.columns)
        return self.solve(moments) if moments else NullModel()

    def solve(self, moments: Moments) -> RidgeModel:
        """Solve the normal equations from precomputed moments."""
        moments = moments.select(self.columns)
        feature_moments = moments.select(self.features)
        scaling = Scaling.of(feature_moments)
        inv_scale = _is_non_constant(feature_moments) / scaling.scale
        correlation = feature_moments.covariance * np.outer(inv_scale, inv_scale)
        shrinkage = np.eye(len(self.features)) * self.penalty / moments.n_rows
        weights = np.linalg.solve(
            correlation + shrinkage, moments.covariance[:-1, -1] * inv_scale
        )
        return RidgeModel(scaling, weights + 0.0, float(moments.mean[-1]))


def coefficient_table(spark: SparkSession, model: RidgeModel | NullModel) -> DataFrame:
    """Return one row per feature with its scaling and weight, plus one for the intercept."""
    return create_local_df(spark, _coefficient_rows(model), _COEFFICIENTS_SCHEMA)


def save_ridge(model: RidgeModel | NullModel, store: Store) -> None:
    """Save the model with its scaling and feature order, overwriting any previously saved one."""
    store.commit(replace={RIDGE_TABLE: ridge_to_table(store.spark, model)})


def load_ridge(store: Store) -> RidgeModel | NullModel:
    """Load the model saved by :func:`save_ridge`."""
    return ridge_from_table(store.read(RIDGE_TABLE))


def ridge_to_table(spark: SparkSession, model: RidgeModel | NullModel) -> DataFrame:
    """Return the rows of :func:`coefficient_table` with a ``position`` column for ordering."""
    rows = [(position, *row) for position, row in enumerate(_coefficient_rows(model))]
    return create_local_df(spark, rows, f"position int, {_COEFFICIENTS_SCHEMA}")


def ridge_from_table(model_df: DataFrame) -> RidgeModel | NullModel:
    """Rebuild a model from :func:`ridge_to_table` output, ignoring any extra trailing columns."""
    rows = sorted(model_df.collect())
    if not rows:
        return NullModel()
    _, features, mean, scale, weights, *_ = zip(*rows[:-1])
    scaling = Scaling(features, np.array(mean), np.array(scale))
    return RidgeModel(scaling, np.array(weights), rows[-1].weight)


def score_per_series(
    df: DataFrame,
    ridge: Ridge,
    config: ForecastConfig = DEFAULT,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fit one model per series on its training rows and use it to score the series' test rows.

    Returns the keys, period, target and ``carry`` columns with ``n_train`` and ``prediction``.
    Each series is collected into one row, bounded in size by the number of calendar months, so a
    single Arrow batch holds many series.
    """
    is_train = F.col("period") < F.lit(config.cutoff)
    month_struct = F.struct(
        "period", ridge.target, *carry, value_array(ridge.features).alias("values")
    )
    series_df = df.groupBy(*config.keys).agg(
        F.sort_array(
            F.collect_list(F.when(is_train, value_array(ridge.columns)))
        ).alias("train"),
        F.collect_list(F.when(~is_train, month_struct)).alias("test"),
    )

    def fit_and_predict(train_batch: pa.Array, test_batch: pa.Array) -> pa.Array:
        predictions = []
        for train, test in zip(train_batch, test_batch):
            moments = Moments.of_matrix(
                ridge.columns, as_matrix(train.values, len(ridge.columns))
            )
            values = as_matrix(test.values, len(ridge.features))
            predictions.append(ridge.solve(moments).predict(values))
        return pa.array(predictions, pa.list_(pa.float64()))

    predict_udf = F.arrow_udf(fit_and_predict, "array<double>")
    return (
        series_df.withColumn("n_train", F.size("train").cast("bigint"))
        .filter((F.col("n_train") > 0) & (F.size("test") > 0))
        .withColumn(PREDICTION, predict_udf("train", "test.values"))
        .select(*config.keys, "n_train", F.inline(F.arrays_zip("test", PREDICTION)))
        .select(*config.keys, "test.*", "n_train", PREDICTION)
        .drop("values")
    )


def _is_non_constant(moments: Moments) -> np.ndarray:
    return moments.high - moments.low >= _CONSTANT_TOLERANCE


def _coefficient_rows(model: RidgeModel | NullModel) -> list[tuple]:
    if isinstance(model, NullModel):
        return []
    scaling = model.scaling
    feature_rows = zip(scaling.features, scaling.mean, scaling.scale, model.weights)
    return [*feature_rows, (INTERCEPT, None, None, model.intercept)]
