"""Model evaluation and selection on the hold-out split.

Test rows use actual lag values, so these errors are one month ahead; :mod:`.backtests` measures
longer horizons. The best model is selected on the test rows, so its score is slightly optimistic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, ERROR_GOAL_PCT, TARGET, ForecastConfig
from panelcast.functions.metrics import error_metrics
from panelcast.models.base import PREDICTION, Learner, Model, NullModel
from panelcast.models.binning import shared_distributions
from panelcast.operators.splits import TEST, split_label, get_training_rows
from panelcast.session import map_concurrently, create_local_df

_RANKING_SCHEMA = (
    "model string, split string, n_rows bigint, rmse double, mae double, r2 double, mape double, "
    "is_winner boolean"
)
_RMSE_TOLERANCE = 1e-6


@shared_distributions()
def fit_models(
    learners: Mapping[str, Learner],
    features: DataFrame,
    config: ForecastConfig = DEFAULT,
) -> dict[str, Model]:
    """Fit all learners concurrently on the training rows."""
    train = get_training_rows(features, config.cutoff)
    models = map_concurrently(
        train.sparkSession, lambda learner: learner.fit(train), learners.values()
    )
    return dict(zip(learners, models))


def predict(
    model: Model, features: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Return the split label, actual revenue and prediction for each feature row."""
    columns = [*config.row_keys, split_label(config.cutoff), TARGET, PREDICTION]
    return model.transform(features).select(columns)


def stack_predictions(
    models: Mapping[str, Model], features: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Return :func:`predict` rows for several models in one scan, tagged with ``model``."""
    wide = features.withColumn("split", split_label(config.cutoff))
    for index, model in enumerate(models.values()):
        prediction = F.col(PREDICTION).alias(f"_model_{index}")
        wide = model.transform(wide).select(*wide.columns, prediction)
    predictions = [
        F.col(f"_model_{index}").alias(name) for index, name in enumerate(models)
    ]
    return wide.unpivot(
        [*config.row_keys, "split", TARGET], predictions, "model", PREDICTION
    )


def errors_by(scored: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute row count, RMSE, MAE, R-squared and MAPE for each group of scored rows."""
    return scored.groupBy(*group_cols).agg(
        *error_metrics(F.col(TARGET), F.col(PREDICTION))
    )


@dataclass(frozen=True)
class Comparison:
    """Error metrics per model and split, and the best model's name if there are test rows."""

    metrics: DataFrame
    winner: str | None

    def pick(self, models: Mapping[str, Model]) -> Model:
        """Return the best model, or a ``NullModel`` if none was selected."""
        return NullModel() if self.winner is None else models[self.winner]


def compare(predictions: DataFrame, model_names: Sequence[str]) -> Comparison:
    """Evaluate stacked predictions and select the model with the lowest test RMSE.

    Ties are broken by the order of ``model_names``.
    """
    metrics = errors_by(predictions, "model", "split").collect()
    metrics.sort(key=lambda row: (model_names.index(row.model), row.split == TEST))
    test_rmse = {row.model: row.rmse for row in metrics if row.split == TEST}
    winner = min(test_rmse, key=test_rmse.get, default=None)
    rows = [(*row, row.model == winner) for row in metrics]
    return Comparison(
        create_local_df(predictions.sparkSession, rows, _RANKING_SCHEMA), winner
    )


def select_best_per_series(
    predictions: DataFrame,
    model_names: Sequence[str],
    keys: Sequence[str] = DEFAULT.keys,
    goal_pct: float = ERROR_GOAL_PCT,
) -> DataFrame:
    """Select the lowest-RMSE model for each series and flag whether it meets the MAPE goal.

    Ties within the RMSE tolerance are broken by the order of ``model_names``.
    """
    min_rmse = F.min("rmse").over(Window.partitionBy(*keys))
    order = F.array_position(F.lit(list(model_names)), F.col("model"))
    return (
        errors_by(predictions, *keys, "model")
        .withColumn("lowest", min_rmse)
        .filter(F.col("rmse") <= F.col("lowest") + _RMSE_TOLERANCE)
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct("n_rows", "model", "rmse", "mae", "mape"), order).alias(
                "best"
            )
        )
        .select(*keys, "best.*")
        .withColumn("meets_goal", F.coalesce(F.col("mape") <= goal_pct, F.lit(False)))
    )
