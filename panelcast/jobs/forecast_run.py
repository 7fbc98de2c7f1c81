"""End-to-end job that compares models on order records and writes the reports and forecast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, ForecastConfig
from panelcast.models.boosting import Boosting
from panelcast.models.forest import RandomForest
from panelcast.models.ridge import Ridge
from panelcast.models.trees import BoostingSettings
from panelcast.models.tuning import BOOSTING_CANDIDATES, tune_boosting
from panelcast.operators import reports
from panelcast.operators.evaluation import compare, stack_predictions
from panelcast.operators.features import build_features
from panelcast.operators.folds import folds_by_position, folds_by_time
from panelcast.operators.forecasting import format_forecast_output, forecast
from panelcast.operators.panel import (
    convert_totals_to_panel,
    aggregate_totals_with_invalid,
)
from panelcast.operators.profiles import panel_profile, split_summary
from panelcast.operators.splits import TEST, get_holdout_rows, get_training_rows
from panelcast.session import map_concurrently
from panelcast.storage import Store, materialize, scratch_scope

MODEL_NAMES = ("ridge", "random_forest", "boosted_trees")


@dataclass(frozen=True)
class CandidateLearners:
    """The three learners to compare and the hyperparameter search settings for boosting."""

    ridge: Ridge
    forest: RandomForest
    boosting: Boosting
    candidates: Sequence[BoostingSettings] = BOOSTING_CANDIDATES
    fold_by_time: bool = False

    @classmethod
    def standard(cls, config: ForecastConfig = DEFAULT) -> CandidateLearners:
        """Create the default learners for the configured features."""
        inputs = config.features, config.row_keys
        return cls(Ridge(config.features), RandomForest(*inputs), Boosting(*inputs))

    def by_name(self) -> dict[str, Ridge | RandomForest | Boosting]:
        """Return the learners keyed by name, in tie-breaking order."""
        return dict(zip(MODEL_NAMES, (self.ridge, self.forest, self.boosting)))


@scratch_scope()
def run_forecast(
    orders: DataFrame,
    store: Store,
    config: ForecastConfig = DEFAULT,
    contenders: CandidateLearners | None = None,
) -> None:
    """Compare the models, forecast with the best one and publish all output tables in one commit.

    The orders are read once. The best model is not refitted on the test months before forecasting.

    Raises:
        ValueError: If there are no test rows, or too few training rows for the validation folds.
    """
    spark, contenders = store.spark, contenders or CandidateLearners.standard(config)
    totals = materialize(aggregate_totals_with_invalid(orders, config.keys), "totals")
    panel = convert_totals_to_panel(
        totals.filter(F.col("period").isNotNull()), config.keys
    )
    features = materialize(build_features(panel, config), "features")
    if get_holdout_rows(features, config.cutoff).isEmpty():
        raise ValueError(
            f"no feature rows from {config.cutoff} on to compare the models on"
        )
    train = get_training_rows(features, config.cutoff)
    by_time = contenders.fold_by_time
    folds = folds_by_time(train) if by_time else folds_by_position(train, config.keys)

    fit_functions = (
        lambda: contenders.ridge.fit(train),
        lambda: contenders.forest.fit(train),
        lambda: tune_boosting(contenders.boosting, folds, contenders.candidates),
    )
    ridge, forest, (boosted, search) = map_concurrently(
        spark, lambda fit: fit(), fit_functions
    )
    models = dict(zip(MODEL_NAMES, (ridge, forest, boosted)))
    predictions = materialize(
        stack_predictions(models, features, config), "predictions"
    )
    comparison = compare(predictions, MODEL_NAMES)
    best_predictions = predictions.filter(F.col("model") == comparison.winner)
    forecasts = materialize(
        forecast(comparison.pick(models), features, config), "forecasts"
    )
    importances = reports.rank_feature_importances(spark, boosted)

    store.commit(
        replace={
            "panel_profile": panel_profile(totals, config),
            "split_summary": split_summary(features, config),
            "metrics": comparison.metrics.orderBy("split", "rmse"),
            "scorecard": reports.scorecard(comparison.metrics).orderBy("rmse_k"),
            "boosting_scores": search.score_table(spark).orderBy("candidate", "fold"),
            "boosting_settings": search.best_table(spark),
            "top_features": importances.filter("is_top").orderBy("importance_rank"),
            "test_pairs": reports.actual_vs_predicted(best_predictions, config),
            "timeline": reports.series_timeline(best_predictions, config),
            "forecast": format_forecast_output(forecasts),
            "forecast_matrix": reports.forecast_matrix(forecasts, config.keys),
            "forecast_totals": reports.forecast_totals(forecasts).orderBy(
                "period_label"
            ),
        }
    )


def read_forecast(store: Store) -> DataFrame:
    """Read the forecast, adding the selected ``model`` and every model's test RMSE to each row."""
    test_metrics = {
        row.model: row for row in store.read("metrics").collect() if row.split == TEST
    }
    best_model = next(name for name, row in test_metrics.items() if row.is_winner)
    rmse_columns = {
        f"{name}_rmse": F.lit(test_metrics[name].rmse) for name in MODEL_NAMES
    }
    return store.read("forecast").withColumns(
        {"model": F.lit(best_model), **rmse_columns}
    )
