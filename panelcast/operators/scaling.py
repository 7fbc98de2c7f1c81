"""Feature standardization and profiling based on training set statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, TARGET, ForecastConfig
from panelcast.models.moments import compute_moments, compute_moments_by
from panelcast.models.ridge import Scaling
from panelcast.operators.splits import TEST, TRAIN, split_label, get_training_rows
from panelcast.session import create_local_df

_PROFILE_SCHEMA = (
    "feature string, train_mean double, train_std double, test_mean double, mean_shift double, "
    "correlation double"
)


def standardize(features: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Standardize all rows with training set statistics; return no rows if that set is empty."""
    moments = compute_moments(
        get_training_rows(features, config.cutoff), config.features
    )
    if moments:
        scaled = Scaling.of(moments).transform(features)
    else:
        double_columns = {name: F.col(name).cast("double") for name in config.features}
        scaled = features.filter(F.lit(False)).withColumns(double_columns)
    split = split_label(config.cutoff)
    return scaled.select(*config.row_keys, split, TARGET, *config.features)


def profile_features(
    features: DataFrame, config: ForecastConfig = DEFAULT
) -> DataFrame:
    """Compute each feature's training set correlation with revenue and its test set drift."""
    moments_by_split = compute_moments_by(
        features, split_label(config.cutoff), [*config.features, TARGET]
    )
    train = moments_by_split.get(TRAIN)
    test = moments_by_split.get(TEST)
    rows = []
    for index, name in enumerate(config.features):
        mean, std = (train.mean[index], train.std[index]) if train else (None, None)
        test_mean = test.mean[index] if test else None
        mean_shift = (test_mean - mean) / std if std and test else None
        std_product = std and std * train.std[-1]
        correlation = train.covariance[index, -1] / std_product if std_product else None
        rows.append((name, mean, std, test_mean, mean_shift, correlation))
    return create_local_df(features.sparkSession, rows, _PROFILE_SCHEMA)
