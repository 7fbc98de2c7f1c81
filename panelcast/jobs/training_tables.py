"""Persisted train and test tables for models built outside this library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT, TARGET, ForecastConfig
from panelcast.operators.features import add_feature_vector, build_features
from panelcast.operators.panel import build_monthly_panel
from panelcast.operators.splits import TEST, TRAIN, get_holdout_rows, get_training_rows
from panelcast.storage import Store, materialize, scratch_scope


@scratch_scope()
def write_training_tables(
    orders: DataFrame, store: Store, config: ForecastConfig = DEFAULT
) -> None:
    """Overwrite both tables in a single commit, storing features as columns and as a vector."""
    features = materialize(
        build_features(build_monthly_panel(orders, config.keys), config), "features"
    )
    dataset = add_feature_vector(features, config)
    store.commit(
        replace={
            TRAIN: get_training_rows(dataset, config.cutoff),
            TEST: get_holdout_rows(dataset, config.cutoff),
        }
    )


def read_training_tables(store: Store, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Return the union of the train and test tables, with each row tagged by its ``split``."""
    train, test = (
        store.read(name).withColumn("split", F.lit(name)) for name in (TRAIN, TEST)
    )
    return train.unionByName(test).select(
        *config.row_keys, "split", TARGET, *config.features
    )
