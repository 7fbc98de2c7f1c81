"""Test that the random forest matches MLlib's while using a fraction of the memory."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from panelcast.models import forest, forest_trees
from panelcast.models.forest import RandomForest, load_forest
from panelcast.session import create_local_df
from panelcast.storage import Store

FEATURES = tuple("abcdefghi")
N_ROWS = 2500
FOREST = RandomForest(FEATURES, ("id",), n_trees=40)


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with two perfectly correlated features, a binary flag and a constant."""
    rng = np.random.default_rng(4)
    values = rng.lognormal(5, 1, (N_ROWS, len(FEATURES)))
    values[:, 1], values[:, 2], values[:, 3] = 2 * values[:, 0], values[:, 2] > 300, 7
    revenue = np.round(
        values[:, 0] * (values[:, 4] > 80) * rng.uniform(1, 2, N_ROWS), 2
    )
    schema = ", ".join(f"{name} double" for name in ("id", *FEATURES, "revenue"))
    return create_local_df(
        spark, np.column_stack([np.arange(N_ROWS), values, revenue]), schema
    )


def fit_mllib_forest(learner, thresholds, df, **mllib_params):
    """Fit an MLlib forest on the same bins and partitions, and return it with its predictions."""

    def bucketize(name, splits):
        splits_array = F.lit(splits.tolist()).cast("array<double>")
        return F.size(F.filter(splits_array, lambda split: split < F.col(name)))

    bins = F.array(*map(bucketize, FEATURES, thresholds))
    binned_df = df.withColumn("features", array_to_vector(bins))
    model = RandomForestRegressor(
        labelCol="revenue",
        numTrees=learner.n_trees,
        maxDepth=learner.max_depth,
        minInstancesPerNode=learner.min_leaf_rows,
        featureSubsetStrategy=str(math.isqrt(len(FEATURES))),
        maxBins=30_000,
        seed=learner.seed,
        **mllib_params,
    ).fit(
        binned_df.repartition(
            forest._partition_count(N_ROWS), "id"
        ).sortWithinPartitions("id")
    )
    return model, predictions(model, binned_df)


def predictions(model, df):
    return dict(model.transform(df).select("id", "prediction").collect())


@pytest.mark.parametrize(
    "settings",
    [
        {},
        dict(n_trees=3, max_depth=12, min_leaf_rows=1, max_bins=400, seed=-7),
        dict(max_depth=0),
    ],
)
def test_predictions_match_mllib(rows, settings):
    learner = replace(FOREST, **settings)
    model = learner.fit(rows)
    assert (
        predictions(model, rows) == fit_mllib_forest(learner, model.thresholds, rows)[1]
    )


def test_node_splits_deferred_by_memory_limit_match_mllib(rows, monkeypatch):
    monkeypatch.setattr(forest_trees, "MAX_PASS_BYTES", 2**20)
    learner = replace(FOREST, max_depth=5)
    model = learner.fit(rows)
    assert (
        predictions(model, rows)
        == fit_mllib_forest(learner, model.thresholds, rows, maxMemoryInMB=1)[1]
    )


def test_fit_caches_about_one_byte_per_row_per_tree_and_unpersists(
    spark, rows, monkeypatch
):
    def get_cache_sizes():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {rdd.id(): rdd.memSize() + rdd.diskSize() for rdd in storage_info}

    def record_cache_sizes(*args):
        splits = original_best_splits(*args)
        new_sizes.update(
            {
                key: size
                for key, size in get_cache_sizes().items()
                if key not in baseline
            }
        )
        return splits

    original_best_splits = forest_trees._best_splits
    baseline = get_cache_sizes()
    new_sizes = {}
    monkeypatch.setattr(forest_trees, "_best_splits", record_cache_sizes)
    replace(FOREST, n_trees=300, max_depth=3).fit(rows)
    assert 0 < sum(new_sizes.values()) < 1.2 * 300 * N_ROWS
    assert not new_sizes.keys() & set(spark.sparkContext._jsc.getPersistentRDDs())


def test_loads_forest_saved_in_mllib_format(spark, rows, tmp_path):
    learner = replace(FOREST, n_trees=5, max_depth=4)
    store = Store(spark, tmp_path)
    thresholds = [np.array([0.5, 80, 150, 400])] * len(FEATURES)
    model, expected = fit_mllib_forest(learner, thresholds, rows)
    model.save(f"{store.path}/forest_model/trees-1")
    metadata = (list(FEATURES), thresholds, "forest_model/trees-1", 0.0, 1e9)
    schema = "features array<string>, thresholds array<array<double>>, trees string, "
    metadata_df = create_local_df(spark, [metadata], schema + "low double, high double")
    store.commit(replace={"forest_model": metadata_df})
    assert predictions(load_forest(store), rows) == expected


def test_scoring_rejects_null_features(rows):
    model = replace(FOREST, n_trees=1, max_depth=1).fit(rows)
    with pytest.raises(Exception, match="null or NaN"):
        model.transform(rows.withColumn("a", F.lit(None).cast("double"))).collect()
