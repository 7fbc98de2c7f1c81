from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.config import DEFAULT
from panelcast.models import boosting
from panelcast.models.base import NullModel
from panelcast.models.binning import compute_distributions
from panelcast.models.boosted_model import load_boosted, save_boosted, staged_errors
from panelcast.models.boosting import Boosting
from panelcast.models.explanations import explain
from panelcast.models.forest import RandomForest, load_forest, save_forest
from panelcast.models.trees import BoostingSettings, Ensemble, route_rows
from panelcast.operators.evaluation import errors_by, predict
from panelcast.operators.splits import get_training_rows
from panelcast.session import create_local_df
from panelcast.storage import Store
from tests.by_hand import boost_by_exhaustive_search, rmse, shapley_by_permutations
from tests.sessions import configured

FEW_TREES = BoostingSettings(n_trees=12, max_depth=3, learning_rate=0.3)


def assert_same_trees(actual, expected):
    assert actual.base == expected.base
    for name in ("feature", "threshold", "gain", "leaf"):
        np.testing.assert_array_equal(getattr(actual, name), getattr(expected, name))


@pytest.fixture(scope="module")
def one_giant(spark):
    """Return 40,000 typical rows and 20 outliers that are 10,000 times as large."""
    level = F.when(F.col("id") < 20, 1e7).otherwise(F.col("id") % 1000 + 1.0)
    noise = 1 + F.col("id") * 37 % 11 / 100
    return spark.range(40_020).select(
        "id", level.alias("level"), (level * noise).alias("revenue")
    )


def test_low_cardinality_columns_use_midpoint_thresholds(spark):
    df = create_local_df(
        spark, [(x, 5) for x in (-3, 0, 0, 1, 8)], "x int, constant int"
    )
    x_dist, constant_dist = compute_distributions(df, ["x", "constant"])
    assert x_dist.thresholds(4).tolist() == [-1.5, 0.5, 4.5]
    assert constant_dist.thresholds(4).tolist() == []
    assert (x_dist.n_rows, x_dist.mean) == (5, 1.2)


def test_thresholds_respect_max_bins_and_isolate_outliers(one_giant):
    thresholds = compute_distributions(one_giant, ["level"])[0].thresholds(32)
    assert 16 < len(thresholds) < 32
    assert 1000 < thresholds[-1] < 1e7


def test_distributions_reject_nan_values(spark):
    with pytest.raises(ValueError, match="non-finite"):
        compute_distributions(
            create_local_df(spark, [(1.0,), (float("nan"),)], "x double"), ["x"]
        )


def test_boosting_matches_exhaustive_split_search(spark):
    rng = np.random.default_rng(3)
    values = np.column_stack([rng.integers(-9, 30, (400, 3)), np.ones(400)])
    signal = values[:, 0] * values[:, 1] + 40 * (values[:, 2] > 7)
    target = np.round(signal + rng.normal(0, 9, 400), 2)
    schema = "a double, b double, c double, d double, revenue double"
    df = create_local_df(spark, np.column_stack([values, target]), schema)
    settings = BoostingSettings(5, 3, 0.3, row_sample=1, feature_sample=1)
    model = Boosting(tuple("abcd"), ("revenue",), settings, head_start=3).fit(df)

    expected, gains = boost_by_exhaustive_search(values, target, 5, 3, 0.3)
    mean_gains = np.array(
        [np.mean(split_gains) if split_gains else 0 for split_gains in gains]
    )
    np.testing.assert_allclose(
        model.transform(df).toPandas().prediction, expected, atol=1e-7
    )
    np.testing.assert_allclose(
        list(model.importances().values()), mean_gains / mean_gains.sum()
    )


def test_pipelined_trees_compute_leaf_values_from_exact_residuals(seasonal):
    model = Boosting(settings=replace(FEW_TREES, row_sample=1)).fit(seasonal)
    pdf = seasonal.toPandas()
    values = pdf[list(model.features)].to_numpy(float)
    residuals = pdf.revenue - model.base
    for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
        leaf_ids = route_rows(
            values, feature, threshold, np.zeros(len(pdf), int), range(3)
        )
        shrunk_means = np.bincount(leaf_ids, residuals, 8) / (
            np.bincount(leaf_ids, None, 8) + 1
        )
        np.testing.assert_allclose(leaf, 0.3 * shrunk_means, atol=1e-6)
        residuals -= leaf[leaf_ids]


@pytest.mark.parametrize("n_rows", [216, 40_020])
def test_training_rows_are_distributed_across_partitions(
    one_giant, monkeypatch, n_rows
):
    original_count = boosting._count
    partition_sizes = []

    def record_partition_sizes(blocks, frontiers):
        partition_sizes.append(
            blocks.map(lambda block: len(block[1])).glom().map(sum).collect()
        )
        return original_count(blocks, frontiers)

    monkeypatch.setattr(boosting, "_count", record_partition_sizes)
    learner = Boosting(("level",), ("id",), BoostingSettings(n_trees=6, max_depth=2))
    learner.fit(one_giant.limit(n_rows))
    assert len(partition_sizes) == 6 + 1
    assert all(
        sum(sizes) == n_rows and max(sizes) <= n_rows / 2 + 8
        for sizes in partition_sizes
    )


def test_joint_fit_with_multilevel_aggregation_matches_separate_fits(spark, seasonal):
    param_grid = [
        BoostingSettings(6, 2, 0.3),
        BoostingSettings(2, 4, 0.1, row_sample=1),
    ]
    overrides = dict(
        FAN_IN=2, MAX_PARTITION_WORK=80, STEPS_PER_CACHE=2, CACHES_PER_CHECKPOINT=2
    )
    small_batches = configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    )
    with small_batches, pytest.MonkeyPatch.context() as patch:
        for name, value in overrides.items():
            patch.setattr(boosting, name, value)
        null_models, models = Boosting().fit_together(
            [seasonal.where("false"), seasonal], param_grid
        )
    assert null_models == [NullModel()] * 2
    for settings, model in zip(param_grid, models):
        assert_same_trees(model, Boosting(settings=settings).fit(seasonal))


def test_boosting_recovers_from_cache_eviction(spark, seasonal, monkeypatch):
    original_add_up, evicted = boosting._add_up, []

    def evict_then_aggregate(partials):
        for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            evicted.append(rdd.unpersist(True))
        return original_add_up(partials)

    learner = Boosting(settings=BoostingSettings(n_trees=7, max_depth=2))
    expected = learner.fit(seasonal)
    monkeypatch.setattr(boosting, "_add_up", evict_then_aggregate)
    monkeypatch.setattr(boosting, "STEPS_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "CACHES_PER_CHECKPOINT", 2)
    assert_same_trees(learner.fit(seasonal), expected)
    assert evicted


def test_boosting_is_invariant_to_row_order_and_partitioning(seasonal):
    learner = Boosting(settings=FEW_TREES)
    shuffled_df = seasonal.orderBy("revenue").repartition(5)
    assert_same_trees(learner.fit(seasonal), learner.fit(shuffled_df))


def test_each_tree_samples_rows_and_features_independently():
    seeds = np.random.default_rng(5).integers(2**64, size=20_000, dtype=np.uint64)
    ensemble = Ensemble(BoostingSettings(n_trees=2), np.full(17, 8), head_start=1)
    frontier = ensemble.front(slice(2), step=1)
    first_mask, second_mask = (
        frontier.scrambler[:, None] * seeds <= frontier.sample_limit
    )
    histograms = frontier.histograms(
        np.zeros((17, len(seeds)), np.uint8), seeds, np.zeros(len(seeds))
    )
    assert histograms.imag[:: 17 * 8].tolist() == [
        first_mask.sum(),
        0,
        second_mask.sum(),
    ]
    sample_fractions = [
        first_mask.mean(),
        second_mask.mean(),
        (first_mask & second_mask).mean(),
    ]
    assert sample_fractions == pytest.approx([0.8, 0.8, 0.64], abs=0.015)
    assert ensemble.may_use.sum(1).tolist() == [13, 13]
    assert ensemble.may_use[0].tolist() != ensemble.may_use[1].tolist()


@pytest.mark.parametrize("max_depth", [1, 8, 9])
def test_block_traversal_matches_row_wise_traversal(max_depth):
    rng = np.random.default_rng(7)
    settings = BoostingSettings(max_depth + 1, max_depth)
    ensemble = Ensemble(settings, np.full(5, 8), head_start=1)
    ensemble.feature[:], ensemble.cut[:] = rng.integers(
        5, size=(2, *ensemble.cut.shape)
    )
    ensemble.leaf[:] = rng.random(ensemble.leaf.shape)
    bins = rng.integers(8, size=(5, 500), dtype=np.uint8)
    nodes, values = ensemble.front(slice(None), step=max_depth).descend(bins)
    for tree, (feature, cut) in enumerate(zip(ensemble.feature, ensemble.cut)):
        expected = route_rows(
            bins.T, feature, cut, np.zeros(500, int), range(max_depth - tree)
        )
        np.testing.assert_array_equal(nodes[tree], expected)
        np.testing.assert_array_equal(
            values[tree], ensemble.leaf[tree, expected << tree]
        )


def test_contributions_match_brute_force_shapley_values(seasonal):
    features = ("revenue_lag1", "month_of_year", "revenue_growth_pct", "ticket_lag1")
    model = Boosting(features, settings=BoostingSettings(3, 4, 0.5)).fit(seasonal)
    train = seasonal.toPandas()[list(features)].to_numpy(float)
    explanations = explain(
        model, seasonal, seasonal.where("period = '2023-11-01'")
    ).toPandas()
    for _, group in explanations.groupby("category"):
        expected = shapley_by_permutations(model, train, group.feature_value.to_numpy())
        assert tuple(group.feature) == features and group.contribution.iloc[-1] == 0
        np.testing.assert_allclose(group.contribution, expected, atol=1e-6)
        np.testing.assert_allclose(group.base_value, model.predict(train).mean())
        np.testing.assert_allclose(
            group.base_value + group.contribution.sum(), group.prediction
        )


def test_constant_target_produces_no_splits(seasonal):
    constant_df = seasonal.withColumn("revenue", F.lit(33.1))
    model = Boosting(settings=FEW_TREES).fit(constant_df)
    assert set(model.importances().values()) == {0.0}
    assert model.transform(
        constant_df
    ).toPandas().prediction.to_numpy() == pytest.approx(33.1)


def test_staged_errors_match_models_with_fewer_trees(seasonal):
    models = [Boosting(settings=FEW_TREES).fit(seasonal)]
    errors = sorted(staged_errors(models, seasonal).collect())
    assert errors == sorted(staged_errors(models, seasonal.repartition(7)).collect())
    scored = (
        Boosting(settings=replace(FEW_TREES, n_trees=5))
        .fit(seasonal)
        .transform(seasonal)
    )
    assert [row.n_trees for row in errors] == list(range(1, 13))
    assert errors[4].rmse == pytest.approx(errors_by(scored).first().rmse, rel=1e-12)


def test_boosted_model_save_load_round_trip(spark, seasonal, tmp_path):
    model = Boosting(settings=FEW_TREES).fit(seasonal)
    save_boosted(model, Store(spark, tmp_path))
    loaded = load_boosted(Store(spark, tmp_path))
    assert (loaded.features, loaded.settings) == (DEFAULT.features, FEW_TREES)
    assert_same_trees(loaded, model)


@pytest.mark.parametrize("learner", [Boosting(), RandomForest()])
def test_trees_achieve_high_r2_on_seasonal_panel(seasonal, learner):
    scored = predict(learner.fit(get_training_rows(seasonal)), seasonal)
    assert all(row.r2 > 0.95 for row in errors_by(scored, "split").collect())


@pytest.mark.parametrize(
    "learner",
    [
        Boosting(("level",), ("id",), FEW_TREES),
        RandomForest(("level",), ("id",), n_trees=10),
    ],
)
def test_trees_fit_rare_outlier_series(one_giant, learner):
    assert errors_by(learner.fit(one_giant).transform(one_giant)).first().r2 > 0.99


def test_forest_is_invariant_to_row_order_and_partitioning(seasonal):
    forest = RandomForest(n_trees=20)
    input_dfs = [seasonal, seasonal.orderBy("revenue").repartition(3)]
    expected, actual = (
        sorted(predict(forest.fit(df), seasonal).collect()) for df in input_dfs
    )
    assert expected == actual


def test_forest_save_load_round_trip(spark, seasonal, tmp_path):
    model = RandomForest(n_trees=5).fit(seasonal)
    save_forest(model, Store(spark, tmp_path))
    loaded = load_forest(Store(spark, tmp_path))
    assert predict(loaded, seasonal).collect() == predict(model, seasonal).collect()


def test_forest_fitted_on_two_rows_predicts_within_target_range(spark):
    df = create_local_df(spark, [(1, 100), (2, 101)], "x double, revenue double")
    scored = RandomForest(("x",), ("x",)).fit(df).transform(df).collect()
    assert all(100 <= row.prediction <= 101 for row in scored)
