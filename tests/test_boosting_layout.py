"""Tests for splitting training rows into blocks and partitions."""

from panelcast.models import boosting
from panelcast.models.boosting import Boosting
from panelcast.models.trees import BoostingSettings
from tests.sessions import configured
from tests.test_trees import assert_same_trees


def test_merging_small_batches_into_blocks_yields_same_model(
    spark, seasonal, monkeypatch
):
    learner = Boosting(settings=BoostingSettings(n_trees=5, max_depth=2))
    baseline_model = learner.fit(seasonal)
    original_count = boosting._count
    block_sizes = []

    def record_block_sizes(blocks, frontiers):
        block_sizes.append(blocks.map(lambda block: len(block[1])).glom().collect())
        return original_count(blocks, frontiers)

    monkeypatch.setattr(boosting, "_count", record_block_sizes)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 40)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assert_same_trees(learner.fit(seasonal.coalesce(1)), baseline_model)
    assert block_sizes == [[[48, 48, 12]] * 2] * 6


def test_checkpoint_input_splits_do_not_increase_task_count(spark, monkeypatch):
    df = spark.range(60_000).selectExpr(
        "id", "id % 90 AS level", "DOUBLE(id % 30) AS revenue"
    )
    learner = Boosting(("level",), ("id",), BoostingSettings(5, 2))
    sc = spark.sparkContext
    baseline_model = learner.fit(df)
    original_count = boosting._count
    read_pickle = sc.pickleFile
    task_counts = []

    def record_task_count(blocks, frontiers):
        task_counts.append(blocks.getNumPartitions())
        return original_count(blocks, frontiers)

    monkeypatch.setattr(boosting, "_count", record_task_count)
    monkeypatch.setattr(
        sc, "pickleFile", lambda path, **_: read_pickle(path, minPartitions=10)
    )
    assert_same_trees(learner.fit(df), baseline_model)
    assert task_counts == [2] * 6
