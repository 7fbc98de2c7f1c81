from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from panelcast.models.boosting import Boosting
from panelcast.operators.features import build_features
from panelcast.operators.panel import build_monthly_panel
from panelcast.session import create_session
from panelcast.storage import materialize
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to expose unintended time zone dependencies.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def seasonal(spark: SparkSession) -> DataFrame:
    """Features for six series with clear trend and seasonality: 174 training and 42 test rows."""
    orders = samples.make_df(spark, "retail_orders", samples.make_seasonal_orders())
    return materialize(build_features(build_monthly_panel(orders)), "seasonal")


@pytest.fixture(scope="module")
def shared_fits() -> Iterator[None]:
    """Cache boosted models across queries that fit the same models on identical training rows."""
    original_fit = Boosting.fit_together
    model_cache = {}

    def cached_fit(
        learner: Boosting, train_dfs: list[DataFrame], model_specs: list
    ) -> list:
        rows = tuple(tuple(sorted(train_df.collect())) for train_df in train_dfs)
        if (key := (learner, rows, tuple(model_specs))) not in model_cache:
            model_cache[key] = original_fit(learner, train_dfs, model_specs)
        return model_cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Boosting, "fit_together", cached_fit)
        yield
