"""Shared fixtures for the Spark session and raw test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrameWriter

from slotwise.session import build_session
from tests.building import write_source
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_source() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sql_settings(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def fit_lengths(monkeypatch) -> list[int]:
    """Record the tree count (``maxIter``) of every ``GBTRegressor.fit`` call during a test."""
    tree_counts, original_fit = [], GBTRegressor.fit

    def fit_spy(estimator: GBTRegressor, df):
        tree_counts.append(estimator.getMaxIter())
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    return tree_counts


@pytest.fixture
def delivery_shuffles(monkeypatch) -> list[int]:
    """Record the shuffle count of each write in a test that reads stored or staged delivery rows."""
    shuffle_counts = []

    def make_write_spy(original_write):
        def write_spy(writer: DataFrameWriter, *args, **kwargs):
            df = writer._df
            if any("/campaign_delivery/" in path for path in df.inputFiles()):
                plan = df._jdf.queryExecution().executedPlan().toString()
                shuffle_counts.append(plan.count("Exchange"))
            return original_write(writer, *args, **kwargs)

        return write_spy

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_write_spy(getattr(DataFrameWriter, name))
        )
    return shuffle_counts


def _sample_data_path(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))
