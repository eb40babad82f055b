"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from skillboard.jobs.warehouse import Warehouse
from skillboard.operators import joins, ranking
from skillboard.plans import listings
from skillboard.session import build_session
from tests.support.odd_data import generate_edge_case_tables
from tests.support.rows import write_inputs
from tests.support.spark import get_physical_plan, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Results must not depend on the time zone, so the tests use one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Root directory of the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Realistic input tables."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def larger_sample_dir(samples) -> str:
    """Realistic input tables with enough players to evaluate estimates and models."""
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case tables with nulls, ties, duplicates, malformed values and nickname skew."""
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 4)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 8)
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 3)
    monkeypatch.setattr(listings, "PAGES_PER_BLOCK", 2)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Parametrize over the sample and edge-case tables; the latter use large-data code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every checkpoint and table write during the test."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
