"""Shared fixtures. Set TEST_DATA_DIR to the directory containing the sf0.001 and sf0.01 samples."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from leadyield.sources.warehouse import Warehouse
from tests.support.example import build_example_tables
from tests.support.odd_source import generate_edge_case_tables
from tests.support.sessions import (
    LARGE_DATA_SETTINGS,
    create_local_session,
    create_isolated_session,
)
from tests.support.tables import write_source

# Each Hypothesis example runs a Spark job, so use few examples with many values each.
settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_data_spark(spark: SparkSession) -> SparkSession:
    return create_isolated_session(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def sample_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def example_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("example"), **build_example_tables())


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("odd"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / f"mart_{uuid4().hex}"))
