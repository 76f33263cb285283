"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from tests.odd_tables import TABLE_GENERATORS, write_edge_case_tables
from tests.support import add_parquet_file, data_folder, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in TABLE_GENERATORS:
        add_parquet_file(data_dir, spec, [])
    return str(data_dir)
