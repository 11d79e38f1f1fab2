"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from statloom.operators import ordering
from statloom.session import get_or_create_session
from statloom.sources.tables import literal_table
from tests.awkward import write_edge_case_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # This fixture reruns for each test directory that imports it, but reuses the same session.
    temp_dir = tmp_path_factory.getbasetemp()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to the smallest dataset with added nulls, duplicates, hot keys and edge-case strings."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(get_data_dir("sf0.001"), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a dataset large enough to evaluate a model on held-out rows."""
    return get_data_dir("sf0.01")


@pytest.fixture
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: literal_table(spark, rows, schema)


@pytest.fixture
def small_pieces(monkeypatch):
    """Force groups of only a few dozen rows to be partitioned like those of a large table."""
    monkeypatch.setattr(ordering, "MAX_SAMPLE_SHARE", 1.0)
