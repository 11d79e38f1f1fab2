"""Shared test helpers for locating data, querying DuckDB and comparing rows."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB against the tables in ``data_dir`` and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    """Read an entire table into pandas for brute-force checks."""
    return pd.read_parquet(Path(data_dir) / f"{table}.parquet")


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, within a floating-point tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    got, want = (sorted(map(tuple, side), key=_sort_key) for side in (rows, expected))
    assert len(got) == len(want), f"{len(got)} rows instead of {len(want)}"
    for actual_row, expected_row in zip(got, want):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the simple and formatted ``explain`` output, including full scan details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
        df.explain("formatted")
    return output.getvalue()


def student_t_p_value(t: float, dof: int) -> float:
    """Compute the two-sided Student's t p-value by numerically integrating the density."""
    x = np.linspace(0, min(abs(t), 1e4 if dof < 30 else 50), 400_001)
    log_scale = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    density = np.exp(log_scale - (dof + 1) / 2 * np.log1p(x * x / dof))
    return max(1 - 2 * float(np.trapezoid(density, x)) / math.sqrt(dof * math.pi), 0.0)


def _values_match(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> list:
    """Build a sort key with exact values first, so rounding errors rarely affect the order."""
    exact = [
        str(value) for value in row if not isinstance(value, (float, list, type(None)))
    ]
    inexact = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)
        for value in row
    ]
    return [exact, inexact]
