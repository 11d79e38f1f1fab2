"""Tests that every query with reference SQL matches DuckDB and has a scalable physical plan."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from pathlib import Path

import pytest

from statloom import plans
from tests.support import assert_same_rows, connect, physical_plan


def queries_with_sql() -> list:
    module_names = (
        module.name
        for module in pkgutil.walk_packages(plans.__path__, "statloom.plans.")
    )
    return [
        function
        for name in module_names
        for _, function in inspect.getmembers(
            importlib.import_module(name), inspect.isfunction
        )
        if function.__module__ == name and plans.get_reference_sql(function)
    ]


def test_every_sql_file_has_matching_query():
    sql_names = sorted(path.stem for path in Path(plans.__path__[0]).rglob("*.sql"))
    assert sql_names == sorted(query.__name__ for query in queries_with_sql())


@pytest.mark.parametrize("query", queries_with_sql(), ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_dir, small_pieces, query):
    result = query(spark, awkward_dir)
    conn = connect(awkward_dir)
    expected = conn.sql(plans.get_reference_sql(query))
    assert result.columns == list(expected.columns)
    assert_same_rows(result, expected.fetchall())

    plan = physical_plan(result)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition", plan)
