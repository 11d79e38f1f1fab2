"""The six studies, as queries over a directory of Parquet tables and as end-to-end jobs.

Every query takes a SparkSession and a data directory and returns a DataFrame. Queries that write
output also take an ``output_dir``, which defaults to a new shared directory. Queries expressible in
plain SQL have a reference SQL file of the same name next to their module, and the tests compare the
two results.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
