"""Helpers for rendering SQL identifiers and literals.

Longer formulas in this package are written as SQL expressions. They stay close to mathematical
notation and take a single JVM call, where the Column API would make a dozen per operator.
"""

from __future__ import annotations

import re
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Render ``text`` as a string expression that is equivalent in Spark and standard SQL.

    Spark treats a backslash as an escape and ``${...}`` as a variable, so both are escaped with
    ``chr()``.
    """
    literal = "'" + text.replace("'", "''") + "'"
    escaped = re.sub(
        r"\\|\$(?=\{)", lambda match: f"' || chr({ord(match[0])}) || '", literal
    )
    return literal if escaped == literal else f"({escaped})"


def sql_double(value: float | None) -> str:
    """Render ``value`` as a SQL double without losing precision; ``None`` becomes null."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def sql_doubles(values: Iterable[float]) -> str:
    """Render ``values`` as a SQL array of doubles."""
    return f"CAST(array({', '.join(map(sql_double, values))}) AS array<double>)"
