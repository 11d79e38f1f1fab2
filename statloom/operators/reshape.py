"""Reshaping DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.sql import quoted, sql_string


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that labels each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` into rows of ``variable`` and ``value``, dropping null values."""
    entries = ", ".join(
        f"{sql_string(name)}, double({quoted(name)})" for name in columns
    )
    stack_sql = f"stack({len(columns)}, {entries}) AS (variable, value)"
    return df.selectExpr(*map(quoted, keep), stack_sql).filter("value IS NOT NULL")


def summarize(df: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``by`` and compute the named SQL ``aggregates``."""
    agg_exprs = (F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    return df.groupBy(*by).agg(*agg_exprs)


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute the same SQL ``aggregates`` for several numeric columns in one pass.

    ``{x}`` is the column placeholder. The result has one row per group and ``variable``, even when
    a column is entirely null.
    """
    agg_template = ", ".join(
        f"{sql} AS {quoted(name)}" for name, sql in aggregates.items()
    )
    entries = ", ".join(
        f"struct({sql_string(name)} AS variable, {agg_template.format(x=f'double({quoted(name)})')})"
        for name in columns
    )
    return summarize(df, by, _all=f"array({entries})").selectExpr(
        *map(quoted, by), "inline(_all)"
    )


def pivot_sums(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    levels: Mapping[str, object],
    value_col: str,
) -> DataFrame:
    """Pivot and sum ``value_col`` per group. ``levels`` maps output column names to pivot values.

    Cells with no values are null. Conditional sums need one shuffle where ``pivot`` needs two.
    """
    sum_exprs = [
        F.sum(F.when(F.col(pivot_col) == level, F.col(value_col))).alias(name)
        for name, level in levels.items()
    ]
    return df.groupBy(*by).agg(*sum_exprs)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, an unknown name raises ``ValueError``."""
    unknown_cols = [name for name in columns if name not in df.columns]
    if unknown_cols:
        raise ValueError(f"cannot drop unknown columns: {', '.join(unknown_cols)}")
    return df.drop(*columns)


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with any null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(all_not_null(columns))
