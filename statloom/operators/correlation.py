"""Pearson correlation and simple linear regression."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.probability import student_p_value
from statloom.functions.sql import quoted
from statloom.operators.ordering import descending_sort_key
from statloom.operators.ranking import with_rank
from statloom.operators.reshape import drop_null_rows, summarize
from statloom.sources.tables import literal_table

# Correlations that agree to this many decimals are tied; later digits depend on summation order.
_TIE_BREAK_DECIMALS = 12


def trend_lines(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group, using rows where both are non-null.

    Returns ``n``, ``r``, ``r2``, ``slope``, ``intercept``, ``min_x``, ``max_x`` and ``mean_y``.
    If ``x`` is constant, ``r``, ``r2``, ``slope`` and ``intercept`` are null. If only ``y`` is
    constant, the slope is 0 and ``r`` is null. Constant columns are detected by comparing min and
    max, because floating-point error can leave their variance slightly above zero.
    """
    points = drop_null_rows(df, [x, y])
    x, y = quoted(x), quoted(y)
    x_varies = f"min({x}) < max({x})"
    y_varies = f"min({y}) < max({y})"
    stats = summarize(
        points,
        by,
        n="count(*)",
        min_x=f"min({x})",
        max_x=f"max({x})",
        mean_x=f"avg({x})",
        mean_y=f"if({y_varies}, avg({y}), min({y}))",
        var_x=f"var_pop({x}) * int({x_varies})",
        var_y=f"var_pop({y}) * int({y_varies})",
        covariance=f"if({y_varies}, covar_pop({x}, {y}), 0)",
    )
    r = "try_divide(covariance, greatest(sqrt(var_x) * sqrt(var_y), abs(covariance)))"
    return stats.selectExpr(
        *map(quoted, by),
        "n",
        f"if(var_x > 0, {r}, NULL) AS r",
        f"if(var_x > 0, pow({r}, 2), NULL) AS r2",
        "try_divide(covariance, var_x) AS slope",
        "mean_y - try_divide(covariance, var_x) * mean_x AS intercept",
        "min_x",
        "max_x",
        "mean_y",
    )


def rank_correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Rank columns by their absolute correlation with ``target``.

    Returns ``n``, ``r``, ``p_value`` and the rank ``place`` for each column. Nulls are dropped
    pairwise. Undefined correlations rank last, and ties are broken by column name.
    """
    corr_df = _pairwise_correlations(df, [(name, target) for name in columns]).drop(
        "other"
    )
    scored = corr_df.withColumn("_strength", F.round(F.abs("r"), _TIE_BREAK_DECIMALS))
    return with_rank(scored, [descending_sort_key("_strength"), "variable"]).drop(
        "_strength"
    )


def rank_by_correlation(
    df: DataFrame, columns: Sequence[str], target: str
) -> list[str]:
    """Return the column names sorted by descending absolute correlation with ``target``."""
    ranked = (
        rank_correlations(df, columns, target).select("place", "variable").collect()
    )
    return [row.variable for row in sorted(ranked)]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, ``r`` and ``p_value`` for each unordered (``variable``, ``other``) pair."""
    return _pairwise_correlations(df, list(combinations(columns, 2)))


def _pairwise_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute correlations in a single scan, returning one row per column pair."""
    stack_args = ", ".join(
        f"{index}, double({quoted(x)}), double({quoted(y)})"
        for index, (x, y) in enumerate(pairs)
    )
    stacked = df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
    pair_names = literal_table(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, variable string, other string",
    )
    fits = trend_lines(stacked, "x", "y", ["pair"])
    joined = pair_names.join(F.broadcast(fits), "pair", "left").fillna({"n": 0})
    t = "if(abs(r) = 1, double('inf'), r * sqrt((n - 2) / (1 - r * r)))"
    result = joined.withColumn("t", F.expr(t)).withColumn(
        "p_value", student_p_value("t", "n - 2")
    )
    return result.select("variable", "other", "n", "r", "p_value")
