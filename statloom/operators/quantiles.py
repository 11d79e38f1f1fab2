"""Exact and approximate quantiles.

Spark's ``percentile`` holds all values of a group in one task's memory. The exact quantiles here
use distributed rank selection instead, so they scale to groups of any size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.sql import quoted
from statloom.operators.ordering import order_statistics

QUARTILES = {"q1": 25, "median": 50, "q3": 75}

# SQL templates for the quantile share / whole of n values: (lower rank, upper rank, upper weight).
_METHODS = {
    "interpolated": (
        "(n - 1) * share div {whole} + 1",
        "least((n - 1) * share div {whole} + 2, n)",
        "(n - 1) * share % {whole} / {whole}",
    ),
    "averaged": (
        "greatest((n * share + {whole} - 1) div {whole}, 1)",
        "least(n * share div {whole} + 1, n)",
        "0.5D",
    ),
}


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[float],
    by: Sequence[str] = (),
    method: str = "interpolated",
) -> DataFrame:
    """Compute the count ``n`` and a ``quantiles`` array for each group with a non-null value.

    'interpolated' interpolates linearly at rank ``1 + p(n - 1)``. 'averaged' takes the value at
    rank ``ceil(np)``, or the mean of two adjacent values when ``np`` is an integer. These are types
    7 and 2 of Hyndman and Fan (1996). Ranks use integer arithmetic to avoid rounding errors.
    """
    if method not in _METHODS:
        raise ValueError(f"method must be one of {', '.join(_METHODS)}")
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError("percents must lie between 0 and 100")
    fractions = [
        Fraction(percent).limit_denominator(1000) / 100 for percent in percents
    ]
    denominator = math.lcm(*(fraction.denominator for fraction in fractions))
    numerators = (
        f"array({', '.join(str(fraction * denominator) for fraction in fractions)})"
    )
    lower, upper, weight = (
        formula.format(whole=denominator) for formula in _METHODS[method]
    )

    ranks = f"flatten(transform({numerators}, share -> array({lower}, {upper})))"
    order_stats = order_statistics(
        df.withColumn(value_col, F.col(value_col).cast("double")), value_col, ranks, by
    )
    a, b = f"at_rank[{lower}]", f"at_rank[{upper}]"
    quantile = f"if({weight} = 0 OR {a} = {b}, {a}, {a} + {weight} * ({b} - {a}))"
    return order_stats.selectExpr(
        *map(quoted, by),
        "n",
        f"transform({numerators}, share -> {quantile}) AS quantiles",
    )


def quantile_columns(
    df: DataFrame,
    value_col: str,
    percents: Mapping[str, float],
    by: Sequence[str] = (),
    method: str = "interpolated",
) -> DataFrame:
    """Return :func:`exact_quantiles` in wide format: ``n`` and one column per ``percents`` key."""
    quantiles_df = exact_quantiles(df, value_col, list(percents.values()), by, method)
    columns = (f"quantiles[{i}] AS {quoted(name)}" for i, name in enumerate(percents))
    return quantiles_df.selectExpr(*map(quoted, by), "n", *columns)


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in a single pass using mergeable sketches.

    Each quantile is a value of the group whose rank is off by at most ``rank_error * n``.
    """
    # Merging many sketches can exceed their nominal error, so request four times the accuracy.
    sketch = F.percentile_approx(
        value_col, [p / 100 for p in percents], math.ceil(4 / rank_error)
    )
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*by).agg(
        F.count("*").alias("n"), sketch.alias("quantiles")
    )


def explode_quantiles(df: DataFrame, percents: Sequence[float]) -> DataFrame:
    """Explode the ``quantiles`` array into rows of ``percent`` and ``quantile``."""
    pairs = f"arrays_zip(array({', '.join(map(str, percents))}), quantiles)"
    return df.selectExpr("*", f"inline({pairs}) AS (percent, quantile)").drop(
        "quantiles"
    )
