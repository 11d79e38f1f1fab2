"""Descriptive statistics for numeric columns. Nulls are excluded per column."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.sql import quoted, sql_doubles
from statloom.operators.joins import join_groups
from statloom.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    quantile_columns,
    explode_quantiles,
)
from statloom.operators.ranking import top_k_per_group
from statloom.operators.reshape import (
    aggregate_per_column,
    unpivot_numeric,
    union_with_label,
)

# Percentiles reported by quantile_table.
SUMMARY_PERCENTILES = (0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100)

# Compare min and max, because floating-point error can give a constant column a nonzero variance.
_IS_NON_CONSTANT_SQL = "min({x}) < max({x})"


def summary_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, ``n_missing``, ``minimum``, ``maximum``, ``mean`` and ``sd`` per variable."""
    return aggregate_per_column(
        df,
        columns,
        by,
        n="count({x})",
        n_missing="count(*) - count({x})",
        minimum="min({x})",
        maximum="max({x})",
        mean="avg({x})",
        sd=f"stddev_samp({{x}}) * int({_IS_NON_CONSTANT_SQL})",
    )


def numeric_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`summary_stats` plus the exact ``q1``, ``median`` and ``q3``."""
    keys = [*by, "variable"]
    quartiles = quantile_columns(
        unpivot_numeric(df, columns, by), "value", QUARTILES, keys
    )
    joined = join_groups(
        summary_stats(df, columns, by), quartiles.drop("n"), keys, "left"
    )
    return joined.select(
        *keys, "n", "n_missing", "minimum", *QUARTILES, "maximum", "mean", "sd"
    )


def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute sums, dispersion, and sample skewness and excess kurtosis per column in one pass.

    Statistics that would require division by zero are null.
    """
    stats = aggregate_per_column(
        df,
        columns,
        by,
        n="count({x})",
        total="sum({x})",
        mean="avg({x})",
        raw_ss="sum({x} * {x})",
        centred_ss=f"var_pop({{x}}) * count({{x}}) * int({_IS_NON_CONSTANT_SQL})",
        variance=f"var_samp({{x}}) * int({_IS_NON_CONSTANT_SQL})",
        g1=f"if({_IS_NON_CONSTANT_SQL}, skewness({{x}}), NULL)",
        g2=f"if({_IS_NON_CONSTANT_SQL}, kurtosis({{x}}), NULL)",
    )
    # Spark returns population skewness and kurtosis, so apply the sample bias correction.
    return stats.selectExpr(
        "* EXCEPT (g1, g2)",
        "sqrt(variance) AS sd",
        "sqrt(try_divide(variance, n)) AS std_error",
        "try_divide(100 * sqrt(variance), mean) AS cv_percent",
        "try_divide(g1 * sqrt(n) * sqrt(n - 1), n - 2) AS skewness",
        "try_divide(((n + 1) * g2 + 6) * (n - 1), double(n - 2) * (n - 3)) AS kurtosis",
    )


def quantile_table(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's summary percentiles (averaged method), ``value_range`` and ``iqr``."""
    keys = [*by, "variable"]
    values = unpivot_numeric(df, columns, by)
    quantiles = exact_quantiles(
        values, "value", SUMMARY_PERCENTILES, keys, method="averaged"
    )

    def pctl(percent: int) -> Column:
        return F.col("quantiles")[SUMMARY_PERCENTILES.index(percent)]

    stats = quantiles.withColumns(
        {"value_range": pctl(100) - pctl(0), "iqr": pctl(75) - pctl(25)}
    )
    return explode_quantiles(stats, SUMMARY_PERCENTILES).select(
        *keys, "percent", "quantile", "value_range", "iqr"
    )


def normal_qq(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return normal Q-Q plot points: the sample and fitted normal quantile at each percentile."""
    keys = [*by, "variable"]
    percents = range(1, 100)
    quantiles = exact_quantiles(
        unpivot_numeric(df, columns, by), "value", percents, keys
    )
    normal_params = summary_stats(df, columns, by).select(*keys, "mean", "sd")
    z_scores = sql_doubles(NormalDist().inv_cdf(percent / 100) for percent in percents)
    points = explode_quantiles(join_groups(quantiles, normal_params, keys), percents)
    return points.withColumn(
        "z", F.expr(f"element_at({z_scores}, percent)")
    ).selectExpr(
        *map(quoted, keys),
        "percent",
        "z",
        "quantile AS sample_quantile",
        "mean + z * sd AS normal_quantile",
    )


def extreme_values(
    df: DataFrame, columns: Sequence[str], key: str, k: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` lowest and ``k`` highest values of each column.

    ``side`` is 'low' or 'high'. Ties are broken by ``key``.
    """

    def get_extremes(name: str) -> DataFrame:
        values = df.select(*by, key, F.col(name).cast("double").alias("value"))
        extremes_by_side = {
            side: top_k_per_group(
                values.filter("value IS NOT NULL"), by, [F.expr(order), key], k
            )
            for side, order in (("low", "value"), ("high", "-value"))
        }
        return union_with_label(extremes_by_side, "side")

    extremes = union_with_label(
        {name: get_extremes(name) for name in columns}, "variable"
    )
    return extremes.select(*by, "variable", "side", "place", key, "value")


def modes(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return each column's mode and its count. Ties resolve to the smallest value."""
    keys = [*by, "variable"]
    counts = (
        unpivot_numeric(df, columns, by)
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("n"))
    )
    most_frequent = top_k_per_group(counts, keys, [F.desc("n"), "value"], 1)
    return most_frequent.select(*keys, F.col("value").alias("mode"), "n")
