"""Grouped means and counts. All use partial (map-side) aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from statloom.functions.numbers import (
    rounded_quotient,
    rounded_fraction,
    to_fixed_decimal,
)
from statloom.functions.sql import quoted


def strict_mean(column: str) -> Column:
    """Return the group mean, or null if any value in the group is null."""
    return F.when(F.count(column) == F.count("*"), F.avg(column))


def decimal_mean(column: str, precision: int = 15, digits: int = 2) -> Column:
    """Return the group mean using exact decimal arithmetic, so it is independent of row order.

    Values are cast to six decimal places and halves are rounded away from zero. The mean is null
    if there are no non-null values or it overflows ``decimal(precision, digits)``.
    """
    col_sql = quoted(column)
    in_range = F.expr(to_fixed_decimal(f"max(abs({col_sql}))")).isNotNull()
    mean = rounded_quotient(
        f"try_sum({to_fixed_decimal(col_sql)})", f"count({col_sql})", digits
    )
    return F.when(in_range, mean).try_cast(f"decimal({precision},{digits})")


def class_means(df: DataFrame, category: str, measure: str) -> DataFrame:
    """Return the row count and ``mean`` of ``measure`` per category ``level``, plus a total row.

    Rows with a null category are excluded, including from the total. The total is rolled up from
    the per-level aggregates, so each input row is aggregated only once.
    """
    level_stats_df = (
        df.filter(F.col(category).isNotNull())
        .groupBy(F.col(category).alias("level"))
        .agg(
            F.count("*").alias("rows"),
            F.count(measure).alias("values"),
            F.sum(F.col(measure).cast("double")).alias("total"),
        )
    )
    rollup_df = level_stats_df.rollup("level").agg(
        F.sum("rows").alias("n_rows"),
        F.try_divide(F.sum("total"), F.sum("values")).alias("mean"),
    )
    return rollup_df.select(
        F.col("level").isNull().alias("is_total"), "level", "n_rows", "mean"
    )


def frequency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` of each non-null value in ``columns`` in a single pass.

    Numeric values are returned in ``number_level`` and all others in ``text_level``.
    """

    def to_struct(name: str) -> Column:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        number, text = (
            (F.col(name), F.lit(None)) if is_numeric else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("variable"),
            number.cast("double").alias("number_level"),
            text.cast("string").alias("text_level"),
        )

    return (
        df.select(F.inline(F.array(*map(to_struct, columns))))
        .filter(F.col("number_level").isNotNull() | F.col("text_level").isNotNull())
        .groupBy("variable", "number_level", "text_level")
        .agg(F.count("*").alias("n"))
    )


def frequencies_with_mode(df: DataFrame, column: str) -> DataFrame:
    """Count each non-null value as ``n``. ``is_mode`` flags the mode (lowest value on ties)."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n"))
    )
    mode = counts_df.orderBy(F.desc("n"), column).limit(1).select(column).scalar()
    return counts_df.withColumn("is_mode", F.col(column) == mode)


def class_shares(df: DataFrame, column: str, digits: int = 4) -> DataFrame:
    """Return the count and rounded share of rows for each value of ``column``, including null."""
    counts_df = df.groupBy(column).agg(F.count("*").alias("n"))
    with_total_df = counts_df.withColumn("total", counts_df.agg(F.sum("n")).scalar())
    return with_total_df.withColumn("share", rounded_fraction("n", "total", digits))


def latest_per_key(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``precedence`` (nulls rank lowest).

    This uses a max aggregate, so the result is unaffected by row order, batching or duplicates.
    """
    other_cols = [name for name in df.columns if name not in (*key, *precedence)]
    latest_df = df.groupBy(*key).agg(
        F.max(F.struct(*precedence, *other_cols)).alias("_latest")
    )
    return latest_df.select(*key, "_latest.*").select(*df.columns)
