"""Top-k selection and ranking of small result sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group, with their rank in ``place``. Ties add no extra rows.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most
    ``k`` rows per task. With no grouping keys there is no full sort, and ``order_by`` must be
    ascending.
    """
    if not by:
        return with_rank(df.orderBy(*order_by).limit(k), order_by)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def with_rank(
    df: DataFrame, order_by: Sequence[str | Column], rank_col: str = "place"
) -> DataFrame:
    """Add a 1-based row number to a small DataFrame, sorted ascending by ``order_by``.

    Intended for results whose size is bounded by the query, such as one row per model or column.
    Use :func:`statloom.operators.ordering.number_rows` for anything that grows with the data.
    """
    entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*df.columns).alias("row")
    )
    sorted_entries = df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_entries.select(F.posexplode("entries")).select(
        "col.row.*", (F.col("pos") + 1).alias(rank_col)
    )
