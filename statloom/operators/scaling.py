"""Rescaling numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.reshape import aggregate_per_column


def min_max_scale(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame | None = None,
    constant: float | None = None,
) -> DataFrame:
    """Scale each column to ``(x - min) / (max - min)``, preserving nulls.

    The min and max are computed from ``fit_on``, which defaults to ``df``. If they are equal, the
    column's non-null values are set to ``constant``.
    """
    fit_df = df if fit_on is None else fit_on
    bounds = aggregate_per_column(
        fit_df, columns, [], lowest="min({x})", highest="max({x})"
    )
    scaled_cols = {}
    for name, min_value, max_value in bounds.collect():
        if min_value == max_value:
            scaled_cols[name] = F.when(
                F.col(name).isNotNull(), F.lit(constant).cast("double")
            )
        else:
            scaled_cols[name] = (F.col(name) - min_value) / (max_value - min_value)
    return df.withColumns(scaled_cols)
