"""Deterministic train/test splits. Each adds a ``split`` column containing 'train' or 'test'.

Assignment depends only on a unique row key, never on how the rows are stored or partitioned.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.hashing import seeded_digest
from statloom.operators.ordering import number_rows, order_statistics

TRAIN, TEST = "train", "test"


def split_random(df: DataFrame, key: str, fraction: float, seed: int = 1) -> DataFrame:
    """Assign each row independently to the training set with probability ``fraction``."""
    key_hash = F.conv(F.substring(seeded_digest(key, seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return _with_split_column(df, key_hash < math.ceil(_to_fraction(fraction) * 2**32))


def split_exact(df: DataFrame, key: str, fraction: float, seed: int = 1) -> DataFrame:
    """Randomly assign exactly ``floor(n * fraction)`` rows to the training set."""
    return _split_at_rank(df, seeded_digest(key, seed), fraction)


def split_ordered(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Assign the ``floor(n * fraction)`` rows with the lowest keys to the training set."""
    return _split_at_rank(df, F.col(key), fraction)


def split_by_position(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Split like :func:`split_ordered` and add each row's 1-based ``position``."""
    is_train = F.expr(f"position <= {_train_size_sql(df.count(), fraction)}")
    return _with_split_column(number_rows(df, [key], "position"), is_train)


def train_and_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a DataFrame that has a ``split`` column."""
    return df.filter(F.col("split") == TRAIN), df.filter(F.col("split") == TEST)


def split_sizes(df: DataFrame) -> DataFrame:
    """Return the row count ``n`` of each split, including empty splits."""
    counts = df.agg(
        *(F.count_if(F.col("split") == name).alias(name) for name in (TRAIN, TEST))
    )
    return counts.unpivot([], [TRAIN, TEST], "split", "n")


def _split_at_rank(df: DataFrame, sort_key: Column, fraction: float) -> DataFrame:
    """Split rows using the last training row's ``sort_key`` value as the cutoff.

    This avoids sorting or shuffling the full rows.
    """
    rank = f"array({_train_size_sql('n', fraction)})"
    order_stats = order_statistics(
        df.select(sort_key.alias("place")), "place", rank
    ).collect()
    if not order_stats:
        return _with_split_column(df, F.lit(False))
    (cutoff,) = order_stats[0].at_rank.values()
    return _with_split_column(df, sort_key <= cutoff)


def _with_split_column(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))


def _to_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError("the training fraction must lie between 0 and 1")
    return Fraction(fraction).limit_denominator(10_000)


def _train_size_sql(n: str | int, fraction: float) -> str:
    ratio = _to_fraction(fraction)
    return f"bigint({n}) * {ratio.numerator} div {ratio.denominator}"
