"""Profiling, feature encoding and train/test splitting for member data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.encoding import FeatureEncoding
from statloom.operators.profiling import profile
from statloom.operators.splits import split_exact
from statloom.plans.insurance.tables import (
    CATEGORICAL_COLUMNS,
    KEY,
    NUMERIC_COLUMNS,
    PREDICTORS,
    TARGET,
    TRAIN_FRACTION,
    load_members,
    filter_valid_members,
)


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the member columns with quartiles, means, level counts and null counts."""
    return profile(load_members(spark, data_dir), NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid member for regression as 1-based category codes and a feature array.

    Levels are sorted alphabetically, and the first in each column is the reference level.
    """
    members = filter_valid_members(load_members(spark, data_dir))
    encoding = FeatureEncoding.fit(
        members, PREDICTORS, CATEGORICAL_COLUMNS, order="alphabet"
    )
    codes = (
        (encoding.code(name) + 1).alias(f"{name}_code") for name in CATEGORICAL_COLUMNS
    )
    return members.select(
        KEY, TARGET, *codes, encoding.with_indicators(drop_first=True).alias("features")
    )


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of all members, with exactly 70% in the training set."""
    return split_exact(load_members(spark, data_dir).select(KEY), KEY, TRAIN_FRACTION)
