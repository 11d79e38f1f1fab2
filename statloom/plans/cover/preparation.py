"""Exploratory analysis and feature preparation for forest cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.aggregates import class_shares
from statloom.operators.encoding import FeatureEncoding, frequency_codes
from statloom.operators.reshape import drop_null_rows
from statloom.operators.splits import split_random, split_sizes
from statloom.plans.cover.tables import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    KEY,
    LABEL,
    TRAIN_FRACTION,
    load_cells,
)
from statloom.sources.store import TableStore


def cover_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each cover type to show class imbalance."""
    return class_shares(load_cells(spark, data_dir), LABEL)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a code to each wilderness area and soil type in descending order of frequency."""
    return frequency_codes(load_cells(spark, data_dir), CATEGORICAL_COLUMNS)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode cells with no null features: category codes for trees, one-hot for linear models."""
    cells = load_cells(spark, data_dir)
    encoding = FeatureEncoding.fit(cells, FEATURES, CATEGORICAL_COLUMNS)
    return drop_null_rows(cells, FEATURES).select(
        KEY,
        LABEL,
        F.array(*encoding.with_codes()).alias("features_tree"),
        encoding.with_indicators().alias("features_linear"),
    )


def random_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each cell to train or test by hashing its ID, and save the split sizes."""
    cells = split_random(load_cells(spark, data_dir).select(KEY), KEY, TRAIN_FRACTION)
    TableStore(spark, output_dir).replace("split_sizes", split_sizes(cells))
    return cells
