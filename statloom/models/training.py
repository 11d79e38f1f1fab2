"""Training data, encoded once and materialized in shared storage for reuse across fits."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.hashing import random_bucket
from statloom.operators.encoding import FeatureEncoding
from statloom.operators.ordering import order_statistics
from statloom.operators.reshape import unpivot_numeric
from statloom.runtime import CONCURRENT_JOBS, ROWS_PER_TASK, parallel_map, materialize

# Tree learners build and shuffle a histogram per node in every task, so per-task overhead is high.
# Target MIN_ROWS_PER_TASK rows per partition up to SMALL_TASKS partitions, then use larger ones.
MIN_ROWS_PER_TASK = 25_000
SMALL_TASKS = 64

# Default number of equal-frequency bins per numeric feature. Bin edges are the split candidates.
TREE_BINS = 32
# Up to this many distinct values, compute bin edges from value counts to avoid ranking the rows.
MAX_COUNTED_VALUES = 100_000

# Name of the feature vector column passed to Spark ML estimators.
FEATURES_COLUMN = "_features"


@dataclass(frozen=True)
class TrainingSet:
    """A dataset of ``size`` null-free rows with a unique ``key``, a ``target`` and encoded features."""

    rows: DataFrame
    size: int
    key: str
    target: str
    encoding: FeatureEncoding

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        key: str,
        target: str,
        features: Sequence[str],
        categories: Sequence[str] = (),
    ) -> TrainingSet:
        """Repartition and sort the rows by key, then fit the feature encoding.

        Spark ML samples per partition, so the partitioning must depend only on the data. This
        makes fits reproducible regardless of the input layout or the number of cores.
        """
        size = df.count()
        if size == 0:
            raise ValueError("there are no rows to train on")
        num_tasks = math.ceil(
            max(min(size / MIN_ROWS_PER_TASK, SMALL_TASKS), size / ROWS_PER_TASK)
        )
        selected_df = df.select(key, target, *features)
        train_df = materialize(
            selected_df.repartition(num_tasks, key).sortWithinPartitions(key)
        )
        return cls(
            train_df,
            size,
            key,
            target,
            FeatureEncoding.fit(train_df, features, categories),
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def fits_at_once(self) -> int:
        """The limit on concurrent fits. Each fit caches the data, so large datasets allow fewer."""
        capacity = (
            self.spark.sparkContext.defaultParallelism * ROWS_PER_TASK // self.size
        )
        return min(max(capacity, 1), CONCURRENT_JOBS)

    def run_fits(self, fit_fn: Callable, items: Iterable) -> list:
        """Call ``fit_fn`` on each item in parallel, limiting concurrency to bound memory use."""
        return parallel_map(self.spark, fit_fn, items, self.fits_at_once)

    def binned(self, bins: int) -> TrainingSet:
        """Return the training set with exact quantiles as bin edges for each numeric feature."""
        numeric_cols = [
            name for name in self.encoding.features if name not in self.encoding.levels
        ]
        if not numeric_cols:
            return self
        long_df = unpivot_numeric(self.rows, numeric_cols)
        quantiles = _quantiles_by_counting(long_df, bins) or _quantiles_by_ranking(
            long_df, bins
        )
        edges = {name: tuple(sorted(set(values))) for name, values in quantiles.items()}
        return replace(self, encoding=replace(self.encoding, edges=edges))

    def vectorized(self) -> TrainingSet:
        """Materialize a binned set's feature vectors, since every fit reads them several times."""
        return replace(self, rows=materialize(self.tree_rows()))

    def tree_rows(self) -> DataFrame:
        """Return the rows with a feature vector of bin indices and category codes."""
        has_vectors = FEATURES_COLUMN in self.rows.columns
        return (
            self.rows if has_vectors else with_tree_features(self.rows, self.encoding)
        )

    def fold(self, num_folds: int, seed: int) -> Column:
        """Return each row's zero-based cross-validation fold."""
        return random_bucket(num_folds, seed, self.key)

    def cross_validation(
        self, num_folds: int, seed: int
    ) -> dict[int, tuple[TrainingSet, DataFrame]]:
        """Return each fold's training set and validation rows, skipping it if either is empty."""
        fold_col = self.fold(num_folds, seed)
        df = self.rows
        return {
            fold_id: (
                replace(
                    self, rows=df.where(fold_col != fold_id), size=self.size - fold_size
                ),
                df.where(fold_col == fold_id),
            )
            for fold_id, fold_size in sorted(
                self.rows.groupBy(fold_col).count().collect()
            )
            if fold_size < self.size
        }

    def unordered_categories(self) -> dict[str, int]:
        """Return the cardinality of each categorical feature that trees can treat as unordered.

        Spark requires at least as many rows as levels for this. Smaller datasets fall back to
        ordinal splits on the category codes.
        """
        cardinalities = {
            name: len(levels) for name, levels in self.encoding.levels.items()
        }
        return {
            name: count
            for name, count in cardinalities.items()
            if 2 <= count <= self.size
        }

    def tree_input(self, label: Column) -> DataFrame:
        """Select the label and feature vector, with the metadata Spark's tree estimators expect."""
        unordered = self.unordered_categories()
        nominal_attrs = [
            {"idx": self.encoding.features.index(name), "num_vals": count}
            for name, count in unordered.items()
        ]
        ml_attr = {"num_attrs": len(self.encoding.features)}
        if nominal_attrs:
            ml_attr["attrs"] = {"nominal": nominal_attrs}
        features = F.col(FEATURES_COLUMN).alias(
            FEATURES_COLUMN, metadata={"ml_attr": ml_attr}
        )
        return self.tree_rows().select(label, features)

    @property
    def tree_bins(self) -> int:
        """The maximum number of bins or levels across all features, with a minimum of 2."""
        bin_counts = (len(edges) + 1 for edges in self.encoding.edges.values())
        return max([2, *bin_counts, *map(len, self.encoding.levels.values())])


def with_tree_features(df: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Add a feature vector of bin indices and category codes.

    Trees can only route known values, so nulls are imputed with 0 and unseen levels are mapped to
    the most frequent level.
    """
    aliases = {name: f"_feature{index}" for index, name in enumerate(encoding.features)}
    encoded = df.withColumns(
        dict(zip(aliases.values(), map(F.zeroifnull, encoding.with_codes())))
    )
    if encoding.edges:
        encoded = Bucketizer(
            splitsArray=[
                [-math.inf, *edges, math.inf] for edges in encoding.edges.values()
            ],
            inputCols=[aliases[name] for name in encoding.edges],
            outputCols=[f"{aliases[name]}_bin" for name in encoding.edges],
        ).transform(encoded)
    feature_exprs = (
        (
            f"{aliases[name]}_bin"
            if name in encoding.edges
            else f"greatest({aliases[name]}, 0)"
        )
        for name in aliases
    )
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    return encoded.select(*df.columns, vector.alias(FEATURES_COLUMN))


def class_index(target: str, classes: Sequence) -> Column:
    """Return each label's zero-based index in ``classes``, as Spark's classifiers expect."""
    return (F.array_position(F.lit(list(classes)), F.col(target)) - 1).cast("double")


def most_probable_class(probability: Column, classes: Sequence) -> Column:
    """Return the class with the highest probability. Ties go to the first class."""
    position = F.array_position(probability, F.array_max(probability))
    return F.get(F.lit(list(classes)), (position - 1).cast("int"))


def _quantiles_by_ranking(df: DataFrame, bins: int) -> dict[str, list[float]]:
    """Rank ``value`` within each ``variable`` to find the lower edge of every bin but the first."""
    ranks = f"transform(sequence(1, {bins - 1}), i -> n * i div {bins} + 1)"
    quantiles_df = order_statistics(df, "value", ranks, ["variable"])
    return {row.variable: list(row.at_rank.values()) for row in quantiles_df.collect()}


def _quantiles_by_counting(df: DataFrame, bins: int) -> dict[str, list[float]] | None:
    """Compute the same edges as :func:`_quantiles_by_ranking` in two passes instead of four.

    Return None if there are too many distinct values.
    """
    (cardinality,) = df.selectExpr(
        "approx_count_distinct(xxhash64(variable, value), 0.1)"
    ).first()
    if cardinality > MAX_COUNTED_VALUES:
        return None
    counts = (
        df.groupBy("variable", "value").count().limit(MAX_COUNTED_VALUES + 1).toArrow()
    )
    if counts.num_rows > MAX_COUNTED_VALUES:
        return None
    quantiles = {}
    for name, group in counts.sort_by("value").to_pandas().groupby("variable"):
        cum_counts = group["count"].to_numpy().cumsum()
        ranks = cum_counts[-1] * np.arange(1, bins) // bins + 1
        quantiles[name] = (
            group["value"].to_numpy()[np.searchsorted(cum_counts, ranks)].tolist()
        )
    return quantiles
