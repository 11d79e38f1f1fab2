"""Random forest regression and feature importance (Breiman 2001)."""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.hashing import random_bucket, random_uniform
from statloom.models.pooled_forest import PooledGrowthConfig
from statloom.models.training import (
    FEATURES_COLUMN,
    TREE_BINS,
    TrainingSet,
    with_tree_features,
)
from statloom.models.tree_nodes import forest_from_nodes, forest_nodes, save_model
from statloom.operators.encoding import FeatureEncoding
from statloom.operators.joins import join_aggregates
from statloom.operators.metrics import mean_squared_error
from statloom.operators.ordering import descending_sort_key
from statloom.operators.ranking import with_rank
from statloom.operators.reshape import union_all
from statloom.runtime import parallel_map, materialize, num_tasks_for_rows
from statloom.sources.store import TableStore
from statloom.sources.tables import literal_table

TREES_PER_SUBFOREST = 64

# Feature values are permuted within random buckets of about this many rows.
_SHUFFLE_GROUP_ROWS = 256


@dataclass(frozen=True)
class Forest:
    """An ensemble of independently fitted subforests (``groves``) and their feature encoding."""

    groves: tuple[RandomForestRegressionModel, ...]
    encoding: FeatureEncoding

    def score(self, df: DataFrame) -> DataFrame:
        """Add the mean tree prediction as ``predicted``. Input rows must not contain nulls.

        Predictions depend only on bins and category levels, so each distinct combination is
        scored once.
        """
        features_df = with_tree_features(df, self.encoding)
        if df.isStreaming:
            return self._through_trees(features_df, df.columns)
        bins = {
            f"_bin{i}": F.col("_bins")[i] for i in range(len(self.encoding.features))
        }
        features_df = features_df.withColumn(
            "_bins", vector_to_array(F.col(FEATURES_COLUMN))
        ).withColumns(bins)
        distinct_df = materialize(features_df.select(*bins).distinct())
        repartitioned_df = distinct_df.repartition(
            num_tasks_for_rows(df.sparkSession, distinct_df.count())
        )
        vectors_df = repartitioned_df.withColumn(
            FEATURES_COLUMN, array_to_vector(F.array(*bins))
        )
        scores_df = self._through_trees(vectors_df, list(bins))
        scores_df = scores_df.withColumnRenamed("predicted", "_score")
        joined_df = join_aggregates(
            features_df.select(*df.columns, *bins), scores_df, list(bins), "left"
        )
        return joined_df.select(*df.columns, F.col("_score").alias("predicted"))

    def save(self, store: TableStore, name: str) -> None:
        """Save the subforests and encoding. The metadata table referencing them is written last."""
        model_dirs = parallel_map(
            store.spark, partial(save_model, store, name), self.groves
        )
        store.replace(
            name,
            self.encoding.to_table(store.spark).withColumn("groves", F.lit(model_dirs)),
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> Forest:
        """Load a forest written by :meth:`save`."""
        metadata_df = store.read(name)
        model_dirs = [
            f"{store.root}/{model_dir}" for model_dir in metadata_df.first().groves
        ]
        subforests = parallel_map(
            store.spark, RandomForestRegressionModel.load, model_dirs
        )
        return cls(tuple(subforests), FeatureEncoding.from_table(metadata_df))

    def _through_trees(self, rows: DataFrame, kept: list[str]) -> DataFrame:
        for model in self.groves:
            rows = model.transform(rows)
        tree_counts = {
            model.getPredictionCol(): model.getNumTrees for model in self.groves
        }
        sum_sql = " + ".join(
            f"{column} * {count}" for column, count in tree_counts.items()
        )
        return rows.select(
            *kept, F.expr(f"({sum_sql}) / {sum(tree_counts.values())} AS predicted")
        )


def fit_forest(
    training: TrainingSet,
    trees: int = 500,
    max_depth: int = 7,
    min_leaf_rows: int = 5,
    seed: int = 1,
    bins: int = TREE_BINS,
) -> Forest:
    """Fit bootstrapped squared-error trees, considering a third of the features at each split.

    Numeric features are split at the boundaries of their ``bins``. Spark stores a bootstrap weight
    per row and tree, and a histogram per active node. Training in subforests keeps both small and
    is about twice as fast.

    Spark's estimator still processes every row for every tree and level, so large datasets with a
    bounded number of bin combinations are pre-aggregated; see :mod:`statloom.models.pooled_forest`.
    That implementation follows the same rules but uses different random draws.
    """
    training = training.binned(bins).vectorized()
    num_features = len(training.encoding.features)
    subset_size = max(num_features // 3, 1)
    config = PooledGrowthConfig.of(
        training, trees, subset_size, max_depth, min_leaf_rows, seed
    )
    if (pooled := config.pool(training)) is not None:
        params = {
            "featuresCol": FEATURES_COLUMN,
            "predictionCol": "_grove0",
            "maxDepth": max_depth,
        }
        model = forest_from_nodes(config.grow(pooled), trees, num_features, **params)
        return Forest((model,), training.encoding)
    train_df = training.tree_input(F.col(training.target).cast("double").alias("label"))

    def fit_subforest(first_tree: int) -> RandomForestRegressionModel:
        estimator = RandomForestRegressor(
            numTrees=min(TREES_PER_SUBFOREST, trees - first_tree),
            featureSubsetStrategy=str(subset_size),
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_rows,
            maxBins=training.tree_bins,
            cacheNodeIds=True,
            seed=random.Random(f"{seed}:{first_tree}").getrandbits(31),
            featuresCol=FEATURES_COLUMN,
            predictionCol=f"_grove{first_tree}",
        )
        return estimator.fit(train_df)

    subforests = training.run_fits(fit_subforest, range(0, trees, TREES_PER_SUBFOREST))
    return Forest(tuple(subforests), training.encoding)


def forest_importance(
    forest: Forest, holdout_df: DataFrame, key: str, target: str, seed: int = 1
) -> DataFrame:
    """Rank features by impurity-based and permutation importance.

    ``impurity_share`` is a feature's fraction of the total squared-error reduction from all splits.
    ``mse_increase`` is the increase in MSE on ``holdout_df`` when that feature is permuted.
    """
    spark = holdout_df.sparkSession
    features = forest.encoding.features
    errors = _permutation_errors(forest, holdout_df, key, target, seed)
    rows = [
        (name, importance, errors[name] - errors[None] if errors else None)
        for name, importance in zip(features, _impurity_importances(spark, forest))
    ]
    report_df = literal_table(
        spark, rows, "predictor string, impurity_share double, mse_increase double"
    )
    report_df = with_rank(
        report_df,
        [descending_sort_key("impurity_share"), "predictor"],
        "impurity_place",
    )
    return with_rank(
        report_df, [descending_sort_key("mse_increase"), "predictor"], "shuffle_place"
    )


def _impurity_importances(spark: SparkSession, forest: Forest) -> list[float]:
    """Return each feature's fraction of the total impurity decrease.

    This differs from Spark's built-in importance, which weights all trees equally.
    """
    node_dfs = parallel_map(
        spark, lambda model: forest_nodes(spark, model), forest.groves
    )
    splits_df = union_all(node_dfs).filter("leftChild >= 0")
    gains_df = splits_df.groupBy("split.featureIndex").agg(
        F.expr("sum(gain * rawCount)")
    )
    gain_by_feature = dict(gains_df.collect())
    total_gain = sum(gain_by_feature.values()) or 1.0
    return [
        gain_by_feature.get(i, 0.0) / total_gain
        for i in range(len(forest.encoding.features))
    ]


def _permutation_errors(
    forest: Forest, df: DataFrame, key: str, target: str, seed: int
) -> dict[str | None, float]:
    """Return the MSE with each feature permuted, plus the baseline MSE under the key ``None``.

    Rows are assigned to small random buckets, and values are cyclically shifted by one row within
    each bucket. This randomly permutes every feature with a single shuffle and no global sort.
    """
    features = forest.encoding.features
    num_rows = df.count()
    num_buckets = min(max(math.ceil(num_rows / _SHUFFLE_GROUP_ROWS), 1), 2**31 - 1)
    bucketed_df = df.withColumn("_ring", random_bucket(num_buckets, seed, key))
    window = Window.partitionBy("_ring").orderBy(random_uniform(seed + 1, key), key)
    feature_struct = F.struct(*features)
    shifted = F.coalesce(
        F.lead(feature_struct).over(window), F.first(feature_struct).over(window)
    )
    permuted_cols = {
        name: F.when(F.col("_shuffled") == name, F.col("_borrowed")[name]).otherwise(
            F.col(name)
        )
        for name in features
    }
    permuted_df = (
        bucketed_df.repartition(
            num_tasks_for_rows(df.sparkSession, num_rows * len(features)), "_ring"
        )
        .withColumn("_borrowed", shifted)
        .withColumn("_shuffled", F.explode(F.lit([None, *features])))
        .withColumns(permuted_cols)
    )
    mse = mean_squared_error(F.col(target), F.col("predicted"))
    return dict(forest.score(permuted_df).groupBy("_shuffled").agg(mse).collect())
