"""Medical cost models: a regression tree for interpretation and a random forest for prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models import regression_tree
from statloom.models.forest import fit_forest, forest_importance
from statloom.models.regression_tree import Node, grow_tree, prune_to_size
from statloom.models.training import TrainingSet
from statloom.operators.splits import train_and_test
from statloom.plans.insurance.tables import (
    KEY,
    TARGET,
    load_members,
    split_members,
    build_training_set,
)

# A tree of this size is nearly as accurate as the full tree and still easy to interpret.
PRUNED_LEAVES = 6


def segments_in_currency(spark: SparkSession, tree: Node) -> DataFrame:
    """Return each leaf's decision rule, with its geometric mean charges as ``typical_charges``."""
    segments = regression_tree.segment_table(spark, tree)
    renamed = segments.withColumnsRenamed(
        {"n": "n_members", "mean": "mean_log_charges"}
    )
    return renamed.withColumn("typical_charges", F.exp("mean_log_charges"))


def cost_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unpruned regression tree for log charges and return it as a node table."""
    training, _ = _load_train_test(spark, data_dir)
    return regression_tree.tree_to_table(spark, grow_tree(training))


def tree_size_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-fold cross-validation error for each pruned tree size."""
    training, _ = _load_train_test(spark, data_dir)
    return regression_tree.cross_validate_sizes(training, grow_tree(training))


def pruned_tree_scores(
    spark: SparkSession, data_dir: str, leaves: int = PRUNED_LEAVES
) -> DataFrame:
    """Score each valid member with the pruned tree, returning the leaf and prediction."""
    members = split_members(load_members(spark, data_dir))
    train, _ = train_and_test(members)
    scored = regression_tree.score_tree(
        members, prune_to_size(grow_tree(build_training_set(train)), leaves)
    )
    return scored.select(
        KEY, "split", F.col(TARGET).alias("actual"), "leaf", "predicted"
    )


def cost_segments(
    spark: SparkSession, data_dir: str, leaves: int = PRUNED_LEAVES
) -> DataFrame:
    """Return the pruned tree's rules and typical charges, for explaining costs to customers."""
    training, _ = _load_train_test(spark, data_dir)
    return segments_in_currency(spark, prune_to_size(grow_tree(training), leaves))


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's predicted log charges for each member in the test set."""
    training, test = _load_train_test(spark, data_dir)
    return (
        fit_forest(training)
        .score(test)
        .select(KEY, F.col(TARGET).alias("actual"), "predicted")
    )


def cost_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the predictors by two random forest feature importance metrics."""
    training, test = _load_train_test(spark, data_dir)
    return forest_importance(fit_forest(training), test, KEY, TARGET)


def _load_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    train, test = train_and_test(split_members(load_members(spark, data_dir)))
    return build_training_set(train), test
