"""Logistic regression and decision tree cover type classifiers: scoring, tuning and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.models.class_tree import (
    ClassificationTree,
    fit_classification_tree,
    tune_class_tree,
)
from statloom.models.logistic import fit_logistic, tune_logistic
from statloom.operators import metrics
from statloom.operators.splits import train_and_test
from statloom.plans.cover.tables import (
    COVER_TYPES,
    KEY,
    LABEL,
    load_cells,
    split_cells,
    build_training_set,
)
from statloom.sources.store import TableStore

# Default hyperparameters for the untuned classifiers.
PENALTY, L1_SHARE = 0.001, 0.5
MAX_DEPTH, MIN_LEAF_ROWS = 10, 2

# Hyperparameter search grids.
PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)
L1_RATIOS = (0.0, 0.5, 1.0)
DEPTHS = tuple(range(4, 25, 2))
LEAF_SIZES = (1, 2, 4)


def fit_cover_tree(train: DataFrame) -> ClassificationTree:
    """Fit a classification tree with the default hyperparameters."""
    return fit_classification_tree(
        build_training_set(train), COVER_TYPES, MAX_DEPTH, MIN_LEAF_ROWS
    )


def cover_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix over all cover types."""
    return metrics.confusion_matrix(predictions, LABEL, "predicted", COVER_TYPES)


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's predicted class and probabilities for each test cell."""
    train, test = _load_train_test(spark, data_dir)
    model = fit_logistic(build_training_set(train), COVER_TYPES, PENALTY, L1_SHARE)
    return model.score(test).select(KEY, LABEL, "predicted", "probability")


def logistic_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cross-validated accuracy per penalty and L1 ratio; refit and save the best model."""
    train, _ = _load_train_test(spark, data_dir)
    cv_results, model = tune_logistic(
        build_training_set(train), COVER_TYPES, PENALTIES, L1_RATIOS
    )
    model.save(TableStore(spark, output_dir), "cover_logistic")
    return cv_results.to_table(spark).drop("fold_accuracy")


def tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree's leaf, predicted class and probabilities for each training and test cell."""
    cells = split_cells(load_cells(spark, data_dir))
    train, _ = train_and_test(cells)
    predictions = fit_cover_tree(train).score(cells)
    return predictions.select(KEY, "split", LABEL, "leaf", "predicted", "probability")


def tree_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cross-validated accuracy per depth and leaf size; refit and save the best model."""
    train, _ = _load_train_test(spark, data_dir)
    cv_results, tree = tune_class_tree(
        build_training_set(train), COVER_TYPES, DEPTHS, LEAF_SIZES
    )
    tree.save(TableStore(spark, output_dir), "cover_tree")
    return cv_results.to_table(spark)


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their share of the tree's total impurity decrease."""
    train, _ = _load_train_test(spark, data_dir)
    return fit_cover_tree(train).importances(spark)


def tree_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree's test set confusion matrix, ranking misclassifications by frequency."""
    train, test = _load_train_test(spark, data_dir)
    return metrics.rank_misclassifications(
        cover_confusion_matrix(fit_cover_tree(train).score(test))
    )


def tree_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree's precision and recall for each cover type on the test set."""
    train, test = _load_train_test(spark, data_dir)
    class_metrics = metrics.precision_recall(
        cover_confusion_matrix(fit_cover_tree(train).score(test))
    )
    return class_metrics.withColumnRenamed("label", LABEL)


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_and_test(split_cells(load_cells(spark, data_dir)))
