"""End-to-end job for the forest cover study."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models.class_tree import tune_class_tree
from statloom.models.logistic import tune_logistic
from statloom.operators import metrics
from statloom.operators.aggregates import class_shares
from statloom.operators.splits import split_sizes, train_and_test
from statloom.plans.cover import classifiers, tables
from statloom.runtime import run_concurrently
from statloom.sources.store import TableStore


def forest_cover_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimited: bool = False,
    depths: Sequence[int] = classifiers.DEPTHS,
    leaf_sizes: Sequence[int] = classifiers.LEAF_SIZES,
) -> DataFrame:
    """Tune both classifiers, save the better model, and evaluate it on the test set.

    Model selection uses cross-validation on the training set only, so test metrics are unbiased.
    With ``delimited``, ``data_dir`` contains tab-separated cell files instead of Parquet tables.
    """
    store = TableStore(spark, output_dir)
    cells = (tables.load_cell_files if delimited else tables.load_cells)(
        spark, data_dir
    )
    if delimited:
        cells = store.replace("cells", cells)
    labelled = tables.split_cells(cells)
    train, test = train_and_test(labelled)
    training_set = tables.build_training_set(train)
    penalty_grid = classifiers.PENALTIES, classifiers.L1_RATIOS
    (logistic_cv, logistic), (tree_cv, tree) = run_concurrently(
        spark,
        partial(tune_logistic, training_set, tables.COVER_TYPES, *penalty_grid),
        partial(tune_class_tree, training_set, tables.COVER_TYPES, depths, leaf_sizes),
    )

    tree_is_better = tree_cv.best_accuracy > logistic_cv.best_accuracy
    model_type, model = ("tree", tree) if tree_is_better else ("logistic", logistic)
    model.save(store, f"cover_{model_type}")
    columns = [
        tables.KEY,
        tables.LABEL,
        F.lit(model_type).alias("model"),
        "predicted",
        "probability",
    ]
    outputs = store.replace_all(
        {
            "test_scores": lambda: model.score(test).select(*columns),
            "cover_shares": partial(class_shares, cells, tables.LABEL),
            "split_sizes": partial(split_sizes, labelled),
            "logistic_tuning": partial(logistic_cv.to_table, spark),
            "tree_tuning": partial(tree_cv.to_table, spark),
            "tree_importances": partial(tree.importances, spark),
        }
    )
    matrix = metrics.rank_misclassifications(
        classifiers.cover_confusion_matrix(outputs["test_scores"])
    )
    store.replace(
        "precision_recall", metrics.precision_recall(store.replace("confusion", matrix))
    )
    return outputs["test_scores"]
