"""Model evaluation metrics. All classification metrics are derived from the confusion matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.sql import quoted
from statloom.operators.ranking import with_rank
from statloom.operators.reshape import summarize


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean squared error."""
    return F.avg((predicted - actual) ** 2)


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, labels: Sequence
) -> DataFrame:
    """Return the count ``n`` of every (``actual``, ``predicted``) label pair, including zeros.

    Each row also has the ``support`` of its actual label and the overall ``accuracy``.
    """
    exploded_labels = F.explode(
        F.lit(list(labels)).cast(f"array<{dict(df.dtypes)[actual]}>")
    )
    zero_counts = df.sparkSession.sql("SELECT 0 AS n").withColumn(
        "actual", exploded_labels
    )
    observed = df.selectExpr(
        f"{quoted(actual)} AS actual", f"{quoted(predicted)} AS predicted", "1 AS n"
    )
    all_pairs = observed.unionByName(
        zero_counts.withColumn("predicted", exploded_labels)
    )
    matrix_rows = summarize(
        summarize(all_pairs, ["actual", "predicted"], n="sum(n)"),
        ["actual"],
        cells="collect_list((predicted, n))",
        support="sum(n)",
        correct="sum(if(actual = predicted, n, 0))",
    )
    matrix = matrix_rows.selectExpr(
        "collect_list((actual, cells, support)) AS lines",
        "try_divide(sum(correct), sum(support)) AS accuracy",
    )
    exploded_rows = matrix.selectExpr("inline(lines)", "accuracy")
    return exploded_rows.selectExpr("actual", "inline(cells)", "support", "accuracy")


def rank_misclassifications(matrix: DataFrame) -> DataFrame:
    """Add ``error_place`` to a confusion matrix, ranking misclassifications by descending count."""
    is_error = (F.col("actual") != F.col("predicted")) & (F.col("n") > 0)
    ranked = with_rank(
        matrix, [~is_error, -F.col("n"), "actual", "predicted"], "error_place"
    )
    return ranked.withColumn("error_place", F.when(is_error, F.col("error_place")))


def precision_recall(matrix: DataFrame) -> DataFrame:
    """Compute ``precision`` and ``recall`` per ``label`` from a confusion matrix.

    ``gap`` is precision minus recall. A metric with a zero denominator is reported as 0.
    """
    n = F.col("n")
    is_actual = F.col("role") == "actual"
    cells = matrix.withColumn("correct", F.col("actual") == F.col("predicted"))
    unpivoted = cells.unpivot(
        ["n", "correct"], ["actual", "predicted"], "role", "label"
    )
    label_totals = unpivoted.groupBy("label").agg(
        F.sum(F.when(is_actual, n).otherwise(0)).alias("n_actual"),
        F.sum(F.when(~is_actual, n).otherwise(0)).alias("n_predicted"),
        F.sum(F.when(is_actual & F.col("correct"), n).otherwise(0)).alias("n_correct"),
    )
    precision = F.coalesce(F.try_divide("n_correct", "n_predicted"), F.lit(0.0))
    recall = F.coalesce(F.try_divide("n_correct", "n_actual"), F.lit(0.0))
    return label_totals.withColumns(
        {"precision": precision, "recall": recall, "gap": precision - recall}
    )
