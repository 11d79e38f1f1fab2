"""Results of a cross-validated grid search."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from statloom.sources.tables import literal_table


@dataclass(frozen=True)
class GridScores:
    """Per-fold accuracy of each parameter combination; None where a fold had no rows to score.

    Each combination is a tuple of values matching the DDL schema in ``parameters``.
    """

    parameters: str
    fold_accuracy: Mapping[tuple, Sequence[float | None]]

    def accuracy(self, params: tuple) -> float | None:
        """Return the mean accuracy of a parameter combination across the scored folds."""
        valid_scores = [
            score for score in self.fold_accuracy[params] if score is not None
        ]
        return fmean(valid_scores) if valid_scores else None

    @property
    def best(self) -> tuple:
        """The parameter combination with the highest mean accuracy. Ties go to the first."""
        return max(self.fold_accuracy, key=lambda params: self.accuracy(params) or 0.0)

    @property
    def best_accuracy(self) -> float:
        """The mean accuracy of the best combination, or 0 if no fold could be scored."""
        return self.accuracy(self.best) or 0.0

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per combination with ``fold_accuracy``, ``cv_accuracy`` and ``best``."""
        best_params = self.best
        rows = [
            (*params, scores, self.accuracy(params), params == best_params)
            for params, scores in self.fold_accuracy.items()
        ]
        metrics_schema = "fold_accuracy array<double>, cv_accuracy double, best boolean"
        return literal_table(spark, rows, f"{self.parameters}, {metrics_schema}")
