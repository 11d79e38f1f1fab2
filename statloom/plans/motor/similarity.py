"""Nearest-neighbour search over readings and k-NN classification of the yoke state.

The train/test split is chronological to match how the model would be used in production.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models import neighbours
from statloom.operators.encoding import FeatureEncoding
from statloom.operators.metrics import confusion_matrix
from statloom.operators.reshape import union_with_label
from statloom.operators.scaling import min_max_scale
from statloom.operators.splits import split_by_position, split_ordered, train_and_test
from statloom.plans.motor.tables import KEY, YOKE, load_complete_readings, load_readings
from statloom.runtime import parallel_map, run_concurrently

TRAIN_FRACTION = 0.85

# Candidate predictor sets for the classifier, keyed by predictor count.
PREDICTOR_SETS = {
    3: ("pm", "ambient", "coolant"),
    4: ("pm", "ambient", "coolant", "motor_speed"),
    7: ("pm", "ambient", "coolant", "motor_speed", "u_d", "u_q", "torque"),
}


def scale_and_split(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Min-max scale all predictors and split the readings into training and test sets."""
    scaled_df = min_max_scale(readings, PREDICTOR_SETS[7], constant=0.0)
    return train_and_test(split_ordered(scaled_df, KEY, TRAIN_FRACTION))


@dataclass(frozen=True)
class YokeClassifier:
    """A k-NN yoke state classifier that works with any predictor set. ``voters`` is k."""

    train: DataFrame
    test: DataFrame
    states: tuple[str, ...]
    voters: int

    @classmethod
    def prepare(cls, readings: DataFrame, voters: int | None = None) -> YokeClassifier:
        """Scale and split the readings. ``voters`` defaults to the square root of the row count."""
        splits, encoding, row_count = run_concurrently(
            readings.sparkSession,
            lambda: scale_and_split(readings),
            lambda: FeatureEncoding.fit(readings, [YOKE], [YOKE], order="alphabet"),
            readings.count,
        )
        return cls(
            *splits, encoding.levels[YOKE], voters or max(math.isqrt(row_count), 1)
        )

    def predict(
        self, predictors: Sequence[str], winner_only: bool = False
    ) -> DataFrame:
        """Return the test readings with their k-NN predictions."""
        return neighbours.classify_by_neighbours(
            self.test,
            self.train,
            KEY,
            predictors,
            YOKE,
            self.states,
            self.voters,
            winner_only,
        )

    def confusion_matrices(self) -> DataFrame:
        """Compute the confusion matrix and accuracy for each predictor set."""

        def build_matrix(predictors: Sequence[str]) -> DataFrame:
            predictions = self.predict(predictors, winner_only=True).filter(
                "predicted IS NOT NULL"
            )
            return confusion_matrix(predictions, YOKE, "predicted", self.states)

        return self.per_predictor_set(build_matrix).drop("support")

    def verdicts(self, predictors: Sequence[str]) -> DataFrame:
        """Return each test reading's actual and predicted state, with k-NN vote statistics."""
        return self.predict(predictors).select(
            KEY,
            F.col(YOKE).alias("actual"),
            "predicted",
            "votes",
            "neighbours",
            "radius",
        )

    def per_predictor_set(
        self, build_report: Callable[[Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Build a report per predictor set and union the results, labelled by predictor count."""
        reports = parallel_map(
            self.test.sparkSession, build_report, PREDICTOR_SETS.values()
        )
        return union_with_label(dict(zip(PREDICTOR_SETS, reports)), "predictors")


def scaled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with the classifier's predictors min-max scaled to [0, 1]."""
    columns = ("pm", "ambient", "coolant", "motor_speed", "torque", "u_d", "u_q")
    return min_max_scale(load_readings(spark, data_dir), columns).select(
        KEY, *columns, YOKE
    )


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's position in arrival order and its train/test assignment."""
    return split_by_position(
        load_readings(spark, data_dir).select(KEY), KEY, TRAIN_FRACTION
    )


def similar_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each test reading's k nearest training readings on four predictors, including ties."""
    train, test = scale_and_split(load_complete_readings(spark, data_dir))
    return neighbours.nearest_neighbours(test, train, KEY, PREDICTOR_SETS[4], k)


def approximate_similar_readings(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find nearest neighbours on all seven predictors using a cheaper approximate search."""
    train, test = scale_and_split(load_complete_readings(spark, data_dir))
    return neighbours.approximate_neighbours(test, train, KEY, PREDICTOR_SETS[7], k)


def yoke_predictions(
    spark: SparkSession, data_dir: str, voters: int | None = None
) -> DataFrame:
    """Predict each test reading's yoke state using k-NN on four predictors."""
    classifier = YokeClassifier.prepare(load_complete_readings(spark, data_dir), voters)
    return classifier.verdicts(PREDICTOR_SETS[4])


def fixed_vote_predictions(
    spark: SparkSession, data_dir: str, voters: int = 100
) -> DataFrame:
    """Predict each test reading's yoke state with a fixed k, for each predictor set.

    The cost grows only linearly with the row count, unlike when k is its square root.
    """
    classifier = YokeClassifier.prepare(load_complete_readings(spark, data_dir), voters)
    return classifier.per_predictor_set(classifier.verdicts)


def yoke_confusion(
    spark: SparkSession, data_dir: str, voters: int | None = None
) -> DataFrame:
    """Compute yoke state confusion matrices for three, four and seven predictors."""
    classifier = YokeClassifier.prepare(load_complete_readings(spark, data_dir), voters)
    return classifier.confusion_matrices()
