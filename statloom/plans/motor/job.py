"""End-to-end motor analysis job."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statloom.models import linear
from statloom.operators.profiling import describe_columns
from statloom.plans.motor import description, regression, similarity
from statloom.plans.motor.tables import load_complete_readings
from statloom.sources.store import TableStore
from statloom.sources.tables import literal_table


def motor_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    voters: int | None = None,
) -> DataFrame:
    """Write the descriptive and model reports, and recommend a regression model and a classifier.

    All reports use the same set of complete readings. Regression models are scored by adjusted
    R-squared and classifiers by test accuracy.
    """
    store = TableStore(spark, output_dir)
    readings = load_complete_readings(spark, data_dir)
    models = regression.fit_temperature_models(readings)
    descriptive_reports = description.DescriptiveReports(readings)
    reports = (
        descriptive_reports.temperature_density,
        descriptive_reports.temperature_box_plots,
        descriptive_reports.reading_summary,
        descriptive_reports.temperature_histogram,
        descriptive_reports.speed_trend,
        descriptive_reports.speed_scatter,
        descriptive_reports.yoke_frequencies,
    )
    outputs = store.replace_all(
        {
            "yoke_confusion": partial(
                similarity.yoke_confusion, spark, data_dir, voters
            ),
            **{report.__name__: report for report in reports},
            "temperature_coefficients": partial(linear.inference_table, spark, models),
            "column_types": partial(describe_columns, readings),
        }
    )

    adj_r2 = {
        len(regression.MODEL_PREDICTORS[name]): model.adj_r2
        for name, model in models.items()
    }
    accuracy = dict.fromkeys(similarity.PREDICTOR_SETS)
    accuracy.update(
        outputs["yoke_confusion"].select("predictors", "accuracy").distinct().collect()
    )
    rows = [
        *_build_recommendation_rows("linear", adj_r2),
        *_build_recommendation_rows("knn", accuracy),
    ]
    schema = "family string, predictors int, score double, recommended boolean"
    return store.replace("recommendations", literal_table(spark, rows, schema))


def _build_recommendation_rows(
    family: str, scores: Mapping[int, float | None]
) -> list[tuple]:
    """Build one row per predictor count, flagging the best score. Ties favour fewer predictors."""
    scored_sizes = [size for size in sorted(scores) if scores[size] is not None]
    best_size = max(scored_sizes, key=scores.get, default=None)
    return [(family, size, score, size == best_size) for size, score in scores.items()]
