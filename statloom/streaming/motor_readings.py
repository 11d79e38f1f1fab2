"""Estimate magnet temperature from streaming readings and track the error per run and minute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models.linear import linear_prediction
from statloom.operators.reshape import drop_null_rows
from statloom.plans.motor.tables import READING_SCHEMA, TEMPERATURE
from statloom.sources.store import MergedTable, TableStore
from statloom.streaming.incremental import merge_stream, read_parquet_stream

# Coefficients of the four-predictor linear temperature model.
TEMPERATURE_FORMULA = {
    "intercept": 0.009985,
    "ambient": 0.3455,
    "coolant": 0.302666,
    "motor_speed": 0.398226,
    "torque": 0.0728,
}

_MINUTE_SCHEMA = (
    "run_id bigint, minute_start timestamp_ntz, n bigint, sum_pm double, sum_estimate double, "
    "sum_squared_error double, mean_pm double, mean_estimate double, rmse double"
)
_SUM_COLUMNS = ("sum_pm", "sum_estimate", "sum_squared_error")


def temperature_minute_table(
    spark: SparkSession, output_dir: str | None = None
) -> MergedTable:
    """Return the table maintained by :func:`track_temperature_error`."""
    store = TableStore(spark, output_dir)
    return MergedTable(
        store, "temperature_minutes", _MINUTE_SCHEMA, _aggregate_by_minute
    )


def track_temperature_error(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    formula: Mapping[str, float] = TEMPERATURE_FORMULA,
) -> DataFrame:
    """Update the stored mean measured and estimated temperatures and RMSE per run and minute.

    Readings are accepted however late they arrive, so no watermark could evict streaming state.
    The sums are stored in the table instead, and each micro-batch appends only its partial sums.
    """
    readings = read_parquet_stream(spark, inbox, READING_SCHEMA, files_per_batch)
    measured = F.col(TEMPERATURE)
    estimate = linear_prediction(formula)
    terms = readings.select(
        "run_id",
        F.window("measured_at", "1 minute")["start"].alias("minute_start"),
        F.lit(1).alias("n"),
        measured.alias("sum_pm"),
        estimate.alias("sum_estimate"),
        ((estimate - measured) ** 2).alias("sum_squared_error"),
    )
    table = temperature_minute_table(spark, output_dir)
    return merge_stream(drop_null_rows(terms, terms.columns), table).drop(*_SUM_COLUMNS)


def _aggregate_by_minute(terms: DataFrame) -> DataFrame:
    totals = terms.groupBy("run_id", "minute_start").agg(
        *(F.sum(name).alias(name) for name in ("n", *_SUM_COLUMNS))
    )
    mean_pm, mean_estimate, mse = (F.col(name) / F.col("n") for name in _SUM_COLUMNS)
    return totals.withColumns(
        {"mean_pm": mean_pm, "mean_estimate": mean_estimate, "rmse": F.sqrt(mse)}
    )
