"""Three nested regressions of magnet temperature, which is hard to measure in a running motor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models import linear
from statloom.plans.motor.tables import TEMPERATURE, YOKE, load_complete_readings

# Predictor columns for each model.
MODEL_PREDICTORS = {
    "a": ("ambient", "coolant", "motor_speed", "torque"),
    "b": ("ambient", "coolant", "motor_speed", "torque", "u_d", "stator_winding"),
    "c": (
        "ambient",
        "coolant",
        "motor_speed",
        "torque",
        "u_d",
        "stator_winding",
        "u_q",
        YOKE,
    ),
}


def fit_temperature_models(readings: DataFrame) -> dict[str, linear.LinearModel]:
    """Fit all three models in a single scan."""
    return linear.fit_linear_models(
        readings, TEMPERATURE, MODEL_PREDICTORS, categories=[YOKE]
    )


def temperature_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's coefficients with their standard errors and p-values."""
    models = fit_temperature_models(load_complete_readings(spark, data_dir))
    return linear.inference_table(spark, models).withColumn(
        "p_value", F.round("p_value", 4)
    )


def temperature_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models by ANOVA, residuals and adjusted R-squared."""
    readings = load_complete_readings(spark, data_dir)
    return linear.fit_statistics(readings, fit_temperature_models(readings))
