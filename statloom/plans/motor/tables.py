"""Schema and loaders for motor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.reshape import drop_null_rows
from statloom.sources.tables import read_table

KEY = "reading_id"
NUMERIC_COLUMNS = (
    "ambient",
    "coolant",
    "u_d",
    "u_q",
    "motor_speed",
    "torque",
    "stator_winding",
    "pm",
)

# Target columns: magnet temperature for regression and yoke state for classification.
TEMPERATURE = "pm"
YOKE = "stator_yoke"

READING_SCHEMA = ", ".join(
    [
        f"{KEY} bigint, run_id bigint, measured_at timestamp_ntz",
        *(f"{name} double" for name in NUMERIC_COLUMNS),
        f"{YOKE} string",
    ]
)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all motor readings."""
    return read_table(spark, data_dir, "motor_readings", READING_SCHEMA)


def load_complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings with non-null measurements and yoke state, so all models use the same rows."""
    return drop_null_rows(load_readings(spark, data_dir), [*NUMERIC_COLUMNS, YOKE])
