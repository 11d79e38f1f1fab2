"""Profile the columns of the modelling tables and identify them as numeric or categorical."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.profiling import profile_columns
from statloom.operators.reshape import union_with_label
from statloom.runtime import parallel_map
from statloom.sources.tables import read_table

MODELLING_TABLES = ("houses", "motor_readings", "insurance_members", "forest_cells")

# Categorical columns stored as numeric codes.
CODED_CATEGORIES = ("soil_type", "cover_type")


def modelling_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, kind, null count and distinct count of every column as stored."""

    def profile_table(table_name: str) -> DataFrame:
        return profile_columns(
            read_table(spark, data_dir, table_name), CODED_CATEGORIES
        )

    profiles = parallel_map(spark, profile_table, MODELLING_TABLES)
    return union_with_label(dict(zip(MODELLING_TABLES, profiles)), "table_name")
