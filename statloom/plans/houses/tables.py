"""Schemas and loaders for home sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.sources.tables import read_table

# Sale fields, in the order they appear in the raw files.
SALE_FIELDS = (
    "address string, info string, z_address string, bathrooms double, bedrooms double, "
    "finishedsqft double, lastsolddate date, lastsoldprice double, latitude double, "
    "longitude double, neighborhood string, totalrooms double, usecode string, yearbuilt double, "
    "zestimate double, zipcode double, zpid double"
)
HOUSE_SCHEMA = f"house_id bigint, {SALE_FIELDS}"
LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"

# Columns not used by any report or model.
UNUSED_COLUMNS = (
    "address",
    "info",
    "z_address",
    "neighborhood",
    "latitude",
    "longitude",
    "zpid",
)

# The model target (appraised value) and the two price columns covered by the reports.
APPRAISAL = "zestimate"
PRICES = ("lastsoldprice", APPRAISAL)


def load_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed sale records."""
    return read_table(spark, data_dir, "houses", HOUSE_SCHEMA)


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sale lines, excluding headers and blank lines."""
    lines = read_table(spark, data_dir, "house_lines", LINE_SCHEMA)
    return lines.filter((F.col("line_no") != 1) & (F.trim("line") != ""))


def with_price_per_square_foot(houses: DataFrame) -> DataFrame:
    """Add the sale price per square foot, which is null if the floor area is null or zero."""
    return houses.withColumn(
        "price_per_square_foot", F.try_divide("lastsoldprice", "finishedsqft")
    )
