"""Schemas and loaders for daily returns and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.sources.tables import read_table

# A series is one possible stock price path under a scenario's assumptions.
SERIES_KEY = ("scenario", "series_id")

RETURN_SCHEMA = "scenario string, series_id bigint, step bigint, log_return double"
PRICE_SCHEMA = "scenario string, series_id bigint, step bigint, price double"


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily log returns for all series."""
    return read_table(spark, data_dir, "daily_returns", RETURN_SCHEMA)


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily closing prices for all series."""
    return read_table(spark, data_dir, "daily_prices", PRICE_SCHEMA)
