"""Incrementally update average prices per zip code from a stream of house sales."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.aggregates import latest_per_key
from statloom.plans.houses.tables import HOUSE_SCHEMA, with_price_per_square_foot
from statloom.sources.store import MergedTable, TableStore
from statloom.streaming.incremental import merge_stream, read_parquet_stream

_AVERAGE_SCHEMA = "zipcode double, n_houses bigint, avg_soldprice double, avg_price_per_square_foot double"


def zipcode_average_table(
    spark: SparkSession, output_dir: str | None = None
) -> MergedTable:
    """Return the table maintained by :func:`track_zipcode_averages`."""
    deduplicate = partial(latest_per_key, key=["zipcode"], precedence=["n_houses"])
    return MergedTable(
        TableStore(spark, output_dir), "zipcode_averages", _AVERAGE_SCHEMA, deduplicate
    )


def track_zipcode_averages(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored mean price and price per square foot of each zip code.

    Zip codes have low cardinality, so their running sums are kept in streaming state. Each
    micro-batch upserts the zip codes that changed, keeping the row with the highest house count.
    """
    sales = with_price_per_square_foot(
        read_parquet_stream(spark, inbox, HOUSE_SCHEMA, files_per_batch)
    )
    averages = sales.groupBy("zipcode").agg(
        F.count("*").alias("n_houses"),
        F.avg("lastsoldprice").alias("avg_soldprice"),
        F.avg("price_per_square_foot").alias("avg_price_per_square_foot"),
    )
    return merge_stream(averages, zipcode_average_table(spark, output_dir))
