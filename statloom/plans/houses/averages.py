"""Average prices and counts by zip code, housing type and size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.aggregates import class_means, frequency_tables, strict_mean
from statloom.operators.ordering import descending_sort_key, number_rows, running_totals
from statloom.operators.reshape import union_with_label
from statloom.plans.houses.tables import (
    APPRAISAL,
    load_houses,
    with_price_per_square_foot,
)
from statloom.runtime import materialize
from statloom.sources.store import TableStore

TYPE_AND_ROOMS = ("usecode", "totalrooms", "bedrooms")
COUNTED_COLUMNS = ("bathrooms", "bedrooms", "totalrooms", "usecode")

# Maps each grouping column in the class report to the price column to average.
CLASS_MEASURES = {"zipcode": "price_per_square_foot", "totalrooms": APPRAISAL}


def sale_price_means(houses: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count and mean sale price per group.

    ``avg_soldprice`` ignores nulls, while ``strict_avg_soldprice`` is null if any price is null.
    """
    return houses.groupBy(*by).agg(
        F.count("*").alias("n_houses"),
        F.avg("lastsoldprice").alias("avg_soldprice"),
        strict_mean("lastsoldprice").alias("strict_avg_soldprice"),
    )


def class_report(houses: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Return the per-level and overall mean of the measure for each grouping column."""
    reports = {
        category: class_means(houses, category, measure).select(
            F.lit(measure).alias("measure"), "*"
        )
        for category, measure in measures.items()
    }
    return union_with_label(reports, "category").withColumnRenamed("mean", "avg_price")


def zipcode_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean sale price per zip code."""
    means = sale_price_means(load_houses(spark, data_dir), ["zipcode"])
    return TableStore(spark, output_dir).replace("zipcode_averages", means)


def type_room_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean sale price by housing type and room counts.

    Rows are numbered in order of housing type, total rooms (descending) and bedrooms.
    """
    means = materialize(sale_price_means(load_houses(spark, data_dir), TYPE_AND_ROOMS))
    numbered = number_rows(
        means, ["usecode", descending_sort_key("totalrooms"), "bedrooms"], "position"
    )
    return (
        TableStore(spark, output_dir)
        .replace("type_room_averages", numbered)
        .orderBy("position")
    )


def class_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures: Mapping[str, str] = CLASS_MEASURES,
) -> DataFrame:
    """Write mean prices by each grouping column in ``measures``, with an overall row for each."""
    houses = with_price_per_square_foot(load_houses(spark, data_dir))
    return TableStore(spark, output_dir).replace(
        "class_averages", class_report(houses, measures)
    )


def room_and_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables for bathrooms, bedrooms, total rooms and housing type."""
    return frequency_tables(load_houses(spark, data_dir), COUNTED_COLUMNS)


def running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count, sum and mean of sale prices per zip code, ordered by ``house_id``.

    The sum and mean are null from a zip code's first null price onward.
    """
    sales = load_houses(spark, data_dir).select("house_id", "zipcode", "lastsoldprice")
    sum_exprs = {
        "n_houses": "1",
        "known": "lastsoldprice",
        "gaps": "int(lastsoldprice IS NULL)",
    }
    totals = running_totals(
        sales, ["house_id"], sum_exprs, by=["zipcode"], mark_last="is_last"
    )
    return totals.selectExpr(
        "house_id",
        "zipcode",
        "n_houses",
        "if(gaps = 0, known, NULL) AS sum_soldprice",
        "if(gaps = 0, known / n_houses, NULL) AS avg_soldprice",
        "n_houses = 1 AS is_first",
        "is_last",
    )
