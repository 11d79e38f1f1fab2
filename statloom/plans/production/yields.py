"""Crop yield validation and trend analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.correlation import trend_lines
from statloom.operators.reshape import summarize
from statloom.operators.star import filter_facts_by_name
from statloom.plans.production.tables import (
    AREA_HARVESTED,
    PRODUCTION,
    YIELD,
    load_star_schema,
)

# The (element, unit) pair for each metric used in the yield check.
_HARVEST_METRICS = {
    "reported_yield": (YIELD, "kg/ha"),
    "production": (PRODUCTION, "t"),
    "area_harvested": (AREA_HARVESTED, "ha"),
}
_KILOGRAMS_PER_TONNE = 1000
_FLOAT_TOLERANCE = 1e-9


def yield_check(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Compare each reported yield with production divided by harvested area.

    If a fact has several versions, the latest non-null value is used, with ties going to the largest.
    """
    star = load_star_schema(spark, data_dir)
    facts = filter_facts_by_name(
        star.facts, star.elements, YIELD, PRODUCTION, AREA_HARVESTED
    )
    latest_exprs = {
        name: f"(max((loaded_at, value)) FILTER (WHERE element = '{element}' AND unit = '{unit}')).value"
        for name, (element, unit) in _HARVEST_METRICS.items()
    }
    computed_yield = F.try_divide(
        _KILOGRAMS_PER_TONNE * F.col("production"), "area_harvested"
    )
    return (
        summarize(
            facts.filter("value IS NOT NULL"),
            ["area_code", "item_code", "year"],
            **latest_exprs,
        )
        .filter("reported_yield IS NOT NULL")
        .withColumn("computed_yield", computed_yield)
        .withColumn(
            "agrees", F.abs(computed_yield - F.col("reported_yield")) < tolerance
        )
    )


def yield_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear yield trend per area, item and unit, with its yearly slope and R-squared."""
    star = load_star_schema(spark, data_dir)
    keys = ["area_code", "item_code", "unit"]
    trends = trend_lines(
        filter_facts_by_name(star.facts, star.elements, YIELD), "year", "value", keys
    )
    return trends.selectExpr(
        *keys,
        "n",
        "min_x AS first_year",
        "max_x AS last_year",
        "mean_y AS mean_yield",
        f"if(abs(slope) < {_FLOAT_TOLERANCE}, 0, slope) AS slope",
        f"if(r2 < {_FLOAT_TOLERANCE}, 0, r2) AS r2",
    )
