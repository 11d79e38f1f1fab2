"""Distribution reports for sale prices and appraised values."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import descriptive, distributions, significance
from statloom.operators.reshape import unpivot_numeric, union_with_label
from statloom.plans.houses.tables import PRICES, load_houses

# Null hypothesis values (mu0) for the location tests.
HYPOTHESIZED_LOCATIONS = (0, 1_000_000)


def distribution_reports(
    houses: DataFrame, key: str
) -> dict[str, Callable[[], DataFrame]]:
    """Return the price report builders by name. Box plots use the quantile table's quartiles."""
    unpivoted = unpivot_numeric(houses, PRICES)
    return {
        "price_normality": partial(significance.normality_tests, houses, PRICES),
        "price_location_tests": partial(
            significance.location_tests, houses, PRICES, HYPOTHESIZED_LOCATIONS
        ),
        "price_box_plots": partial(
            distributions.box_plots, unpivoted, "value", ["variable"], "averaged"
        ),
        "price_quantiles": partial(descriptive.quantile_table, houses, PRICES),
        "price_normal_qq": partial(descriptive.normal_qq, houses, PRICES),
        "price_histograms": partial(_histograms, houses),
        "price_moments": partial(descriptive.moments, houses, PRICES),
        "price_modes": partial(descriptive.modes, houses, PRICES),
        "price_extremes": partial(descriptive.extreme_values, houses, PRICES, key),
    }


def price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, dispersion, skewness and kurtosis of each price column."""
    return descriptive.moments(load_houses(spark, data_dir), PRICES)


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quantiles for each price column."""
    return descriptive.quantile_table(load_houses(spark, data_dir), PRICES)


def price_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each price column."""
    return descriptive.modes(load_houses(spark, data_dir), PRICES)


def extreme_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the houses with the five lowest and five highest values in each price column."""
    return descriptive.extreme_values(load_houses(spark, data_dir), PRICES, "house_id")


def price_location_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three location tests on each price column, with ``mu0`` set to zero and one million."""
    tests = significance.location_tests(
        load_houses(spark, data_dir), PRICES, HYPOTHESIZED_LOCATIONS
    )
    return tests.withColumns(
        {"mu0": F.col("mu0").cast("bigint"), "t_p_value": F.round("t_p_value", 4)}
    )


def price_normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three normality test statistics for each price column."""
    return significance.normality_tests(load_houses(spark, data_dir), PRICES)


def price_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot points for each price column."""
    return descriptive.normal_qq(load_houses(spark, data_dir), PRICES)


def price_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Return a density histogram for each price column, binned over that column's range."""
    return _histograms(load_houses(spark, data_dir), bins)


def price_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, whiskers and outlier count of each price column."""
    prices = unpivot_numeric(load_houses(spark, data_dir), PRICES)
    return distributions.box_plots(prices, "value", ["variable"])


def zipcode_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose price falls outside the box plot whiskers for their zip code."""
    sales = load_houses(spark, data_dir).filter(F.col("zipcode").isNotNull())
    flagged = distributions.flag_outliers(sales, "lastsoldprice", ["zipcode"])
    return flagged.filter(F.col("side").isNotNull()).select(
        "house_id", "zipcode", "lastsoldprice", "q1", "q3", "side"
    )


def _histograms(houses: DataFrame, bins: int = 30) -> DataFrame:
    histograms = {
        name: distributions.density_histogram(houses, name, bins) for name in PRICES
    }
    return union_with_label(histograms, "variable")
