"""Per-series price outcomes and comparisons across scenarios."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import series
from statloom.operators.distributions import Bins, histogram
from statloom.operators.reshape import union_with_label
from statloom.plans.stocks.tables import SERIES_KEY, load_prices, load_returns
from statloom.runtime import materialize

# Starting price per scenario, and the default for unlisted scenarios.
START_PRICES = {"A": 120.0, "B": 120.0, "E": 200.0, "F": 200.0}
DEFAULT_START = 100.0

# Target price, loss threshold and call option strike price.
TARGET_PRICE, LOSS_LIMIT, STRIKE = 150, 100, 225

# All scenarios share the same histogram bins so their distributions are comparable.
PRICE_GRIDS = {"wide": Bins(0, 1550, 31), "fine": Bins(0, 590, 59)}


def price_paths(
    spark: SparkSession,
    data_dir: str,
    start_prices: Mapping[str, float] = START_PRICES,
    default_start: float = DEFAULT_START,
) -> DataFrame:
    """Compute daily prices for each series by compounding its returns."""
    start_price = F.lit(float(default_start))
    for scenario, price in start_prices.items():
        start_price = F.when(F.col("scenario") == scenario, float(price)).otherwise(
            start_price
        )
    return series.compound_prices(
        load_returns(spark, data_dir), SERIES_KEY, start_price
    )


def series_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first price, final price and annualized yield of each series."""
    return series.annual_yields(load_prices(spark, data_dir), SERIES_KEY)


def series_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annualized rate and volatility of each series from its daily prices."""
    return series.rates_and_volatilities(load_prices(spark, data_dir), SERIES_KEY)


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean yield and final price percentiles for each scenario."""
    return series.outcome_summary(
        materialize(series_yields(spark, data_dir)), ["scenario"]
    )


def histograms_by_scenario(outcomes: DataFrame) -> DataFrame:
    """Build a final price histogram per scenario for each set of bins in ``PRICE_GRIDS``."""
    histograms = {
        name: histogram(outcomes, "final_price", bins, ["scenario"])
        for name, bins in PRICE_GRIDS.items()
    }
    edges = (F.col(name).cast("int") for name in ("lower_edge", "upper_edge"))
    return union_with_label(histograms, "grid").select(
        "scenario", "grid", "bin", *edges, "n"
    )


def final_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final price histograms per scenario. Higher volatility gives a wider distribution."""
    return histograms_by_scenario(series_yields(spark, data_dir))


def threshold_probabilities(
    spark: SparkSession,
    data_dir: str,
    above: float = TARGET_PRICE,
    below: float = LOSS_LIMIT,
) -> DataFrame:
    """Return each scenario's fraction of series ending above the target or below the loss limit."""
    return series.threshold_rates(
        series_yields(spark, data_dir), above, below, ["scenario"]
    )


def win_rate(
    spark: SparkSession, data_dir: str, first: str = "A", second: str = "B"
) -> DataFrame:
    """Return how often scenario ``first`` ends above ``second``, pairing series by ID."""
    outcomes = series_yields(spark, data_dir)
    return series.paired_win_rate(outcomes, "scenario", first, second, "series_id")


def expected_payoffs(
    spark: SparkSession, data_dir: str, strike: float = STRIKE
) -> DataFrame:
    """Compute the mean call option payoff for each scenario."""
    return series.call_payoffs(series_yields(spark, data_dir), strike, ["scenario"])
