"""End-to-end stock scenario analysis job."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import series
from statloom.plans.stocks import outcomes
from statloom.plans.stocks.tables import SERIES_KEY
from statloom.sources.store import TableStore


def stock_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_prices: Mapping[str, float] = outcomes.START_PRICES,
    default_start: float = outcomes.DEFAULT_START,
    above: float = outcomes.TARGET_PRICE,
    below: float = outcomes.LOSS_LIMIT,
    strike: float = outcomes.STRIKE,
) -> DataFrame:
    """Compound returns into price paths, write them, and summarize each scenario's outcomes."""
    store = TableStore(spark, output_dir)
    price_paths = store.replace(
        "price_paths",
        outcomes.price_paths(spark, data_dir, start_prices, default_start),
    )
    series_yields = store.replace(
        "series_yields", series.annual_yields(price_paths, SERIES_KEY)
    )
    outputs = store.replace_all(
        {
            "scenario_outcomes": partial(
                _scenario_outcomes, series_yields, above, below, strike
            ),
            "final_price_histograms": partial(
                outcomes.histograms_by_scenario, series_yields
            ),
            "win_rate": partial(
                series.paired_win_rate, series_yields, "scenario", "A", "B", "series_id"
            ),
        }
    )
    return outputs["scenario_outcomes"]


def _scenario_outcomes(
    endings: DataFrame, above: float, below: float, strike: float
) -> DataFrame:
    keys = ["scenario"]
    threshold_counts = series.threshold_rates(endings, above, below, keys).select(
        *keys, "n_above", "n_below"
    )
    payoffs = series.call_payoffs(endings, strike, keys).select(*keys, "mean_payoff")
    proportion_columns = (
        (F.col(f"n_{side}") / F.col("n_series")).alias(
            f"share_{side}_{threshold:g}".replace(".", "_")
        )
        for side, threshold in (("above", above), ("below", below))
    )
    summary = (
        series.outcome_summary(endings, keys)
        .join(threshold_counts, keys)
        .join(payoffs, keys)
    )
    return summary.select(
        *keys,
        "n_series",
        "mean_yield",
        *series.OUTCOME_PERCENTILES,
        *proportion_columns,
        "mean_payoff",
    )
