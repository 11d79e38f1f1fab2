"""Price series: compounded returns, yields, and outcome probabilities across many series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.numbers import rounded_fraction
from statloom.operators.joins import join_groups
from statloom.operators.ordering import running_totals
from statloom.operators.quantiles import quantile_columns
from statloom.operators.reshape import pivot_sums, summarize

TRADING_DAYS = 252
OUTCOME_PERCENTILES = {"p10": 10, "p25": 25, "p50": 50, "p75": 75, "p90": 90}

_STEPS_PER_BLOCK = 1_024


def compound_prices(
    returns: DataFrame, series_keys: Sequence[str], start_price: Column
) -> DataFrame:
    """Compound each series' daily ``log_return`` into a price path starting at ``step`` 0.

    Rows are deduplicated, null returns are treated as 0, and steps below 1 are ignored. Prices are
    rounded half-even to cents on output only, so rounding errors do not accumulate.
    """
    daily_returns = returns.filter(F.col("step") >= 1).select(
        *series_keys, "step", "log_return"
    )
    sum_exprs = {"cumulative_return": "log_return", "_day": "1"}
    order_by = ["step", F.isnull("log_return").alias("missing")]
    totals = running_totals(
        daily_returns, order_by, sum_exprs, series_keys, drop_copies=True
    )
    # Emit the opening row from each series' first day to avoid another pass over the returns.
    is_opening = F.explode(
        F.when(F.col("_day") == 1, F.lit([True, False])).otherwise(F.lit([False]))
    )
    paths = totals.withColumn("_opening", is_opening).select(
        *series_keys,
        *(
            F.when(F.col("_opening"), 0).otherwise(F.col(name)).alias(name)
            for name in ("step", "cumulative_return")
        ),
    )
    growth_df = paths.withColumn("growth", F.exp("cumulative_return"))
    return growth_df.withColumn("price", F.bround(start_price * F.col("growth"), 2))


def to_price_spans(prices: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Convert each non-null ``price`` to a single-step span for :func:`merge_spans`."""
    return prices.filter(F.col("price").isNotNull()).select(
        *series_keys,
        F.col("step").alias("first_step"),
        F.col("price").alias("first_price"),
        F.col("step").alias("final_step"),
        F.col("price").alias("final_price"),
    )


def merge_spans(spans: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return each series' first and final step and price, regardless of row order or duplicates."""
    return spans.groupBy(*series_keys).agg(
        F.min("first_step").alias("first_step"),
        F.min_by("first_price", "first_step").alias("first_price"),
        F.max("final_step").alias("final_step"),
        F.max_by("final_price", "final_step").alias("final_price"),
    )


def with_annual_yield(
    spans: DataFrame, series_keys: Sequence[str], periods: int = TRADING_DAYS
) -> DataFrame:
    """Add each span's length in ``days`` and its ``annual_yield``, rounded to four decimals.

    The yield is null for a zero-length span, or when either price is not positive.
    """
    first = F.col("first_price")
    final = F.col("final_price")
    days = F.col("final_step") - F.col("first_step")
    rate = F.when(
        (first > 0) & (final > 0) & (days > 0), F.log(final / first) * periods / days
    )
    metric_cols = [
        days.alias("days"),
        first,
        final,
        F.bround(rate, 4).alias("annual_yield"),
    ]
    return spans.select(*series_keys, "first_step", "final_step", *metric_cols)


def annual_yields(
    prices: DataFrame, series_keys: Sequence[str], periods: int = TRADING_DAYS
) -> DataFrame:
    """Compute each series' first price, final price and annualized yield without sorting."""
    spans = merge_spans(to_price_spans(prices, series_keys), series_keys)
    return with_annual_yield(spans, series_keys, periods).drop(
        "first_step", "final_step"
    )


def rates_and_volatilities(
    prices: DataFrame, series_keys: Sequence[str], periods: int = TRADING_DAYS
) -> DataFrame:
    """Compute ``n_returns`` and the annualized mean and volatility of daily log returns per series.

    A return requires positive prices at two consecutive steps, and duplicates count once. Steps are
    bucketed into blocks that overlap by one step, so a long series is distributed across tasks.
    """
    block_ids = f"sequence(floor(step / {_STEPS_PER_BLOCK}), floor((step + 1) / {_STEPS_PER_BLOCK}))"
    bucketed_prices = prices.withColumn("_block", F.expr(f"explode({block_ids})"))
    valid_prices_sql = "sort_array(collect_set(if(price > 0, (step, price), NULL)))"
    pairs = "arrays_zip(days, slice(days, 2, size(days)))"
    returns = (
        summarize(bucketed_prices, [*series_keys, "_block"], days=valid_prices_sql)
        .select(*series_keys, F.expr(f"inline_outer({pairs}) AS (before, day)"))
        .select(
            *series_keys,
            F.expr(
                "if(day.step = before.step + 1, ln(day.price / before.price), NULL) r"
            ),
        )
    )
    return summarize(
        returns,
        series_keys,
        n_returns="count(r)",
        annual_rate=f"bround({periods} * avg(r), 4)",
        volatility=f"bround(sqrt({periods}) * stddev_samp(r), 4)",
    )


def outcome_summary(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean ``annual_yield`` and exact ``final_price`` percentiles per group."""
    means = outcomes.groupBy(*by).agg(
        F.count("*").alias("n_series"),
        F.count("annual_yield").alias("n_yields"),
        F.avg("annual_yield").alias("mean_yield"),
    )
    percentiles = quantile_columns(outcomes, "final_price", OUTCOME_PERCENTILES, by)
    return join_groups(means, percentiles.drop("n"), by)


def threshold_rates(
    outcomes: DataFrame, upper: float, lower: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and shares of series ending strictly above ``upper`` or below ``lower``."""
    price = F.col("final_price")
    counts = outcomes.groupBy(*by).agg(
        F.count(price).alias("n_series"),
        F.count_if(price > upper).alias("n_above"),
        F.count_if(price < lower).alias("n_below"),
    )
    return counts.withColumns(
        {
            f"share_{side}": rounded_fraction(f"n_{side}", "n_series", half_even=True)
            for side in ("above", "below")
        }
    )


def call_payoffs(
    outcomes: DataFrame, strike: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a call option's undiscounted mean payoff and count the series ending in the money."""
    price = F.col("final_price")
    return outcomes.groupBy(*by).agg(
        F.count(price).alias("n_series"),
        F.count_if(price > strike).alias("n_in_money"),
        F.avg(F.when(price < strike, 0.0).otherwise(price - strike)).alias(
            "mean_payoff"
        ),
    )


def paired_win_rate(
    outcomes: DataFrame, side: str, first: str, second: str, pair: str
) -> DataFrame:
    """Compute how often the series on side ``first`` ends above its match on side ``second``.

    Series are matched on the key column ``pair``; unmatched series are excluded.
    """
    filtered_df = outcomes.filter(F.col(side).isin(first, second))
    pairs = pivot_sums(
        filtered_df, [pair], side, {"first": first, "second": second}, "final_price"
    )
    counts = pairs.agg(
        F.count(F.col("first") == F.col("second")).alias("n_pairs"),
        F.count_if(F.col("first") > F.col("second")).alias("n_wins"),
        F.count_if(F.col("first") == F.col("second")).alias("n_ties"),
    )
    return counts.withColumn(
        "win_rate", rounded_fraction("n_wins", "n_pairs", half_even=True)
    )
