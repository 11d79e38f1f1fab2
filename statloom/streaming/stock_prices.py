"""Incrementally update the latest price and yield of each series from a stream of daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.series import merge_spans, to_price_spans, with_annual_yield
from statloom.plans.stocks.tables import PRICE_SCHEMA, SERIES_KEY
from statloom.sources.store import MergedTable, TableStore
from statloom.streaming.incremental import merge_stream, read_parquet_stream

_YIELD_SCHEMA = (
    "scenario string, series_id bigint, first_step bigint, final_step bigint, days bigint, "
    "first_price double, final_price double, annual_yield double"
)


def series_yield_table(
    spark: SparkSession, output_dir: str | None = None
) -> MergedTable:
    """Return the table maintained by :func:`track_series_yields`."""
    return MergedTable(
        TableStore(spark, output_dir),
        "series_yields",
        _YIELD_SCHEMA,
        combine=lambda spans: with_annual_yield(
            merge_spans(spans, SERIES_KEY), SERIES_KEY
        ),
    )


def track_series_yields(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored first price, final price and annualized yield of each series.

    Prices are ordered by step, so late, duplicate and out-of-order records are handled correctly.
    Series are unbounded, so their aggregates are stored in the table instead of streaming state.
    """
    prices = read_parquet_stream(spark, inbox, PRICE_SCHEMA, files_per_batch)
    table = series_yield_table(spark, output_dir)
    return merge_stream(to_price_spans(prices, SERIES_KEY), table).drop(
        "first_step", "final_step"
    )
