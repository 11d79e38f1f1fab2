"""Incrementally update the yearly production report from new, late and revised figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.aggregates import latest_per_key
from statloom.operators.joins import join_stored
from statloom.plans.production.reports import PIVOT_CELLS
from statloom.plans.production.tables import FACT_KEY, FACT_SCHEMA, load_star_schema
from statloom.sources.store import MergedTable, TableStore
from statloom.streaming.incremental import run_available_now, read_parquet_stream

_REPORT_KEY = ("area_code", "item_code", "year")
_FIGURE_COLUMNS = ("element_code", "element", "loaded_at", "value")
_REPORT_SCHEMA = (
    "area_code bigint, item_code bigint, year int, area string, item string, "
    "area_harvested double, production double, yield_value double, updated_at timestamp_ntz, "
    "figures array<struct<"
    "element_code: bigint, element: string, loaded_at: timestamp_ntz, value: double>>"
)


def yearly_report_table(
    spark: SparkSession, output_dir: str | None = None
) -> MergedTable:
    """Return the report table. Rows retain their source ``figures`` so each can be revised."""
    store = TableStore(spark, output_dir)
    return MergedTable(store, "yearly_report", _REPORT_SCHEMA, _build_yearly_report)


def quarantine_table(spark: SparkSession, output_dir: str | None = None) -> MergedTable:
    """Return the table of rejected rows and their rejection ``reasons``."""
    schema = f"{FACT_SCHEMA}, reasons array<string>"
    return MergedTable(
        TableStore(spark, output_dir), "quarantine", schema, lambda rows: rows
    )


def refresh_yearly_report(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    *,
    dimensions_dir: str,
) -> DataFrame:
    """Update the stored harvested area, production and yield of each area, item and year.

    Rows with a code missing from the dimension tables in ``dimensions_dir`` are quarantined. The
    rest are deduplicated by fact key, keeping the latest ``loaded_at`` and then the largest value.
    The report is therefore unaffected by duplicates, batching, arrival order and restarts.
    """
    report = yearly_report_table(spark, output_dir)
    quarantine = quarantine_table(spark, report.store.root)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = _enrich_and_validate(
            batch_df, dimensions_dir, keys_like=batch_df
        )
        quarantine.merge(
            validated_df.filter("size(reasons) > 0").select(
                *batch_df.columns, "reasons"
            ),
            batch_id,
        )
        figures = F.array(F.struct(*_FIGURE_COLUMNS)).alias("figures")
        # Repartition before joining the dimension names, which would double the shuffle size.
        enriched_df = _enrich_and_validate(
            batch_df.repartition(*_REPORT_KEY), dimensions_dir, keys_like=batch_df
        )
        accepted_df = enriched_df.filter("size(reasons) = 0").select(
            *_REPORT_KEY, "area", "item", figures
        )
        report.merge(accepted_df, batch_id)

    fact_stream = read_parquet_stream(spark, inbox, FACT_SCHEMA, files_per_batch)
    run_available_now(
        fact_stream.writeStream.foreachBatch(merge_batch), report.store, report.name
    )
    return report.read().drop("figures")


def _enrich_and_validate(
    facts: DataFrame, dimensions_dir: str, keys_like: DataFrame
) -> DataFrame:
    star = load_star_schema(facts.sparkSession, dimensions_dir, facts)
    enriched_df, reasons = facts, []
    for dimension in (star.areas, star.items, star.elements):
        dimension_df = dimension.table.withColumn(
            f"_known_{dimension.name}", F.lit(True)
        )
        enriched_df = join_stored(enriched_df, dimension_df, dimension.code, keys_like)
        reasons.append(
            F.when(F.isnull(f"_known_{dimension.name}"), f"unknown_{dimension.name}")
        )
    return enriched_df.withColumn("reasons", F.array_compact(F.array(*reasons)))


def _build_yearly_report(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per area, item and year. Both aggregations share a single shuffle."""
    figures = rows.repartition(*_REPORT_KEY).select(
        *_REPORT_KEY, "area", "item", F.inline("figures")
    )
    latest_figures = latest_per_key(figures, FACT_KEY, ["loaded_at", "value"])
    pivot_exprs = (
        F.sum(F.when(F.col("element") == element, F.col("value"))).alias(name)
        for name, element in PIVOT_CELLS.items()
    )
    return latest_figures.groupBy(*_REPORT_KEY).agg(
        *(F.max_by(name, "loaded_at").alias(name) for name in ("area", "item")),
        *pivot_exprs,
        F.max("loaded_at").alias("updated_at"),
        F.collect_list(F.struct(*_FIGURE_COLUMNS)).alias("figures"),
    )
