"""End-to-end production reporting jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.star import (
    Dimension,
    join_dimension_names,
    count_facts,
    filter_facts_by_dimensions,
)
from statloom.plans.production import database, reports
from statloom.plans.production.tables import load_star_schema
from statloom.sources import catalog
from statloom.sources.store import TableStore


def production_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area_code: int = reports.AREA_CODE,
    item_code: int = reports.ITEM_CODE,
    area_fragment: str = reports.AREA_FRAGMENT,
    item_fragment: str = reports.ITEM_FRAGMENT,
) -> DataFrame:
    """Write a database overview and all reports for one area and item.

    Returns the yearly pivot. Temporary catalog objects are dropped on exit, and any left over
    from an interrupted run are replaced.
    """
    store = TableStore(spark, output_dir)
    report_args = spark, data_dir, area_code, item_code
    star = load_star_schema(spark, data_dir).narrowed_to(area_code, item_code)
    name_pair = _get_single_name(star.areas), _get_single_name(star.items)
    report_builders = {
        "table_samples": partial(database.table_samples, spark, data_dir),
        "name_search": partial(
            reports.name_search, spark, data_dir, area_fragment, item_fragment
        ),
        "name_lookup": partial(reports.name_lookup, spark, data_dir, [name_pair]),
        "slice_report": partial(reports.slice_report, *report_args),
        "top_yield_years": partial(reports.top_yield_years, *report_args),
        "lowest_harvest_years": partial(reports.lowest_harvest_years, *report_args),
        "element_averages": partial(reports.element_averages, *report_args),
        "yearly_pivot": partial(reports.yearly_pivot, *report_args),
    }

    try:
        with catalog.scratch_databases(spark, *database.database_names(data_dir)):
            database.table_counts(spark, data_dir, store.root)
            outputs = store.replace_all(report_builders)
    finally:
        catalog.drop_table_function(spark, reports.LOOKUP_FUNCTION)
        spark.catalog.dropTempView(reports.SLICE_VIEW)
    pivot_df = outputs["yearly_pivot"].select(
        "area", "item", "year", *reports.PIVOT_CELLS
    )
    return pivot_df.orderBy("year")


def production_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area: str = reports.AREA_FRAGMENT,
    item: str = reports.ITEM_FRAGMENT,
) -> DataFrame:
    """Report the facts for every area and item whose names contain the given substrings.

    Writes ``matches`` (matching names and codes) and ``figures`` (each pair's facts, numbered by
    year and element). Only facts with matching codes are read.
    """
    star = load_star_schema(spark, data_dir)
    areas = star.areas.containing(area)
    items = star.items.containing(item)
    keys = ["area_code", "item_code"]

    def build_fact_report() -> DataFrame:
        joined_df = join_dimension_names(
            filter_facts_by_dimensions(star.facts, items, areas), star.elements
        )
        numbered_df = reports.with_fact_positions(
            joined_df.select(*keys, *reports.REPORT_COLUMNS), keys
        )
        return numbered_df.select(*keys, "position", *reports.REPORT_COLUMNS)

    count_matches = partial(count_facts, star.facts, {"item": items, "area": areas})
    outputs = TableStore(spark, output_dir).replace_all(
        {"figures": build_fact_report, "matches": count_matches}
    )
    return outputs["figures"].orderBy(*keys, "position")


def _get_single_name(dimension: Dimension) -> str | None:
    return dimension.table.agg({dimension.name: "max"}).first()[0]
