"""Human-readable reports over the production facts.

Areas include both countries and country groups, so values are never summed across areas. Unless
stated otherwise, duplicates and revisions of a fact are treated as separate rows. Reports group by
code first and then join dimension names onto the smaller result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.aggregates import decimal_mean
from statloom.operators.ordering import number_rows
from statloom.operators.quantiles import approximate_quantiles, explode_quantiles
from statloom.operators.ranking import top_k_per_group
from statloom.operators.reshape import pivot_sums
from statloom.operators.star import (
    join_dimension_names,
    count_facts,
    filter_facts_by_name,
    filter_facts_by_dimensions,
)
from statloom.plans.production.tables import (
    AREA_HARVESTED,
    PRODUCTION,
    YIELD,
    ProductionStar,
    load_star_schema,
)
from statloom.runtime import materialize
from statloom.sources.catalog import table_function
from statloom.sources.tables import literal_table

# Default area and item codes for reports, and substrings that match their names.
AREA_CODE, ITEM_CODE = 33, 515
AREA_FRAGMENT, ITEM_FRAGMENT = "Canada", "apple"

# Default (area name, item name) pairs for the name lookup.
LOOKUP_PAIRS = (
    ("Tavrixo", "Lurkes berries"),
    ("Pelruv Isles", "Ondsyl cane"),
    ("All Lands", "Mavnor oxen"),
)

# Maps each yearly pivot column to the element it sums.
PIVOT_CELLS = {
    "area_harvested": AREA_HARVESTED,
    "production": PRODUCTION,
    "yield_value": YIELD,
}

LOOKUP_FUNCTION = "production_figures"
SLICE_VIEW = "production_slice"

REPORT_COLUMNS = ("area", "item", "year", "element", "value", "unit")
_SERIES_KEY = ("area_code", "item_code")


def name_search(
    spark: SparkSession,
    data_dir: str,
    area_fragment: str = AREA_FRAGMENT,
    item_fragment: str = ITEM_FRAGMENT,
) -> DataFrame:
    """Find item and area codes by name substring, with the fact count for each."""
    star = load_star_schema(spark, data_dir)
    items = star.items.containing(item_fragment)
    areas = star.areas.containing(area_fragment)
    return count_facts(star.facts, {"item": items, "area": areas})


def item_facts(
    spark: SparkSession, data_dir: str, item_code: int = ITEM_CODE
) -> DataFrame:
    """Return the raw fact rows for one item."""
    return load_star_schema(spark, data_dir).narrowed_to(None, item_code).facts


def named_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts joined to their area, item and element names."""
    star = load_star_schema(spark, data_dir)
    return join_dimension_names(star.facts, star.areas, star.items, star.elements)


def slice_report(
    spark: SparkSession,
    data_dir: str,
    area_code: int = AREA_CODE,
    item_code: int = ITEM_CODE,
) -> DataFrame:
    """Return the facts for one area and item with dimension names, numbered by year and element.

    Also registers the report as the temporary view ``production_slice`` for other queries.
    """
    star = load_star_schema(spark, data_dir).narrowed_to(area_code, item_code)
    joined_df = join_dimension_names(
        star.facts, star.areas, star.items, star.elements
    ).select(*REPORT_COLUMNS)
    report = with_fact_positions(joined_df).select("position", *REPORT_COLUMNS)
    report.createOrReplaceTempView(SLICE_VIEW)
    return report.orderBy("position")


def name_lookup(
    spark: SparkSession, data_dir: str, pairs: Sequence[tuple[str, str]] = LOOKUP_PAIRS
) -> DataFrame:
    """Look up facts for (area name, item name) pairs using a SQL table function."""
    star = load_star_schema(spark, data_dir)
    calls = literal_table(
        spark,
        [(call_no, *pair) for call_no, pair in enumerate(pairs, start=1)],
        "call_no int, wanted_area string, wanted_item string",
    )
    areas = star.areas.named(*(area for area, _ in pairs))
    items = star.items.named(*(item for _, item in pairs))
    joined_df = join_dimension_names(
        filter_facts_by_dimensions(star.facts, items, areas), star.elements
    ).select(*REPORT_COLUMNS)
    with table_function(
        LOOKUP_FUNCTION, joined_df, {"area_name": "area", "item_name": "item"}
    ):
        # Spark rewrites the lateral calls as one join, so they share a single scan.
        lateral_clause = f"LATERAL {LOOKUP_FUNCTION}(wanted_area, wanted_item) AS found"
        return spark.sql(
            f"SELECT call_no, found.* FROM {{calls}}, {lateral_clause}", calls=calls
        )


def top_yield_years(
    spark: SparkSession,
    data_dir: str,
    area_code: int | None = None,
    item_code: int | None = None,
    years: int = 5,
) -> DataFrame:
    """Return the years with the highest yield per area and item. Nulls sort last."""
    star = load_star_schema(spark, data_dir).narrowed_to(area_code, item_code)
    return _extreme_years(star, YIELD, F.desc_nulls_last("value"), years)


def lowest_harvest_years(
    spark: SparkSession,
    data_dir: str,
    area_code: int | None = None,
    item_code: int | None = None,
    years: int = 5,
) -> DataFrame:
    """Return the years with the smallest harvested area per area and item. Nulls sort first."""
    star = load_star_schema(spark, data_dir).narrowed_to(area_code, item_code)
    return _extreme_years(star, AREA_HARVESTED, F.asc_nulls_first("value"), years)


def element_averages(
    spark: SparkSession,
    data_dir: str,
    area_code: int | None = None,
    item_code: int | None = None,
) -> DataFrame:
    """Average the yearly values per area, item, element name and unit, exact to two decimals."""
    star = load_star_schema(spark, data_dir).narrowed_to(area_code, item_code)
    keys = [*_SERIES_KEY, "element", "unit"]
    means = (
        join_dimension_names(star.facts, star.elements)
        .groupBy(*keys)
        .agg(decimal_mean("value").alias("average_value"))
    )
    return star.name_area_and_item(means).select(*keys, "area", "item", "average_value")


def yearly_pivot(
    spark: SparkSession,
    data_dir: str,
    area_code: int | None = None,
    item_code: int | None = None,
) -> DataFrame:
    """Pivot harvested area, production and yield into one row per area, item and year."""
    star = load_star_schema(spark, data_dir).narrowed_to(area_code, item_code)
    keys = [*_SERIES_KEY, "year"]
    pivot_df = pivot_sums(
        join_dimension_names(star.facts, star.elements),
        keys,
        "element",
        PIVOT_CELLS,
        "value",
    )
    return star.name_area_and_item(pivot_df).select(*keys, "area", "item", *PIVOT_CELLS)


def value_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate value percentiles per item, element and unit, within 0.1% rank error."""
    facts = load_star_schema(spark, data_dir).facts
    quantiles = approximate_quantiles(
        facts, "value", percents, ["item_code", "element_code", "unit"]
    )
    return explode_quantiles(quantiles, percents).select(
        "item_code", "element_code", "unit", "percent", "n", "quantile"
    )


def with_fact_positions(
    facts: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``position`` row number within each group, ordered by year, element, value and unit."""
    # Duplicate rows need a tiebreaker. The ID is non-deterministic, so materialize it first.
    facts_with_id = materialize(
        facts.withColumn("_row", F.monotonically_increasing_id())
    )
    order_by = ["year", "element", "value", "unit", "_row"]
    return number_rows(facts_with_id, order_by, "position", partition_by).drop("_row")


def _extreme_years(
    star: ProductionStar, element: str, order_by: Column, years: int
) -> DataFrame:
    facts = filter_facts_by_name(star.facts, star.elements, element)
    top_k_df = top_k_per_group(facts, _SERIES_KEY, [order_by, "year", "unit"], years)
    return star.name_area_and_item(top_k_df).select(
        *_SERIES_KEY, "place", "area", "item", "year", "value", "unit"
    )
