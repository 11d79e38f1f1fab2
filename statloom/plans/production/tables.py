"""The production star schema: one yearly fact table and four dimension tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.star import Dimension, join_dimension_names
from statloom.sources.tables import read_table

FACT_SCHEMA = (
    "area_code bigint, item_code bigint, element_code bigint, year int, "
    "value double, unit string, flag string, loaded_at timestamp_ntz"
)
SCHEMAS = {
    "production_data": FACT_SCHEMA,
    "production_areas": "area_code bigint, area string",
    "production_items": "item_code bigint, item string",
    "production_elements": "element_code bigint, element string",
    "production_flags": "flag string, description string",
}

# Natural key of a fact, shared by its duplicates and revisions.
FACT_KEY = ("area_code", "item_code", "element_code", "year")

# The names of the three elements that describe a harvest.
AREA_HARVESTED = "Area harvested"
PRODUCTION = "Production"
YIELD = "Yield"


@dataclass(frozen=True)
class ProductionStar:
    """The production fact table and its dimensions."""

    facts: DataFrame
    areas: Dimension
    items: Dimension
    elements: Dimension
    flags: Dimension

    def narrowed_to(
        self, area_code: int | None, item_code: int | None
    ) -> ProductionStar:
        """Return a copy filtered by area code, item code or both. None disables that filter."""
        return replace(
            self,
            facts=self.items.rows_of(
                self.areas.rows_of(self.facts, area_code), item_code
            ),
            areas=self.areas.only(area_code),
            items=self.items.only(item_code),
        )

    def name_area_and_item(self, report: DataFrame) -> DataFrame:
        """Join area and item names onto a report derived from the fact table."""
        return join_dimension_names(report, self.areas, self.items, facts=self.facts)


def load_star_schema(
    spark: SparkSession, data_dir: str, facts: DataFrame | None = None
) -> ProductionStar:
    """Load the five production tables, or only the dimensions if ``facts`` is provided."""

    def load_table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name, SCHEMAS[name])

    return ProductionStar(
        facts=load_table("production_data") if facts is None else facts,
        areas=Dimension(load_table("production_areas"), "area_code", "area"),
        items=Dimension(load_table("production_items"), "item_code", "item"),
        elements=Dimension(
            load_table("production_elements"), "element_code", "element"
        ),
        flags=Dimension(load_table("production_flags"), "flag", "description"),
    )
