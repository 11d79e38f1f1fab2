"""Parse and validate raw sale lines, and build the curated houses table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.numbers import format_quotient
from statloom.operators.reshape import drop_columns, summarize
from statloom.plans.houses.tables import (
    SALE_FIELDS,
    UNUSED_COLUMNS,
    load_houses,
    load_lines,
    with_price_per_square_foot,
)
from statloom.sources.delimited import check_fields, parse_lines, typed_fields
from statloom.sources.store import TableStore


def parse_sales(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw lines into typed sales, mapping fields by position because headers vary by file."""
    return parse_lines(lines, "line", SALE_FIELDS, keep)


def to_curated_houses(houses: DataFrame) -> DataFrame:
    """Drop unused columns and add the price per square foot."""
    return with_price_per_square_foot(drop_columns(houses, UNUSED_COLUMNS))


def typed_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw lines and write them as a typed table. Unparseable fields become null."""
    sales = parse_sales(load_lines(spark, data_dir), keep=["line_id"])
    return TableStore(spark, output_dir).replace("typed_sales", sales)


def field_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing and invalid fields per file and column.

    Lines with an invalid field are listed in the ``unreadable_lines`` table. Both outputs are
    derived from persisted per-line validation results, so the text is parsed only once.
    """
    store = TableStore(spark, output_dir)
    checked_lines = check_fields(
        load_lines(spark, data_dir), "line", SALE_FIELDS, ["file_name", "line_no"]
    )
    check_results = store.replace("line_verdicts", checked_lines)
    store.replace(
        "unreadable_lines", check_results.filter(F.size("invalid") > 0).drop("missing")
    )

    field_stats_sql = ", ".join(f"""struct(
            '{field.name}' AS column_name,
            count(*) AS n_lines,
            count_if(array_contains(missing, '{field.name}')) AS n_missing,
            count_if(array_contains(invalid, '{field.name}')) AS n_invalid,
            min(if(array_contains(invalid, '{field.name}'), line_no, NULL)) AS first_invalid_line
        )""" for field in typed_fields(SALE_FIELDS))
    file_stats = summarize(
        check_results, ["file_name"], tallies=f"array({field_stats_sql})"
    )
    return file_stats.select("file_name", F.inline("tallies"))


def rebuild_houses_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a staging copy of the houses table, then overwrite it with the curated version.

    Returns the stored rows with ``price_label``, the formatted price per square foot, and
    ``ratio_ok``, which is 1 where the stored ratio matches the recomputed value.
    """
    store = TableStore(spark, output_dir)
    staged = store.replace("house_prices", load_houses(spark, data_dir))
    curated = store.replace("house_prices", to_curated_houses(staged))
    price_col = "lastsoldprice"
    area_col = "finishedsqft"
    ratio_matches = F.col("price_per_square_foot").eqNullSafe(
        F.try_divide(price_col, area_col)
    )
    return curated.withColumns(
        {
            "price_label": format_quotient(price_col, area_col),
            "ratio_ok": ratio_matches.cast("int"),
        }
    )
