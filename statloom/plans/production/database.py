"""Catalog registration, row counts and samples for the production tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.profiling import row_counts, sample_cells
from statloom.operators.reshape import union_with_label
from statloom.plans.production.tables import SCHEMAS
from statloom.runtime import parallel_map
from statloom.sources import catalog
from statloom.sources.store import TableStore


def database_name(data_dir: str) -> str:
    """Derive a unique catalog database name from a hash of the data directory path."""
    return f"production_{hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]}"


def database_names(data_dir: str) -> tuple[str, str]:
    """Return the names of the main database and the scratch database for its metadata."""
    return database_name(data_dir), f"{database_name(data_dir)}_scratch"


def count_table_name(data_dir: str) -> str:
    """Return the row count table's name, in the scratch database so it is not itself counted."""
    return f"{database_names(data_dir)[1]}.table_counts"


def open_database(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Register the production tables and return every table in their database."""
    catalog.register_tables(spark, database_name(data_dir), data_dir, SCHEMAS)
    return catalog.load_database_tables(spark, database_name(data_dir))


def table_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each table's row count in a catalog table, then write the complete result."""
    first_table, *other_tables = open_database(spark, data_dir).items()
    counts_table = count_table_name(data_dir)
    catalog.create_database(spark, counts_table.partition(".")[0])
    catalog.create_table_as(
        row_counts(dict([first_table])), counts_table, TableStore(spark)
    )
    row_counts(dict(other_tables)).write.insertInto(counts_table)
    return TableStore(spark, output_dir).replace(
        "table_counts", spark.table(counts_table)
    )


def table_samples(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return sample rows from every table in long format, with one row per cell."""
    tables = open_database(spark, data_dir)
    samples = parallel_map(spark, lambda df: sample_cells(df, rows), tables.values())
    return union_with_label(dict(zip(tables, samples)), "table_name")
