"""Manage databases, tables and SQL table functions in the session catalog.

All tables created here are external, so dropping one removes its metadata but not its data files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statloom.functions.sql import sql_string
from statloom.runtime import new_shared_path
from statloom.sources.filesystem import qualify_path
from statloom.sources.store import TableStore
from statloom.sources.tables import table_path


def create_database(spark: SparkSession, database: str) -> None:
    """Create an empty database in the shared directory if it does not exist."""
    location = sql_string(new_shared_path(spark, "database"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")


@contextmanager
def scratch_databases(spark: SparkSession, *databases: str) -> Iterator[None]:
    """Drop the external tables in ``databases`` on entry and exit.

    Any of these databases that did not exist on entry is also dropped on exit.
    """

    def drop_all_tables() -> None:
        for database in filter(spark.catalog.databaseExists, databases):
            for name in _list_table_names(spark, database):
                drop_table(spark, f"{database}.{name}")

    new_databases = [db for db in databases if not spark.catalog.databaseExists(db)]
    drop_all_tables()
    try:
        yield
    finally:
        drop_all_tables()
        for database in new_databases:
            spark.sql(f"DROP DATABASE IF EXISTS {database}")


def register_tables(
    spark: SparkSession, database: str, data_dir: str, schemas: Mapping[str, str]
) -> None:
    """Register Parquet tables in ``data_dir`` as external tables in ``database``."""
    create_database(spark, database)
    for name, schema in schemas.items():
        _create_external_table(
            spark,
            f"{database}.{name}",
            table_path(data_dir, name),
            StructType.fromDDL(schema),
        )


def load_database_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return a DataFrame for each table in ``database``, keyed by table name."""
    return {
        name: spark.table(f"{database}.{name}")
        for name in _list_table_names(spark, database)
    }


def create_table_as(df: DataFrame, table: str, store: TableStore) -> None:
    """Create or replace the catalog table ``table`` with the contents of ``df``.

    The data is written before the existing table is dropped, so ``df`` can read from that table.
    """
    path = store.publish(table.rpartition(".")[2], df.write.format("parquet"))
    _create_external_table(df.sparkSession, table, path, df.schema.toNullable())


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog if it exists."""
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table; dropping it could delete its data"
        )
    spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def table_function(
    name: str, rows: DataFrame, parameters: Mapping[str, str]
) -> Iterator[None]:
    """Register a temporary SQL table-valued function that filters ``rows``.

    ``parameters`` maps each parameter to the column it is compared with for equality. Spark inlines
    every call, so the predicates are pushed down to the scans. Any existing function with this name
    is replaced, and the function is dropped on exit.
    """
    spark = rows.sparkSession
    dtypes = dict(rows.dtypes)
    signature = ", ".join(
        f"{param} {dtypes[column]}" for param, column in parameters.items()
    )
    predicate = " AND ".join(
        f"`{column}` = {param}" for param, column in parameters.items()
    )
    rows.createOrReplaceTempView(f"{name}_rows")
    try:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURNS TABLE "
            f"RETURN SELECT * FROM {name}_rows WHERE {predicate}"
        )
        yield
    finally:
        drop_table_function(spark, name)


def drop_table_function(spark: SparkSession, name: str) -> None:
    """Drop a function registered by :func:`table_function` and its backing view, if they exist."""
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.catalog.dropTempView(f"{name}_rows")


def _list_table_names(spark: SparkSession, database: str) -> list[str]:
    tables = spark.sql(f"SHOW TABLES IN {database}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def _create_external_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    drop_table(spark, table)
    # Qualify the path, since the catalog resolves relative paths against the database location.
    spark.catalog.createTable(
        table, qualify_path(spark, path), source="parquet", schema=schema
    )
