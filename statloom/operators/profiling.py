"""Data profiling: row counts, sample rows, column types and value distributions."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from statloom.operators.descriptive import numeric_summary
from statloom.operators.reshape import union_with_label
from statloom.sources.tables import literal_table

# Maps each numeric profile statistic to its source column in numeric_summary.
_PROFILE_STATISTICS = {
    "min": "minimum",
    "q1": "q1",
    "median": "median",
    "mean": "mean",
    "q3": "q3",
    "max": "maximum",
    "missing": "n_missing",
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``records`` per ``table_name`` in a single query."""
    counts = {
        name: df.agg(F.count("*").alias("records")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def sample_cells(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows in long format, with values cast to strings.

    The result has one row per ``row_no`` and ``column_name``. Spark stops reading as soon as it
    has enough rows.
    """
    sample_rows = df.select(*(F.col(name).cast("string") for name in df.columns)).take(
        num_rows
    )
    cells = [
        (row_no, name, cell)
        for row_no, row in enumerate(sample_rows, start=1)
        for name, cell in zip(df.columns, row)
    ]
    return literal_table(
        df.sparkSession, cells, "row_no int, column_name string, cell string"
    )


def describe_columns(df: DataFrame, categories: Collection[str] = ()) -> DataFrame:
    """Return each column's ``position``, ``data_type`` and ``kind``.

    ``kind`` is 'id', 'time', 'numeric' or 'categorical'. ``categories`` lists numeric columns to
    treat as categorical.
    """

    def describe_field(position: int, field: StructField) -> tuple:
        data_type = field.dataType.simpleString().removesuffix("_ntz")
        if field.name.endswith("_id"):
            kind = "id"
        elif data_type in ("date", "timestamp"):
            kind = "time"
        elif isinstance(field.dataType, NumericType) and field.name not in categories:
            kind = "numeric"
        else:
            kind = "categorical"
        return field.name, position, data_type, kind

    return literal_table(
        df.sparkSession,
        [
            describe_field(position, field)
            for position, field in enumerate(df.schema, start=1)
        ],
        "column_name string, position int, data_type string, kind string",
    )


def profile_columns(df: DataFrame, categories: Collection[str] = ()) -> DataFrame:
    """Return :func:`describe_columns` plus exact null and distinct counts.

    Columns are unpivoted into one value column per data type, which avoids lossy casts and keeps
    shuffled rows narrow. A ``countDistinct`` per column would shuffle rows as wide as the table.
    """
    types = sorted({data_type for _, data_type in df.dtypes})

    def to_struct(position: int, name: str, data_type: str) -> Column:
        values = (
            F.col(name) if dtype == data_type else F.lit(None).cast(dtype)
            for dtype in types
        )
        return F.struct(
            F.lit(position).alias("position"),
            F.col(name).isNull().alias("is_null"),
            *(value.alias(f"slot{i}") for i, value in enumerate(values)),
        )

    structs = [
        to_struct(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    unpivoted = df.select(F.inline(F.array(*structs)))
    counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum(F.when(F.col("is_null"), F.col("count"))).alias("n_null"),
            F.count_if(~F.col("is_null")).alias("n_distinct"),
        )
    )
    column_metadata = describe_columns(df, categories)
    joined = column_metadata.join(F.broadcast(counts), "position", "left")
    return joined.select(*column_metadata.columns, "n_null", "n_distinct").fillna(0)


def profile(
    df: DataFrame, numeric_columns: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Compute numeric summary statistics, categorical level counts and missing value counts.

    The result is in long format: ``column_name``, ``statistic``, ``level`` (for counts) and
    ``result``.
    """
    stats = numeric_summary(df, numeric_columns).select(
        F.col("variable").alias("column_name"),
        *(
            F.col(source).cast("double").alias(name)
            for name, source in _PROFILE_STATISTICS.items()
        ),
    )
    numeric_profile = stats.unpivot(
        "column_name", list(_PROFILE_STATISTICS), "statistic", "result"
    )

    str_df = df.select(*(F.col(name).cast("string") for name in categories))
    levels = str_df.unpivot([], list(categories), "column_name", "level").withColumn(
        "n", F.lit(1)
    )
    zero_null_counts = literal_table(
        df.sparkSession,
        [(name, None, 0) for name in categories],
        "column_name string, level string, n int",
    )
    categorical_profile = (
        levels.unionByName(zero_null_counts)
        .groupBy("column_name", "level")
        .agg(F.sum("n").cast("double").alias("result"))
        .withColumn(
            "statistic", F.when(F.col("level").isNull(), "missing").otherwise("count")
        )
    )
    combined = categorical_profile.unionByName(
        numeric_profile, allowMissingColumns=True
    )
    return combined.select("column_name", "statistic", "level", "result")
