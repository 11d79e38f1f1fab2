"""Read and write CSV and TSV files with headers, and parse raw lines by field position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statloom.functions.parsing import parse_as, split_fields, unquote
from statloom.functions.sql import quoted, sql_string
from statloom.sources.records import assemble_records

# Escape quotes by doubling them and disable trimming, so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SENTINEL_CHAR = "\ufffe"

# Candidate types for numeric type inference, narrowest first.
_NUMBER_TYPES = ("int", "bigint", "double")


def delimited_writer(df: DataFrame, separator: str = ",") -> DataFrameWriter:
    """Return a CSV writer that adds a header to each file and writes nulls as empty fields."""
    return df.write.format("csv").options(sep=separator, emptyValue="", **_CSV_OPTIONS)


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write ``df`` as delimited files to ``path``, which must not already exist."""
    delimited_writer(df, separator).save(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    separator: str = ",",
    multiline: bool | None = None,
    texts: Sequence[str] = (),
) -> DataFrame:
    """Read delimited files that each start with a header.

    An explicit ``schema`` is applied by position and unparseable fields become null. Otherwise,
    column names come from the header and a full scan infers int, bigint, double or string types.
    Columns listed in ``texts`` remain strings even if they contain only digits.

    Large files are split across tasks. A quick pre-scan detects files that may contain quoted line
    breaks, and their lines are reassembled into records. Setting ``multiline`` skips the pre-scan,
    but ``multiline=True`` reads each file in a single task.
    """

    def read_csv(use_multiline: bool) -> DataFrame:
        reader = spark.read.options(
            **_CSV_OPTIONS, sep=separator, multiLine=use_multiline
        )
        return (reader.schema(schema) if schema else reader).csv(path)

    df = read_csv(bool(multiline))
    if multiline is None and (multiline_files := _find_multiline_files(spark, path)):
        is_multiline = F.col("_metadata.file_path").isin(multiline_files)
        records = assemble_records(
            spark.read.text(path, lineSep="\n").filter(is_multiline), separator
        )
        options = {
            key: str(value) for key, value in {**_CSV_OPTIONS, "sep": separator}.items()
        }
        fields = F.from_csv("record", df.schema.toDDL(), options).alias("fields")
        df = (
            df.filter(~is_multiline)
            .select("*")
            .union(records.select(fields).select("fields.*"))
        )
    return df if schema else _infer_numeric_types(df, texts)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column, skipping blank lines and each file's header."""
    options = {**_CSV_OPTIONS, "quote": "", "sep": _SENTINEL_CHAR}
    return spark.read.options(**options).schema("line string").csv(path)


def parse_lines(
    df: DataFrame, line_col: str, schema: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse raw CSV lines into the typed columns of ``schema``, matching fields by position.

    An empty, missing or unparseable field becomes null without affecting the rest of the row.
    """
    fields = StructType.fromDDL(schema)
    parse_exprs = (
        f"{_parse_field_sql(field)} AS {quoted(field.name)}" for field in fields
    )
    return _extract_raw_fields(df, line_col, fields, keep_cols).selectExpr(
        *map(quoted, keep_cols), *parse_exprs
    )


def check_fields(
    df: DataFrame, line_col: str, schema: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the names of the ``missing`` and ``invalid`` numeric and date fields in each line."""
    missing_exprs, invalid_exprs = [], []
    for field in typed_fields(schema):
        column = quoted(field.name)
        name_literal = sql_string(field.name)
        missing_exprs.append(f"if({column} IS NULL, {name_literal}, NULL)")
        invalid_exprs.append(
            f"if({column} IS NOT NULL AND {_parse_field_sql(field)} IS NULL, {name_literal}, NULL)"
        )
    return _extract_raw_fields(
        df, line_col, StructType.fromDDL(schema), keep_cols
    ).selectExpr(
        *map(quoted, keep_cols),
        f"array_except(array({', '.join(missing_exprs)}), array(NULL)) AS missing",
        f"array_except(array({', '.join(invalid_exprs)}), array(NULL)) AS invalid",
    )


def typed_fields(schema: str) -> list[StructField]:
    """Return the non-string fields of ``schema``, for which parsing can fail."""
    return [
        field for field in StructType.fromDDL(schema) if field.dataType != StringType()
    ]


def _extract_raw_fields(
    df: DataFrame, line_col: str, fields: StructType, keep_cols: Sequence[str]
) -> DataFrame:
    """Extract each field as a trimmed string, or null if it is empty or missing."""
    field_exprs = (
        f"nullif(trim({unquote(f'get(_fields, {position})')}), '') AS {quoted(name)}"
        for position, name in enumerate(fields.names)
    )
    split_df = df.selectExpr("*", f"{split_fields(quoted(line_col))} AS _fields")
    return split_df.selectExpr(*map(quoted, keep_cols), *field_exprs)


def _parse_field_sql(field: StructField) -> str:
    return parse_as(quoted(field.name), field.dataType)


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of files that contain a line with unbalanced quotes."""
    has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
    files = (
        spark.read.text(path)
        .filter(has_unbalanced_quotes)
        .select("_metadata.file_path")
        .distinct()
    )
    return [file for (file,) in files.collect()]


def _infer_numeric_types(df: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Cast each all-numeric column not in ``texts`` to the narrowest type that fits its values."""
    type_exprs = {}
    for name in (name for name in df.columns if name not in texts):
        column = quoted(name)
        cast_checks = (
            f"bool_and({column} IS NULL OR try_cast({column} AS {dtype}) IS NOT NULL)"
            for dtype in _NUMBER_TYPES
        )
        cases = " ".join(
            f"WHEN {check} THEN '{dtype}'"
            for check, dtype in zip(cast_checks, _NUMBER_TYPES)
        )
        type_exprs[name] = f"CASE WHEN count({column}) = 0 THEN NULL {cases} END"
    dtypes = (
        dict(zip(type_exprs, df.selectExpr(*type_exprs.values()).first()))
        if type_exprs
        else {}
    )
    return df.withColumns(
        {
            name: F.col(quoted(name)).cast(dtype)
            for name, dtype in dtypes.items()
            if dtype
        }
    )
