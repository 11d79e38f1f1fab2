"""Reassemble multiline records from delimited files in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.runtime import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def assemble_records(text_df: DataFrame, separator: str) -> DataFrame:
    """Assemble lines into a ``record`` column, skipping headers and blank records.

    ``text_df`` must be a text file scan split on line feeds. A quote opens a quoted field only at
    the start of the field, so a stray quote such as 5" does not cause lines to be merged.
    """
    sep = "".join(f"\\x{{{ord(character):x}}}" for character in separator)
    unquoted_pattern = f"(?:(?!{sep}).)*+"
    quoted_pattern = '(?:[^"]++|"")*+'
    field_pattern = f'(?:"{quoted_pattern}"|(?!")){unquoted_pattern}'
    tail_pattern = f"(?:{sep}{field_pattern})*+\\z"
    lines = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS id",
            "value",
        )
        .selectExpr("*", r"posexplode(split(value || '\n', '(?<=\r)')) AS (part, line)")
        .select(
            "file",
            "block",
            F.struct("block", "id", "part").alias("place"),
            "line",
            (~F.col("line").rlike(f"(?s)\\A{field_pattern}{tail_pattern}"))
            .cast("int")
            .alias("opens"),
            (
                ~F.col("line").rlike(
                    f'(?s)\\A{quoted_pattern}"{unquoted_pattern}{tail_pattern}'
                )
            )
            .cast("int")
            .alias("stays"),
        )
    )
    # Each line preserves the in-quotes state, toggles it, or sets it regardless of its prior value.
    sum_template = "nvl({}, 0) + nvl({}, 0)"
    lines = _with_preceding_aggregate(
        lines, "flips", "sum({})", "int(opens > stays)", sum_template
    )
    lines = _with_preceding_aggregate(
        lines, "base", "last({}, true)", "if(opens = stays, opens - flips, NULL)"
    )
    lines = lines.withColumn("starts", F.expr("pmod(nvl(base, 0) + flips, 2) = 0"))
    lines = lines.filter(~(F.col("starts") & F.col("line").rlike(r"\A *[\r\n]\z")))
    lines = _with_preceding_aggregate(
        lines, "previous", "max({})", "if(starts, place, NULL)"
    )
    record_text = F.expr(
        "array_join(sort_array(collect_list(struct(place, line))).line, '')"
    )
    return (
        lines.groupBy("file", F.expr("if(starts, place, previous)"))
        .agg(
            record_text.alias("record"),
            F.bool_or(F.isnull("previous")).alias("is_header"),
        )
        .filter("NOT is_header")
        .selectExpr("left(record, length(record) - 1) AS record")
    )


def _with_preceding_aggregate(
    lines: DataFrame,
    output_col: str,
    agg_template: str,
    value_expr: str,
    combine_template: str = "nvl({}, {})",
) -> DataFrame:
    """Add a running aggregate over the preceding lines of each file.

    The aggregate is computed within each block, then combined with the totals of earlier blocks.
    """
    within_block_sql = f"{agg_template.format(value_expr)} OVER (PARTITION BY file, block ORDER BY place {_PRECEDING_ROWS_FRAME})"
    lines = materialize(lines.selectExpr("*", f"{within_block_sql} AS own"))
    total_expr = F.expr(
        f"max_by({combine_template.format(value_expr, 'own')}, place) AS total"
    )
    across_blocks_sql = f"{agg_template.format('total')} OVER (PARTITION BY file ORDER BY block {_PRECEDING_ROWS_FRAME})"
    block_totals = lines.groupBy("file", "block").agg(total_expr)
    preceding_totals = F.broadcast(
        block_totals.selectExpr("file", "block", f"{across_blocks_sql} AS carry")
    )
    combined = F.expr(combine_template.format("own", "carry"))
    return (
        lines.join(preceding_totals, ["file", "block"])
        .withColumn(output_col, combined)
        .drop("own", "carry")
    )
