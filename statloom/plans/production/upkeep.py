"""Build, validate and update the stored star schema."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.aggregates import latest_per_key
from statloom.operators.reshape import drop_columns, summarize
from statloom.operators.star import audit_facts
from statloom.plans.production.tables import FACT_KEY, FACT_SCHEMA, load_star_schema
from statloom.runtime import materialize
from statloom.sources.store import MergedTable, TableStore

_NAMED_DIMENSIONS = ("area", "item", "element")


def build_star_schema(extract: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Split a denormalized extract into a fact table and four dimension tables, and write them.

    Returns all dimension members, each with the number of fact rows that reference it. The
    extract is scanned twice: once to write the facts and once to count all members.
    """
    store = TableStore(extract.sparkSession, output_dir)
    stack_args = ", ".join(
        f"'{name}', {name}_code, {name}" for name in _NAMED_DIMENSIONS
    )
    unpivoted_df = extract.selectExpr(
        f"stack(4, {stack_args}, 'unit', bigint(NULL), unit) AS (dimension, code, name)"
    )
    counts = summarize(
        unpivoted_df.filter("dimension != 'unit' OR name IS NOT NULL"),
        unpivoted_df.columns,
        n="count(*)",
    )
    # Units are keyed by name. Other dimensions count facts per code, even if it has several names.
    count_expr = (
        "sum(n) OVER (PARTITION BY dimension, code, if(dimension = 'unit', name, NULL))"
    )
    members = materialize(
        counts.selectExpr(*unpivoted_df.columns, f"{count_expr} AS fact_rows")
    )

    def build_dimension(name: str) -> DataFrame:
        dimension_df = members.filter(F.col("dimension") == name)
        return dimension_df.selectExpr(f"code AS {name}_code", f"name AS {name}").drop(
            "unit_code"
        )

    builders = {
        name: partial(build_dimension, name) for name in (*_NAMED_DIMENSIONS, "unit")
    }
    store.replace_all(
        builders | {"facts": partial(drop_columns, extract, _NAMED_DIMENSIONS)}
    )
    return members


def integrity_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the facts that fail each of seven integrity checks, and write them for inspection.

    ``failing_facts`` holds each distinct failing row with its ``copies`` count and
    ``failed_checks``. Among identical rows, all but the first count towards ``extra_copy``.
    """
    star = load_star_schema(spark, data_dir)
    dimensions = {
        "area": star.areas,
        "item": star.items,
        "element": star.elements,
        "flag": star.flags,
    }
    audit_df = audit_facts(star.facts, FACT_KEY, "value", dimensions)
    base_columns = [*star.facts.columns, "copies"]
    checks = [name for name in audit_df.columns if name not in base_columns]
    failed_checks = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in checks))
    )
    failing_df = audit_df.select(*base_columns, failed_checks.alias("failed_checks"))
    stored_df = TableStore(spark, output_dir).replace("failing_facts", failing_df)

    def build_failure_count_sql(check: str) -> str:
        count_expr = "copies - 1" if check == "extra_copy" else "copies"
        return f"zeroifnull(sum({count_expr}) FILTER (WHERE array_contains(failed_checks, '{check}')))"

    totals = summarize(
        stored_df, [], **{check: build_failure_count_sql(check) for check in checks}
    )
    counts = totals.unpivot([], checks, "check_name", "failing_rows")
    return counts.withColumn("total_rows", star.facts.agg(F.count("*")).scalar())


def current_figures_table(
    spark: SparkSession, output_dir: str | None = None
) -> MergedTable:
    """Return the target table maintained by :func:`merge_revisions`."""
    precedence = ["loaded_at", "value", "unit", "flag"]
    deduplicate = partial(latest_per_key, key=FACT_KEY, precedence=precedence)
    return MergedTable(
        TableStore(spark, output_dir), "current_figures", FACT_SCHEMA, deduplicate
    )


def merge_revisions(
    spark: SparkSession, batches: Iterable[DataFrame], output_dir: str | None = None
) -> DataFrame:
    """Upsert batches of new, late-arriving and revised facts into ``current_figures``.

    The latest row per key is kept, so merges are idempotent and order-independent. Replay the
    batches to resume an interrupted run. Each merge writes roughly as much data as its batch.
    """
    target_table = current_figures_table(spark, output_dir)
    for batch in batches:
        target_table.merge(batch)
    return target_table.read()
