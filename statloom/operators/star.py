"""Star schema operators: dimension lookups, name searches and key integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.sql import quoted
from statloom.operators.joins import join_stored, salted_join
from statloom.operators.reshape import drop_null_rows, union_with_label, summarize

# Maximum number of codes pushed down to the fact table scan as an IN list.
MAX_IN_LIST_CODES = 1_000


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps each unique ``code`` to a ``name``."""

    table: DataFrame
    code: str
    name: str

    def only(self, code: int | None) -> Dimension:
        """Filter the dimension to one code, or keep all rows if ``code`` is None."""
        return replace(self, table=self.rows_of(self.table, code))

    def rows_of(self, df: DataFrame, code: int | None) -> DataFrame:
        """Filter ``df`` to one code of this dimension, or keep all rows if ``code`` is None."""
        return df if code is None else df.filter(F.col(self.code) == code)

    def named(self, *names: str | None) -> Dimension:
        """Filter the dimension to rows whose name exactly matches one of ``names``."""
        return replace(self, table=self.table.filter(F.col(self.name).isin(*names)))

    def containing(self, substring: str) -> Dimension:
        """Filter to names containing ``substring`` (case-insensitive, accent-sensitive)."""
        matches = F.lower(self.name).contains(F.lower(F.lit(substring)))
        return replace(self, table=self.table.filter(matches))

    def may_match(self) -> Column:
        """Build a pushdown predicate that prefilters facts by this dimension's codes.

        Above ``MAX_IN_LIST_CODES`` codes the predicate is always true, so a join is still required.
        """
        codes = [
            code for (code,) in self.table.select(self.code).take(MAX_IN_LIST_CODES + 1)
        ]
        return (
            F.col(self.code).isin(codes)
            if len(codes) <= MAX_IN_LIST_CODES
            else F.lit(True)
        )


def join_dimension_names(
    df: DataFrame, *dimensions: Dimension, facts: DataFrame | None = None
) -> DataFrame:
    """Left join each dimension's name column. Rows with an unmatched code get a null name.

    If ``df`` derives from a stored fact table, pass it as ``facts`` for cheaper hot key detection.
    """
    keys_like = df if facts is None else facts
    for dimension in dimensions:
        lookup_df = dimension.table.select(dimension.code, dimension.name)
        df = join_stored(df, lookup_df, dimension.code, keys_like)
    return df


def filter_facts_by_name(
    facts: DataFrame, dimension: Dimension, *names: str
) -> DataFrame:
    """Keep facts whose dimension name exactly matches one of ``names``, and append that name."""
    return filter_facts_by_dimensions(facts, dimension.named(*names))


def filter_facts_by_dimensions(facts: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Keep facts that have a non-null name in every filtered dimension, and append those names."""
    for dimension in dimensions:
        facts = facts.filter(dimension.may_match())
    return drop_null_rows(
        join_dimension_names(facts, *dimensions),
        [dimension.name for dimension in dimensions],
    )


def count_facts(facts: DataFrame, dimensions: Mapping[str, Dimension]) -> DataFrame:
    """Count the fact rows for every dimension member in a single scan.

    Returns the columns ``dimension``, ``code``, ``name`` and ``fact_rows``.
    """
    predicate = reduce(
        or_, (dimension.may_match() for dimension in dimensions.values())
    )
    codes = facts.filter(predicate).select(
        *(F.col(dimension.code).alias(label) for label, dimension in dimensions.items())
    )
    fact_codes = codes.unpivot([], list(dimensions), "dimension", "code")
    counts = summarize(fact_codes, fact_codes.columns, fact_rows="count(*)")
    members_by_dimension = {
        label: dimension.table.select(dimension.code, dimension.name).toDF(
            "code", "name"
        )
        for label, dimension in dimensions.items()
    }
    members = union_with_label(members_by_dimension, "dimension")
    return members.join(counts, fact_codes.columns, "left").fillna({"fact_rows": 0})


def audit_facts(
    facts: DataFrame,
    key: Sequence[str],
    value_col: str,
    dimensions: Mapping[str, Dimension],
) -> DataFrame:
    """Return distinct fact rows that fail a check, with a ``copies`` count and one flag per check.

    The flags are ``unknown_<label>`` for a non-null code missing from its dimension,
    ``null_value``, ``conflicting_value`` for a row whose key has multiple distinct values, and
    ``extra_copy`` for a duplicate row. Duplicate keys are found by aggregation and joined back,
    because a window would put all rows of a hot key into one task.
    """
    value_sql = quoted(value_col)
    key_stats = summarize(
        facts,
        key,
        _versions="count(*)",
        _conflict=f"min({value_sql}) < max({value_sql})",
    )
    joined = salted_join(facts, key_stats.filter("_versions > 1"), key, "left")
    flags = {}
    for label, dimension in dimensions.items():
        known_codes = dimension.table.select(
            dimension.code, F.lit(True).alias(f"_known_{label}")
        )
        joined = join_stored(joined, known_codes, dimension.code, keys_like=facts)
        is_unknown = (
            F.col(dimension.code).isNotNull() & F.col(f"_known_{label}").isNull()
        )
        flags[f"unknown_{label}"] = is_unknown
    flags["null_value"] = F.col(value_col).isNull()
    flags["conflicting_value"] = F.expr("_conflict <=> TRUE")
    any_failed = " OR ".join(map(quoted, flags))
    candidates = joined.withColumns(flags).filter(f"_versions > 1 OR {any_failed}")
    counts = summarize(candidates, [*facts.columns, *flags], copies="count(*)")
    return counts.selectExpr("*", "copies > 1 AS extra_copy").filter(
        f"extra_copy OR {any_failed}"
    )
