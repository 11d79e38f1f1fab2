"""Ordinal and one-hot encoding of categorical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.sql import quoted, sql_string
from statloom.operators.ordering import number_rows
from statloom.runtime import collect_at_most, materialize
from statloom.sources.tables import literal_table

MAX_LEVELS = 100_000

_LEVEL_ORDERS = {
    "alphabet": lambda row: row.level,
    "frequency": lambda row: (-row.n, row.level),
}


def level_counts(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of each non-null ``level`` (cast to string) per ``feature``."""
    string_df = df.select(*(F.col(name).cast("string") for name in categories))
    levels = string_df.unpivot([], list(categories), "feature", "level")
    non_null_levels = levels.filter(F.col("level").isNotNull())
    return non_null_levels.groupBy("feature", "level").agg(F.count("*").alias("n"))


def frequency_codes(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return :func:`level_counts` with a 0-based ``code`` by descending count, then by level."""
    counts = materialize(level_counts(df, categories))
    numbered = number_rows(counts, [-F.col("n"), "level"], "code", by=["feature"])
    return numbered.withColumn("code", (F.col("code") - 1).cast("int"))


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted encoding that can be applied to any DataFrame with the same columns.

    ``features`` lists all model inputs in order. ``levels`` maps each categorical feature to its
    levels, and a level's code is its index. ``edges`` holds the bin edges used to discretise
    numeric features for tree models.
    """

    features: tuple[str, ...]
    levels: Mapping[str, tuple[str, ...]]
    edges: Mapping[str, tuple[float, ...]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        categories: Sequence[str],
        order: str = "frequency",
        max_levels: int = MAX_LEVELS,
    ) -> FeatureEncoding:
        """Collect the levels in ``df`` and sort them by descending 'frequency' or by 'alphabet'.

        Raises an error if there are more than ``max_levels`` levels in total, because each one
        increases the model's size and is serialised with every task.
        """
        rows = []
        if categories:
            rows = collect_at_most(
                level_counts(df, categories), max_levels, "category levels"
            )
        rows.sort(key=_LEVEL_ORDERS[order])
        levels = {
            name: tuple(r.level for r in rows if r.feature == name)
            for name in categories
        }
        return cls(tuple(features), levels)

    @classmethod
    def from_table(cls, table: DataFrame) -> FeatureEncoding:
        """Restore an encoding from the result of :meth:`to_table`."""
        rows = [
            row.asDict()
            for row in sorted(table.collect(), key=lambda row: row.position)
        ]
        levels, edges = (
            {
                row["feature"]: tuple(row[column])
                for row in rows
                if row.get(column) is not None
            }
            for column in ("levels", "edges")
        )
        return cls(tuple(row["feature"] for row in rows), levels, edges)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the encoding to a DataFrame for storage, with one row per feature."""
        rows = [
            (position, name, self.levels.get(name), self.edges.get(name))
            for position, name in enumerate(self.features)
        ]
        schema = (
            "position int, feature string, levels array<string>, edges array<double>"
        )
        return literal_table(spark, rows, schema)

    def code(self, category: str) -> Column:
        """Return the 0-based level code, or -1 for an unseen level. Nulls stay null."""
        return F.expr(self._code(category))

    def with_codes(self) -> list[Column]:
        """Return one double column per feature, encoding categorical features with :meth:`code`."""
        exprs = (
            self._code(f) if f in self.levels else quoted(f) for f in self.features
        )
        return [F.expr(f"double({expr})") for expr in exprs]

    def with_indicators(self, drop_first: bool = False) -> Column:
        """Assemble all features into one array, one-hot encoding the categorical features.

        ``drop_first`` omits each feature's first level, making it the reference level. Unseen
        levels are encoded as all zeros.
        """

        def encode_feature(name: str) -> Column:
            if name not in self.levels:
                return F.array(F.col(name).cast("double"))
            # Slice the one-hot vector out of [0, ..., 0, 1, 0, ..., 0], offset by the level's code.
            num_levels = len(self.levels[name])
            zeros = f"array_repeat(0D, {num_levels})"
            start = num_levels + 1 + drop_first - self.code(name)
            template = F.expr(f"concat({zeros}, array(1D), {zeros})")
            return F.slice(template, start, max(num_levels - drop_first, 0))

        return F.concat(*map(encode_feature, self.features))

    @property
    def level_counts(self) -> tuple[int | None, ...]:
        """The number of levels of each feature, or None for numeric features."""
        return tuple(
            len(self.levels[f]) if f in self.levels else None for f in self.features
        )

    def _code(self, category: str) -> str:
        level_literals = ", ".join(map(sql_string, self.levels[category]))
        levels_array = f"CAST(array({level_literals}) AS array<string>)"
        return f"int(array_position({levels_array}, string({quoted(category)})) - 1)"
