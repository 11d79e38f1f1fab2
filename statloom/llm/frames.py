"""Helpers for adding result columns to documents while preserving their existing columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from statloom.functions.sql import quoted
from statloom.operators.joins import join_groups, salted_join
from statloom.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 12
BROADCAST_BYTES = 24 * 1024 * 1024
FILTER_WORDS = 2**21
# Above this many keys per 64-bit word, the Bloom filter's false positive rate is too high to help.
KEYS_PER_FILTER_WORD = 32
_ROW_OVERHEAD_BYTES = 48


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, the format passed to NumPy."""
    return text_or_empty().cast("binary")


def text_digest() -> Column:
    """Return a 96-bit text digest, with collision probability below 1e-7 for 100 billion texts.

    Results are keyed by digest rather than ``doc_id``, so duplicate texts are processed once and
    null or duplicate ids do not affect them.
    """
    return F.substring(F.unhex(F.sha2(text_bytes(), 256)), 1, DIGEST_BYTES)


def min_doc_id() -> Column:
    """Return an aggregate that selects the smallest ``doc_id``, with nulls ordered last."""
    return F.min(F.col("doc_id").cast("long"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def select_with_results(
    docs: DataFrame, working_df: DataFrame, **results: Column
) -> DataFrame:
    """Select the ``docs`` columns from ``working_df``, then ``results``, which override by name."""
    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() not in results
    ]
    return working_df.select(
        *passthrough_cols, *(column.alias(name) for name, column in results.items())
    )


def with_temp_column(
    df: DataFrame, base_name: str, value: Column
) -> tuple[DataFrame, Column]:
    """Add ``value`` to ``df`` under a unique name, and return the DataFrame and the new column.

    Add text-derived columns before a join so the text itself does not have to be shuffled.
    """
    name = unique_column_name(df, base_name)
    return df.withColumn(name, value), F.col(name)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a result column."""
    working_df, struct_col = with_temp_column(docs, "record", struct_col)
    fields = working_df.schema[-1].dataType.names
    return select_with_results(
        docs, working_df, **{field: struct_col[field] for field in fields}
    )


class SizedFrame(NamedTuple):
    """A checkpointed DataFrame with size statistics, used to choose a safe join strategy."""

    df: DataFrame
    rows: int
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> SizedFrame:
        """Materialize ``df``, count its rows and estimate its in-memory size."""
        materialized_df = materialize(df)
        sizes = (
            _estimate_bytes(F.col(quoted(field.name)), field.dataType)
            for field in df.schema
        )
        row_bytes = reduce(add, sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("long"))
        row_count, total_bytes = materialized_df.agg(
            F.count("*"), F.sum(row_bytes)
        ).first()
        return cls(materialized_df, row_count, total_bytes or 0)

    def view(self, *columns: str) -> SizedFrame:
        """Select or rename columns using SQL expressions, keeping the size statistics."""
        return self._replace(df=self.df.selectExpr(*columns))

    def joined_to(
        self, rows: DataFrame, by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this table, broadcasting it if small and salting hot keys otherwise."""
        if self.size <= BROADCAST_BYTES:
            return join_groups(rows, F.broadcast(self.df), by, how)
        return salted_join(rows, self.df.hint("merge"), by, how)

    def picked_from(self, rows: DataFrame, key: str) -> DataFrame:
        """Inner join via :meth:`joined_to`, optimized for wide ``rows`` with few matches.

        If the join needs a shuffle, a Bloom filter first drops most of the unmatched rows.
        """
        return self.joined_to(
            self._sift(rows, key)[0] if self._worth_sifting else rows, [key]
        )

    def look_up(
        self, docs: DataFrame, key: Column, sparse: bool = False
    ) -> tuple[DataFrame, Column]:
        """Look up each document's ``key`` in this table's first column, which must be unique.

        Returns the documents with one column added, and that column, which holds the matching row
        as a struct or null if there is no match.

        Use ``sparse`` when the text is needed downstream and most documents have no match. It costs
        an extra scan but avoids shuffling documents that a Bloom filter rules out.
        """
        aliases = [f"c{position}" for position in range(len(docs.columns))]
        keyed_df = docs.select("*", key).toDF(*aliases, "key")
        lookup = self.view(f"{quoted(self.df.columns[0])} AS key", "struct(*) AS found")
        if sparse and self._worth_sifting:
            candidates_df, unmatched_df = lookup._sift(keyed_df, "key")
            joined_df = lookup.joined_to(candidates_df, ["key"], "left")
            joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        else:
            joined_df = lookup.joined_to(keyed_df, ["key"], "left")
        name = unique_column_name(docs, "found")
        return joined_df.select(*aliases, "found").toDF(*docs.columns, name), F.col(
            name
        )

    @property
    def _worth_sifting(self) -> bool:
        return (
            self.size > BROADCAST_BYTES
            and self.rows <= KEYS_PER_FILTER_WORD * FILTER_WORDS
        )

    def _sift(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches for this table's keys.

        Uses a broadcast Bloom filter of at most ``FILTER_WORDS`` 64-bit words.
        """
        key_hash = f"xxhash64({quoted(key)})"
        word_index = F.expr(
            f"pmod(shiftright({key_hash}, 18), {min(self.rows // 4 + 1, FILTER_WORDS)})"
        )
        bit_positions = (
            f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (0, 6, 12)
        )
        mask = F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
        bloom_df = F.broadcast(
            self.df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
        might_match = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(bloom_df, might_match, "left_semi"), rows.join(
            bloom_df, might_match, "left_anti"
        )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row. Arrays must have numeric elements."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value)) + 16
    if isinstance(kind, ArrayType):
        return F.zeroifnull(F.array_size(value)).cast("long") * 8 + 24
    if isinstance(kind, StructType):
        return reduce(
            add, (_estimate_bytes(value[f.name], f.dataType) for f in kind), F.lit(16)
        )
    return F.lit(8)
