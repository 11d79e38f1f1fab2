"""Lookup joins that broadcast small tables and fall back to a salted join for large ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.sql import quoted
from statloom.runtime import materialize, get_parallelism
from statloom.sources.filesystem import files_within_size_limit

# Broadcast thresholds: in-memory size for computed aggregates, on-disk size for stored tables.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 1024 * 1024
BROADCAST_FILE_BYTES = 16 * 1024 * 1024

# A hot key must reach both this row count and this fraction of all rows, so at most 1,000 qualify.
HOT_KEY_ROWS = 2_000
HOT_KEY_FRACTION = 0.001
_HOT_KEY_SAMPLE_COUNT = 20


def join_groups(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the grouping columns using null-safe equality."""
    right_keys = [f"_right_{key}" for key in by]
    renamed = right.withColumnsRenamed(dict(zip(by, right_keys)))
    condition = " AND ".join(
        f"{quoted(lhs)} <=> {quoted(rhs)}" for lhs, rhs in zip(by, right_keys)
    )
    return left.join(renamed, F.expr(condition), how).drop(*right_keys)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left :func:`join_groups`, salting hot keys to mitigate data skew.

    Hot keys are detected from a small sample of ``rows``. Pass ``keys_like`` to sample a cheaper
    DataFrame with the same keys instead. Only the ``lookup`` rows for hot keys are replicated.
    """
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in by))
    hashed_keys = (rows if keys_like is None else keys_like).select(
        key_hash.alias("key")
    )
    sampled_keys = hashed_keys.sample(
        min(_HOT_KEY_SAMPLE_COUNT / HOT_KEY_ROWS, 1.0), seed=1
    )
    counts = sampled_keys.groupBy("key").count()
    threshold = f"greatest(sum(count) * {HOT_KEY_FRACTION}, {_HOT_KEY_SAMPLE_COUNT})"
    hot_key_counts = counts.filter(
        F.col("count") >= counts.selectExpr(threshold).scalar()
    )
    hot_keys = [row.key for row in hot_key_counts.collect()]
    if not hot_keys:
        return join_groups(rows, lookup, by, how)

    num_salts = F.when(
        key_hash.isin(hot_keys), get_parallelism(rows.sparkSession)
    ).otherwise(1)
    # Salting by partition ID distributes even exact duplicates and is stable across task retries.
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_groups(salted, replicated, [*by, "_salt"], how).drop("_salt")


def join_stored(
    rows: DataFrame, lookup: DataFrame, key: str, keys_like: DataFrame | None = None
) -> DataFrame:
    """Left-join a stored lookup table on its unique ``key``, broadcasting it if it is small."""
    files = lookup.inputFiles()
    if files and files_within_size_limit(
        rows.sparkSession, files, BROADCAST_FILE_BYTES
    ):
        lookup_columns = [name for name in lookup.columns if name != key]
        return rows.join(F.broadcast(lookup), key, "left").select(
            *rows.columns, *lookup_columns
        )
    return salted_join(
        rows, lookup.filter(F.col(key).isNotNull()), [key], "left", keys_like
    )


def join_aggregates(
    rows: DataFrame, figures: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``figures`` (one aggregate row per group) to ``rows``; see :func:`make_lookup_join`."""
    if not by:
        agg_row = figures.first()
        literals = {
            field.name: F.lit(agg_row[field.name] if agg_row else None).cast(
                field.dataType
            )
            for field in figures.schema
        }
        return rows.withColumns(literals).filter(
            F.lit(agg_row is not None or how == "left")
        )
    return make_lookup_join(figures, by, how)(rows)


def make_lookup_join(
    figures: DataFrame, by: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner- or left-joins a DataFrame to the aggregates in ``figures``.

    Spark cannot reliably estimate the size of an aggregate and would plan a shuffle join. To avoid
    that, ``figures`` is materialized once up front and broadcast if it is small enough.
    """
    materialized = materialize(figures)
    head = materialized.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS or head.nbytes > BROADCAST_BYTES:
        return lambda rows: salted_join(rows, materialized, by, how)
    broadcast_df = F.broadcast(
        figures.sparkSession.createDataFrame(head, figures.schema)
    )
    return lambda rows: join_groups(rows, broadcast_df, by, how)
