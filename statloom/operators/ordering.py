"""Running totals, row numbers and order statistics that never sort a large group in one task.

A standard window processes each group in a single task. This module detects large groups by
sampling and range-partitions them into buckets (``_piece``) of roughly equal size. Windows run
within each bucket, and only one row of totals per bucket is shared across buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.sql import quoted
from statloom.operators.joins import join_aggregates, join_groups
from statloom.operators.reshape import summarize
from statloom.runtime import get_parallelism

MAX_RANGE_BUCKETS = 32_768
MAX_SAMPLE_SHARE = 1 / 32

# Spark disables whole-stage codegen for schemas wider than this setting, and would then copy the
# boundaries into every row. Some of that width is reserved for intermediate ranking columns.
CODEGEN_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"
_RESERVED_COLUMN_COUNT = 20


def assign_range_buckets(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    pieces_per_task: int = 4,
    samples_per_piece: int = 32,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``_cut``, an ID per large group, and ``_piece``, a bucket ID increasing with ``order``.

    Both are null for rows in small groups. Bucket boundaries are sampled from ``df``. Pass
    ``keys_like`` to sample a cheaper DataFrame with similar keys instead. The boundaries affect
    only load balancing, not results. They are constants in the query plan, so they stay the same
    when a lost task is recomputed.
    """
    limit = (
        int(df.sparkSession.conf.get(CODEGEN_MAX_FIELDS_KEY)) - _RESERVED_COLUMN_COUNT
    )
    if len(df.columns) > limit:
        raise ValueError(
            f"select at most {limit} columns to rank, or raise {CODEGEN_MAX_FIELDS_KEY}"
        )
    sort_key = F.struct(*order) if len(order) > 1 else F.coalesce(*order)
    keys = (df if keys_like is None else keys_like).select(*by, sort_key.alias("_key"))
    num_buckets = min(
        get_parallelism(df.sparkSession) * pieces_per_task, MAX_RANGE_BUCKETS
    )
    edges, max_edge_count = _sample_range_boundaries(
        keys, by, num_buckets, samples_per_piece
    )

    if by and not max_edge_count:
        return df.selectExpr("*", "int(NULL) AS _cut", "int(NULL) AS _piece")
    keyed = df.withColumns({"_key": sort_key, "_passed": F.lit(0)})
    if by:
        keyed = join_groups(keyed, F.broadcast(edges), by, "left")
    else:
        keyed = keyed.withColumns(
            {"_edges": edges.select("_edges").scalar(), "_cut": F.lit(0)}
        )
    # Unroll the binary search so that it stays within whole-stage codegen.
    for bit in reversed(range(max_edge_count.bit_length())):
        step = f"if(get(_edges, _passed + {2**bit - 1}) <= _key, {2**bit}, 0)"
        keyed = keyed.withColumn("_passed", F.expr(f"_passed + {step}"))
    # The stack() generator stops the optimizer from inlining the search into downstream filters.
    bucket_expr = "stack(1, _cut, _cut + _passed) AS (_cut, _piece)"
    return keyed.selectExpr(*map(quoted, df.columns), bucket_expr)


def running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    value_exprs: Mapping[str, str],
    by: Sequence[str] = (),
    mark_last: str | None = None,
    keys_like: DataFrame | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add an inclusive cumulative sum per group for each SQL expression in ``value_exprs``.

    ``order`` is ascending with nulls first and must be unique within each group. Null values are
    treated as 0. ``mark_last`` names an extra column that is true on each group's last row.

    With ``drop_copies``, rows that tie on ``order`` must be exact duplicates, and only one is kept.
    Small groups reuse the window's shuffle for deduplication.
    """
    bucketed = assign_range_buckets(df, by, order, keys_like=keys_like)
    large_groups = bucketed.filter("_piece IS NOT NULL")
    bucket_window = Window.partitionBy(*by, "_piece").orderBy(*order)
    if drop_copies:
        large_groups = large_groups.distinct()
        sort_key = F.struct(*order)
        bucketed = bucketed.filter("_piece IS NULL").union(large_groups)
        is_duplicate = sort_key.eqNullSafe(F.lag(sort_key).over(bucket_window))
        bucketed = bucketed.withColumn("_copy", is_duplicate).filter("NOT _copy")
    sums = {f"_sum{i}": f"sum({expr})" for i, expr in enumerate(value_exprs.values())}

    group_window = "PARTITION BY _cut ORDER BY _piece"
    preceding_window = (
        f"{group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets = summarize(large_groups, ["_cut", "_piece"], **sums).selectExpr(
        "_piece",
        *(f"sum({sum_col}) OVER ({preceding_window}) AS {sum_col}" for sum_col in sums),
        f"lead(_piece) OVER ({group_window}) AS _next_piece",
    )

    sum_window = bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new_columns = [
        (
            F.zeroifnull(sum_col) + F.zeroifnull(F.expr(sums[sum_col]).over(sum_window))
        ).alias(name)
        for name, sum_col in zip(value_exprs, sums)
    ]
    if mark_last:
        next_marker = F.coalesce(F.lead(F.lit(0)).over(bucket_window), "_next_piece")
        new_columns.append(next_marker.isNull().alias(mark_last))
    return bucketed.join(F.broadcast(offsets), "_piece", "left").select(
        *df.columns, *new_columns
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers by ascending ``order``, which must be unique within each group."""
    return running_totals(df, order, {output_col: "1"}, by)


def descending_sort_key(column: str) -> Column:
    """Return a key that, sorted ascending, orders a numeric column descending with nulls last."""
    return F.expr(
        f"struct({quoted(column)} IS NULL AS missing, -{quoted(column)} AS negated)"
    )


def order_statistics(
    df: DataFrame, value: str, ranks: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the values at the given ranks of each group's non-null values, sorted ascending.

    ``ranks`` is a SQL expression over the group size ``n`` that returns an array of 1-based ranks.
    Each group with a value at any of those ranks produces one row with ``n`` and ``at_rank``, a map
    from rank to value.

    Row counts over many small buckets identify the buckets that contain a requested rank. Only
    those are shuffled and sorted, with duplicate values aggregated into counts.
    """
    keys = [quoted(name) for name in by]
    rows = df.selectExpr(*keys, f"{quoted(value)} AS _value").filter(
        "_value IS NOT NULL"
    )
    bucketed = assign_range_buckets(
        rows, by, ["_value"], pieces_per_task=256, samples_per_piece=8
    )

    group_window = f"PARTITION BY {', '.join([*keys, '_cut'])}"
    target_buckets = (
        summarize(bucketed, [*by, "_cut", "_piece"], _rows="count(*)")
        .selectExpr(
            "*",
            f"sum(_rows) OVER ({group_window}) AS n",
            f"sum(_rows) OVER ({group_window} ORDER BY _piece) - _rows AS _before",
        )
        .selectExpr(
            "*", f"filter({ranks}, r -> r - _before BETWEEN 1 AND _rows) AS _in"
        )
        .filter("size(_in) > 0")
        .selectExpr(
            *keys,
            "_piece",
            "n",
            "_before",
            "array_min(_in) _from",
            "array_max(_in) _to",
        )
    )

    window = f"PARTITION BY {', '.join([*keys, '_piece'])} ORDER BY _value ROWS UNBOUNDED PRECEDING"
    candidates = join_aggregates(bucketed, target_buckets, [*by, "_piece"])
    matches = (
        summarize(candidates, [*target_buckets.columns, "_value"], _rows="count(*)")
        .selectExpr("*", f"_before + sum(_rows) OVER ({window}) - _rows AS _below")
        .filter("_below < _to AND _below + _rows >= _from")
        .selectExpr("*", f"explode(array_distinct({ranks})) AS _rank")
        .filter("_rank - _below BETWEEN 1 AND _rows")
    )
    return summarize(
        matches, [*by, "n"], at_rank="map_from_entries(collect_list((_rank, _value)))"
    )


def _sample_range_boundaries(
    keys: DataFrame, by: Sequence[str], pieces: int, samples_per_piece: int
) -> tuple[DataFrame, int]:
    """Estimate the bucket boundaries of each large group from a sample.

    Returns a DataFrame with each large group's ``_edges`` and first bucket ID ``_cut``, and the
    maximum edge count of any group. There are about ``pieces`` edges in total, however large the
    table is.
    """
    fraction = min(pieces * samples_per_piece / max(keys.count(), 1), MAX_SAMPLE_SHARE)
    expr = f"filter(sort_array(collect_list(_key)), (k, i) -> (i + 1) % {samples_per_piece} = 0)"
    bounds = summarize(keys.sample(fraction, seed=1), by, _edges=expr).filter(
        "size(_edges) > 0"
    )
    table = bounds.toArrow()
    sizes = pc.list_value_length(table["_edges"]).to_numpy()
    with_ids = table.append_column(
        "_cut", [np.cumsum(sizes + 1, dtype=np.int32) - (sizes + 1)]
    )
    edges = keys.sparkSession.createDataFrame(
        with_ids, bounds.withColumn("_cut", F.lit(0)).schema
    )
    return edges, int(sizes.max(initial=0))
