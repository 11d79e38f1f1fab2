"""Tests for deep classification trees: batched node splits and scoring with large node tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from statloom.models import tree_branches
from statloom.operators import joins
from statloom.runtime import get_parallelism
from tests.support import assert_same_rows


def test_batched_node_splits_match_unbatched_splits(monkeypatch):
    rng = np.random.default_rng(1)
    config = tree_branches.GrowthConfig(3, 6, (False, True, False), max_depth=9)
    rows = rng.integers([3, 2, 6, 6, 6], size=(900, 5)).astype(config.row_type)
    blocks = pa.table(
        config.pack(0, 2, np.array([2, 6, 7]), rng.integers(3, size=900), rows)
    )

    def grow() -> list[list[tuple]]:
        steps = (
            pa.table(columns, list("abcdefg"))
            for columns in config._grow_bundle(blocks)
        )
        return [[tuple(node.values()) for node in step.to_pylist()] for step in steps]

    batched = grow()
    monkeypatch.setattr(tree_branches, "_BINS_AT_ONCE", 1)
    unbatched = grow()
    assert len(batched) <= 9 and len(unbatched) > 100
    assert sorted(sum(batched, [])) == sorted(sum(unbatched, []))


def test_tree_too_large_to_broadcast_uses_one_join_per_five_levels(table, monkeypatch):
    salted_join, join_calls = joins.salted_join, []

    def spy_salted_join(*args):
        join_calls.append(args)
        return salted_join(*args)

    for module in (joins, tree_branches):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(module, "salted_join", spy_salted_join)
    # Each split routes a single bin to its left child, which is a leaf.
    splits = [(2 ** (depth + 1) - 1, 0, [depth], [-1]) for depth in range(9)]
    leaves = [(2 ** (depth + 2) - 2, None, None, [depth]) for depth in range(9)]
    leaves.append((2**10 - 1, None, None, [9]))
    schema = "node long, feature int, left_bins array<int>, counts array<long>"
    nodes = table(schema, splits + leaves)
    df = table("_node long, _bins array<int>", [(1, [value]) for value in range(10)])
    actual = tree_branches.route_to_leaves(df, nodes).selectExpr(
        "_node", "_bins[0]", "_counts[0]"
    )
    assert_same_rows(actual, [(node, value, value) for node, _, _, (value,) in leaves])
    assert len(join_calls) == 2


def test_level_wise_growth_of_large_nodes_adds_no_tasks_or_plan_steps(
    spark, monkeypatch, capsys
):
    config = tree_branches.GrowthConfig(3, 6, (False, True, False), max_depth=5)
    rows = (
        np.random.default_rng(2)
        .integers([3, 2, 6, 6, 6], size=(900, 5))
        .astype(config.row_type)
    )
    root = pa.table(config.pack(0, 2, np.array([1]), np.zeros(900, int), rows))
    blocks = spark.createDataFrame(root, tree_branches.BLOCK_SCHEMA)
    single_task_rows = config.grow(blocks).collect()

    monkeypatch.setattr(tree_branches, "ROWS_PER_BRANCH", 200)
    level_wise_df = config.grow(blocks)
    level_wise_df.explain()
    assert capsys.readouterr().out.count("InArrow") == 1
    assert level_wise_df.rdd.getNumPartitions() <= 2 * get_parallelism(spark)
    assert_same_rows(level_wise_df, single_task_rows)
