"""Distributed training of the deep levels of classification trees, stored as a table of nodes.

A deep tree has about as many nodes as training rows, so it must stay distributed. Large nodes are
split level by level using histograms aggregated by Spark. Once a node's rows fit in a single task,
that task builds its entire subtree. Both paths choose the same splits.

Rows are packed into blocks, one per node and input batch. A block is a matrix of small integers in
which each row holds a label, a holdout flag, and the binned feature values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.functions.hashing import random_bucket
from statloom.models.passes import Batches
from statloom.operators.joins import BROADCAST_ROWS, join_aggregates, salted_join
from statloom.operators.reshape import summarize, union_all
from statloom.runtime import materialize, get_parallelism

ROWS_PER_BRANCH = 250_000
LEVELS_PER_JOIN = 5

BLOCK_SCHEMA = "tree bigint, min_rows bigint, node bigint, size bigint, content binary"

_NODE_SCHEMA = (
    "tree int, node bigint, feature int, left_bins array<int>, gain double, "
    "counts array<bigint>, correct bigint"
)
_NODE_KEYS = ["tree", "min_rows", "node"]
_BINS_AT_ONCE = 65_536


@dataclass(frozen=True)
class GrowthConfig:
    """Settings for growing subtrees. Node i has children 2i and 2i + 1, and depth floor(log2(i)).

    ``unordered`` flags the categorical features, and ``bins`` is the maximum bin count per feature.
    """

    classes: int
    bins: int
    unordered: tuple[bool, ...]
    max_depth: int

    @property
    def row_type(self) -> np.dtype:
        """The smallest integer dtype that can hold every label and bin index."""
        return np.min_scalar_type(max(self.classes, self.bins))

    def pack(
        self,
        tree: int,
        min_rows: int,
        nodes: np.ndarray,
        node_idx: np.ndarray,
        rows: np.ndarray,
    ) -> pa.RecordBatch:
        """Pack ``rows`` into blocks by node. ``node_idx`` is each row's index into ``nodes``."""
        sizes = np.bincount(node_idx)
        nonempty = np.flatnonzero(sizes)
        order = np.argsort(
            node_idx.astype(np.min_scalar_type(len(nodes))), kind="stable"
        )
        parts = np.split(rows.take(order, axis=0), sizes[nonempty].cumsum()[:-1])
        columns = [
            np.full(len(nonempty), tree),
            np.full(len(nonempty), min_rows),
            nodes[nonempty],
        ]
        contents = [part.tobytes() for part in parts]
        return pa.record_batch(
            [*columns, sizes[nonempty], contents], [*_NODE_KEYS, "size", "content"]
        )

    def grow(self, blocks: DataFrame) -> DataFrame:
        """Grow the subtree rooted at each block's ``node``, for any number of trees at once.

        Returns one row per node. ``counts`` holds its training row counts by class, and ``correct``
        is the number of holdout rows that match its majority class. Leaves have a null ``feature``.
        Most of the work runs lazily, when the result is read.

        Each task reports to the driver on every operator in its plan. Small nodes from all levels
        are therefore grown in one step, as a step per level would multiply both tasks and reports.
        """
        node_dfs, small_block_dfs, total_rows = [], [], 0
        while True:
            blocks = materialize(blocks)
            sizes = materialize(summarize(blocks, _NODE_KEYS, total="sum(size)"))
            is_large = F.col("total") > ROWS_PER_BRANCH
            num_rows, num_large_nodes = sizes.agg(
                F.sum("total"), F.count_if(is_large)
            ).first()
            total_rows = max(total_rows, num_rows or 0)
            if not num_large_nodes:
                break
            large_nodes = sizes.where(is_large).drop("total")
            histograms = join_aggregates(blocks, large_nodes, _NODE_KEYS).mapInArrow(
                self._count, BLOCK_SCHEMA
            )
            num_partitions = min(num_large_nodes, get_parallelism(blocks.sparkSession))
            nodes = materialize(
                self._per_group(
                    histograms, _NODE_KEYS, num_partitions, self._split_large
                )
            )
            splits = nodes.selectExpr(
                "tree", "node", "feature", "left_bins", "true AS large"
            )
            joined = join_aggregates(blocks, splits, ["tree", "node"], "left")
            node_dfs.append(nodes)
            small_block_dfs.append(joined.where("large IS NULL").select(blocks.columns))
            blocks = joined.where("feature IS NOT NULL").mapInArrow(
                self._halve, BLOCK_SCHEMA
            )
        if not node_dfs:
            return self._branches(blocks, total_rows)
        num_partitions = get_parallelism(blocks.sparkSession)
        upper_nodes = materialize(union_all(node_dfs).coalesce(num_partitions))
        return upper_nodes.union(
            self._branches(
                union_all([*small_block_dfs, blocks]).coalesce(num_partitions),
                total_rows,
            )
        )

    def _branches(self, blocks: DataFrame, rows: int) -> DataFrame:
        """Hash small nodes into buckets and grow their subtrees, vectorized across each bucket."""
        num_buckets = max(math.ceil(4 * rows / ROWS_PER_BRANCH), 1)
        bucketed = blocks.withColumn(
            "bundle", random_bucket(num_buckets, 1, *_NODE_KEYS)
        )
        num_partitions = min(num_buckets, get_parallelism(blocks.sparkSession))
        return self._per_group(bucketed, ["bundle"], num_partitions, self._grow_bundle)

    def _per_group(
        self, blocks: DataFrame, keys: list[str], num_partitions: int, func
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))

        def build_node_table(group: pa.Table) -> pa.Table:
            batches = [
                pa.record_batch(columns, schema.names) for columns in func(group)
            ]
            return pa.Table.from_batches(batches).combine_chunks().cast(schema)

        return (
            blocks.repartition(num_partitions, *keys)
            .groupBy(keys)
            .applyInArrow(build_node_table, _NODE_SCHEMA)
        )

    def _unpack(self, content: bytes) -> np.ndarray:
        return np.frombuffer(content, self.row_type).reshape(
            -1, 2 + len(self.unordered)
        )

    def _count(self, batches: Batches) -> Batches:
        """Replace each block's content with per-class histograms: training first, then holdout."""
        for batch in batches:
            for block in batch.to_pylist():
                rows = self._unpack(block["content"])
                groups = rows[:, 1].astype(int) * self.classes + rows[:, 0]
                content = self._histograms(rows, groups, 2 * self.classes).tobytes()
                yield pa.RecordBatch.from_pylist([block | {"content": content}])

    def _halve(self, batches: Batches) -> Batches:
        for batch in batches:
            for block in batch.to_pylist():
                rows = self._unpack(block["content"])
                children = 2 * block["node"] + np.arange(2)
                goes_right = np.isin(
                    rows[:, 2 + block["feature"]], block["left_bins"], invert=True
                )
                yield self.pack(
                    block["tree"], block["min_rows"], children, goes_right, rows
                )

    def _histograms(
        self, rows: np.ndarray, groups: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Count rows by group, feature and bin."""
        width = len(self.unordered) * self.bins
        flat_idx = rows[:, 2:] + np.arange(0, width, self.bins)
        flat_idx += (groups * width)[:, None]
        histograms = np.bincount(flat_idx.ravel(), minlength=num_groups * width)
        return histograms.reshape(num_groups, len(self.unordered), self.bins)

    def _split_large(self, partials: pa.Table) -> Iterator[list]:
        nodes = np.array([[partials[name][0].as_py() for name in _NODE_KEYS]])
        histograms = sum(
            np.frombuffer(part.as_py(), np.int64) for part in partials["content"]
        )
        histograms = histograms.reshape(2, self.classes, -1, self.bins)
        counts, holdout_counts = histograms[:, None, :, 0].sum(axis=3)
        wanted = self._open_classes(nodes, counts)
        splits = self._best_splits(nodes, counts, wanted, histograms[0, wanted[:, 0]])
        yield _node_columns(nodes, counts, holdout_counts, *splits)

    def _grow_bundle(self, blocks: pa.Table) -> Iterator[list]:
        roots = np.column_stack([blocks[name].to_numpy() for name in _NODE_KEYS])
        nodes, node_idx = np.unique(roots, axis=0, return_inverse=True)
        rows = self._unpack(b"".join(blocks["content"].to_pylist()))
        pending = [(nodes, np.repeat(node_idx, blocks["size"].to_numpy()), rows)]
        max_batch_nodes = max(_BINS_AT_ONCE // (len(self.unordered) * self.bins), 1)
        while pending:
            nodes, node_idx, rows = pending.pop()
            if len(nodes) > max_batch_nodes:
                mid = len(nodes) // 2
                in_first_half = node_idx < mid
                pending.append(
                    (
                        nodes[:mid],
                        node_idx[in_first_half],
                        rows.compress(in_first_half, axis=0),
                    )
                )
                pending.append(
                    (
                        nodes[mid:],
                        node_idx[~in_first_half] - mid,
                        rows.compress(~in_first_half, axis=0),
                    )
                )
                continue
            flat_idx = (2 * node_idx + rows[:, 1]) * self.classes + rows[:, 0]
            all_counts = np.bincount(flat_idx, minlength=2 * len(nodes) * self.classes)
            counts, holdout_counts = all_counts.reshape(-1, 2, self.classes).swapaxes(
                0, 1
            )
            wanted = self._open_classes(nodes, counts)
            train_mask = wanted.any(axis=0)[node_idx] & (rows[:, 1] == 0)
            train_rows = rows.compress(train_mask, axis=0)
            groups = _compact_indices(wanted)[train_rows[:, 0], node_idx[train_mask]]
            histograms = self._histograms(train_rows, groups, wanted.sum())
            splits = self._best_splits(nodes, counts, wanted, histograms)
            yield _node_columns(nodes, counts, holdout_counts, *splits)

            features, bin_order, num_left_bins, _ = splits
            if (is_split := num_left_bins > 0).any():
                children = np.repeat(nodes[is_split], 2, axis=0)
                children[:, 2] = 2 * children[:, 2] + np.arange(len(children)) % 2
                goes_right = np.argsort(bin_order, axis=1) >= num_left_bins[:, None]
                child_idx = 2 * _compact_indices(is_split)[:, None] + goes_right
                in_split_node = is_split[node_idx]
                node_idx = node_idx[in_split_node]
                rows = rows.compress(in_split_node, axis=0)
                bins = rows[np.arange(len(rows)), 2 + features[node_idx]]
                pending.append((children, child_idx[node_idx, bins], rows))

    def _open_classes(self, nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a (class, node) mask of the classes with training rows in each splittable node."""
        _, min_rows, node_ids = nodes.T
        can_split = counts.sum(axis=1) >= np.maximum(
            2 * min_rows, counts.max(axis=1) + 1
        )
        return (counts.T > 0) & can_split & (node_ids < 2**self.max_depth)

    def _best_splits(
        self,
        nodes: np.ndarray,
        counts: np.ndarray,
        wanted: np.ndarray,
        histograms: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best split as (feature, bin order, number of left bins, gain).

        There is one histogram per (class, node) pair set in ``wanted``. The gain is the decrease in
        Gini impurity times the row count, and leaves have no left bins. Categorical levels are
        sorted by the fraction of their rows in the node's majority class.
        """
        features, num_left_bins, best_gains = (
            np.zeros(len(nodes), dtype) for dtype in (int, int, float)
        )
        bin_order = np.tile(np.arange(self.bins), (len(nodes), 1))
        active = np.flatnonzero(wanted.any(axis=0))
        if not len(active):
            return features, bin_order, num_left_bins, best_gains
        counts = counts[active]
        wanted = wanted[:, active]
        node_idx = np.arange(len(active))
        hist_idx = _compact_indices(wanted)
        category_orders = {}
        for feature in np.flatnonzero(self.unordered):
            by_class = histograms[hist_idx, feature] * wanted[:, :, None]
            majority_frac = by_class[counts.argmax(axis=1), node_idx] / np.maximum(
                by_class.sum(axis=0), 1
            )
            category_orders[feature] = np.argsort(majority_frac, axis=1, kind="stable")
            sorted_bins = category_orders[feature][wanted.nonzero()[1]]
            histograms[:, feature] = np.take_along_axis(
                histograms[:, feature], sorted_bins, axis=1
            )

        np.cumsum(histograms, axis=2, out=histograms)
        left_sizes, left_squares, right_squares = np.zeros(
            (3, len(active), histograms[0].size)
        )
        for label in np.flatnonzero(wanted.any(axis=1)):
            class_nodes = np.flatnonzero(wanted[label])
            start = hist_idx[label, class_nodes[0]]
            child_counts = (
                histograms[start : start + len(class_nodes)]
                .reshape(len(class_nodes), -1)
                .astype(float)
            )
            left_sizes[class_nodes] += child_counts
            left_squares[class_nodes] += child_counts * child_counts
            child_counts -= counts[class_nodes, label, None]
            right_squares[class_nodes] += np.square(child_counts, out=child_counts)
        right_sizes = counts.sum(axis=1, keepdims=True) - left_sizes
        purity = left_squares / np.maximum(left_sizes, 1) + right_squares / np.maximum(
            right_sizes, 1
        )
        parent_purity = purity[:, self.bins - 1]
        gains = (purity - parent_purity[:, None]) * (
            np.minimum(left_sizes, right_sizes) >= nodes[active, 1, None]
        )
        best_idx = gains.argmax(axis=1)
        features[active], best_gains[active] = (
            best_idx // self.bins,
            gains[node_idx, best_idx],
        )
        num_left_bins[active] = (best_idx % self.bins + 1) * (
            best_gains[active] > 1e-12 * parent_purity
        )
        for feature, sorted_bins in category_orders.items():
            uses_feature = features[active] == feature
            bin_order[active[uses_feature]] = sorted_bins[uses_feature]
        return features, bin_order, num_left_bins, best_gains


def route_to_leaves(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Route each row from its ``_node`` to a leaf using its ``_bins``, and add ``_counts``.

    ``nodes`` must belong to a single tree. The tree is divided into tiers of subtrees up to
    ``LEVELS_PER_JOIN`` levels deep, so that one join routes a row through an entire subtree.
    """

    def build_subtree_root_expr(node_col: str) -> str:
        return f"shiftright({node_col}, (length(bin({node_col})) - 1) % {LEVELS_PER_JOIN}) AS _twig"

    tiered = nodes.selectExpr(
        "*",
        build_subtree_root_expr("node"),
        f"(length(bin(node)) - 1) div {LEVELS_PER_JOIN} AS tier",
    )
    node_map_expr = (
        "map_from_entries(collect_list((node, (feature, left_bins, counts))))"
    )
    goes_left = "array_contains(_nodes[_node].left_bins, _bins[_nodes[_node].feature])"
    child = F.expr(f"coalesce(2 * _node + int(NOT {goes_left}), _node)")
    rows = rows.withColumn("_counts", F.lit(None).cast("array<bigint>"))
    for tier, num_nodes in sorted(tiered.groupBy("tier").count().collect()):
        subtrees = summarize(
            tiered.where(F.col("tier") == tier), ["_twig"], _nodes=node_map_expr
        )
        rows = rows.selectExpr("*", build_subtree_root_expr("_node"))
        if num_nodes <= BROADCAST_ROWS:
            rows = rows.join(F.broadcast(subtrees), "_twig", "left")
        else:
            # Materialize first, or hot key detection would recompute all the preceding joins.
            rows = salted_join(materialize(rows), subtrees, ["_twig"], "left")
        for _ in range(LEVELS_PER_JOIN):
            rows = rows.withColumn("_node", child)
        rows = rows.withColumn(
            "_counts", F.expr("coalesce(_nodes[_node].counts, _counts)")
        )
        rows = rows.drop("_twig", "_nodes")
    return rows


def count_correct_by_depth(
    nodes: DataFrame, depths: list[int]
) -> dict[tuple[int, int], int]:
    """Count the correctly predicted holdout rows for each tree and depth limit."""
    with_depth = nodes.selectExpr(
        "*", "length(bin(node)) - 1 AS depth", "feature IS NULL AS is_leaf"
    )
    level_counts = summarize(
        with_depth, ["tree", "depth", "is_leaf"], correct="sum(correct)"
    )
    with_limits = level_counts.withColumn("limit", F.explode(F.lit(depths)))
    leaf_counts = with_limits.where("depth = limit OR (depth < limit AND is_leaf)")
    totals = leaf_counts.groupBy("tree", "limit").agg(F.sum("correct")).collect()
    return {(tree, limit): correct for tree, limit, correct in totals}


def _compact_indices(mask: np.ndarray) -> np.ndarray:
    """Assign consecutive zero-based indices to the True entries of ``mask``."""
    return mask.cumsum().reshape(mask.shape) - 1


def _node_columns(
    nodes: np.ndarray,
    counts: np.ndarray,
    holdout_counts: np.ndarray,
    *splits: np.ndarray,
) -> list:
    features, bin_order, num_left_bins, gains = splits
    is_leaf = num_left_bins == 0
    node_idx = np.arange(len(nodes))
    left_bins = bin_order[np.arange(bin_order.shape[1]) < num_left_bins[:, None]]
    return [
        nodes[:, 0],
        nodes[:, 2],
        pa.array(features, mask=is_leaf),
        pa.ListArray.from_arrays(
            np.append(0, num_left_bins.cumsum()), left_bins, mask=pa.array(is_leaf)
        ),
        pa.array(gains, mask=is_leaf),
        pa.ListArray.from_arrays(
            np.arange(len(nodes) + 1) * counts.shape[1], counts.ravel()
        ),
        holdout_counts[node_idx, counts.argmax(axis=1)],
    ]
