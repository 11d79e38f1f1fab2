"""Regression forest training on pools: groups of training rows with identical binned features.

No split can separate the rows of a pool, so a tree only needs the row count and label sum of its
bootstrap sample per pool. A single scan samples the rows for every tree and the aggregates are
shuffled by tree, so the rows are never rescanned for each tree level.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.functions.hashing import random_bucket
from statloom.models.passes import Batches
from statloom.models.training import FEATURES_COLUMN, TrainingSet
from statloom.models.tree_nodes import FOREST_SCHEMA
from statloom.operators.joins import join_aggregates
from statloom.operators.reshape import summarize
from statloom.runtime import materialize, get_parallelism

# Pooling requires at least this many rows, and few enough pools to fit in one task.
MIN_ROWS = 500_000
MAX_POOLS = 1_000_000
# Skewed pools are salted across tasks in buckets of about this many rows.
PIECE_ROWS = 10_000

_TREES_PER_BATCH = 5
_ROWS_PER_BATCH = 128
_SUM_SCHEMA = "first_tree bigint, pools binary, draws binary, sums binary"

# Inverse CDF lookup for bootstrap row weights: 65,536 evenly spaced quantiles of Poisson(1).
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


@dataclass(frozen=True)
class PooledGrowthConfig:
    """Forest training parameters. Each split considers ``tried`` randomly chosen features.

    ``widths`` has each feature's number of bins or levels; ``unordered`` flags categorical features.
    """

    widths: tuple[int, ...]
    unordered: tuple[bool, ...]
    trees: int
    tried: int
    max_depth: int
    min_leaf_rows: int
    seed: int

    @classmethod
    def of(cls, training: TrainingSet, *hyperparams: int) -> PooledGrowthConfig:
        """Build a config from the feature encoding of a binned training set."""
        encoding = training.encoding
        level_counts = dict(zip(encoding.features, encoding.level_counts))
        widths = tuple(
            count or len(encoding.edges[name]) + 1
            for name, count in level_counts.items()
        )
        return cls(
            widths,
            tuple(count is not None for count in level_counts.values()),
            *hyperparams,
        )

    def pool(self, training: TrainingSet) -> DataFrame | None:
        """Return each row's ``pool`` and ``label``, or None for too few rows or too many pools.

        Rows are partitioned and sorted by pool in a deterministic way that depends only on the data.
        """
        if training.size < MIN_ROWS or math.prod(self.widths) >= 2**63:
            return None
        pool_id_terms = (
            f"bigint(bins[{i}]) * {stride}" for i, stride in enumerate(self._strides)
        )
        df = training.tree_rows().select(
            F.col(training.key).alias("key"),
            F.col(training.target).cast("double").alias("label"),
            vector_to_array(F.col(FEATURES_COLUMN)).alias("bins"),
        )
        df = df.selectExpr("key", "label", f"{' + '.join(pool_id_terms)} AS pool")
        pools = materialize(
            summarize(df, ["pool"], pieces=f"ceil(count(*) / {PIECE_ROWS})")
        )
        if pools.count() > MAX_POOLS:
            return None
        df = join_aggregates(df, pools.where("pieces > 1"), ["pool"], "left")
        salt = random_bucket(F.coalesce("pieces", F.lit(1)), self.seed, "key", "label")
        partitioned = df.repartition(training.rows.rdd.getNumPartitions(), "pool", salt)
        return partitioned.select("pool", "label").sortWithinPartitions("pool", "label")

    def grow(self, pooled_df: DataFrame) -> DataFrame:
        """Train the forest on the result of :meth:`pool` and return the nodes of all trees."""
        schema = to_arrow_schema(StructType.fromDDL(FOREST_SCHEMA))

        def train_tree_group(group: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(self._grow_bundle(group), schema)

        partials = pooled_df.withColumn("task", F.spark_partition_id()).mapInArrow(
            self._draw, _SUM_SCHEMA
        )
        num_partitions = min(
            get_parallelism(pooled_df.sparkSession),
            math.ceil(self.trees / _TREES_PER_BATCH),
        )
        tree_groups = partials.repartition(num_partitions, "first_tree").groupBy(
            "first_tree"
        )
        return tree_groups.applyInArrow(train_tree_group, FOREST_SCHEMA)

    @property
    def _strides(self) -> list[int]:
        """The place values of the mixed-radix pool ID, which has one digit per feature."""
        return [math.prod(self.widths[:feature]) for feature in range(len(self.widths))]

    def _chance(self, stream_name: str) -> np.random.Generator:
        return np.random.default_rng(
            random.Random(f"{self.seed}:{stream_name}").getrandbits(128)
        )

    def _draw(self, batches: Batches) -> Batches:
        """Yield bootstrap counts and label sums by pool and tree, for each batch and tree group."""
        rng = None
        for batch in batches:
            rng = rng or self._chance(f"task {batch['task'][0]}")
            pools, pool_indices = np.unique(
                batch["pool"].to_numpy(), return_inverse=True
            )
            labels = batch["label"].to_numpy()
            counts, sums = np.zeros((2, len(pools), self.trees))
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                block = slice(start, start + _ROWS_PER_BATCH)
                block_pools = np.unique(pool_indices[block])
                membership = (block_pools[:, None] == pool_indices[block]).astype(float)
                quantile_indices = rng.integers(
                    2**16, size=(membership.shape[1], self.trees), dtype=np.uint16
                )
                weights = _POISSON_LOOKUP.take(quantile_indices).astype(float)
                counts[block_pools] += membership @ weights
                sums[block_pools] += (membership * labels[block]) @ weights
            for first_tree in range(0, self.trees, _TREES_PER_BATCH):
                tree_group = slice(first_tree, first_tree + _TREES_PER_BATCH)
                arrays = (
                    pools,
                    counts[:, tree_group].astype(np.int32),
                    sums[:, tree_group],
                )
                columns = [[first_tree], *([array.tobytes()] for array in arrays)]
                yield pa.record_batch(columns, ["first_tree", "pools", "draws", "sums"])

    def _grow_bundle(self, partials: pa.Table) -> list[dict]:
        # Sort so that floating-point sums do not depend on the order in which partials arrive.
        partials = partials.sort_by(
            [(name, "ascending") for name in ("pools", "draws", "sums")]
        )
        pools, counts, sums = (
            np.frombuffer(b"".join(partials[name].to_pylist()), dtype)
            for name, dtype in (
                ("pools", np.int64),
                ("draws", np.int32),
                ("sums", float),
            )
        )
        dtype = np.min_scalar_type(max(self.widths))
        bins = [
            (pools // stride % width).astype(dtype)
            for stride, width in zip(self._strides, self.widths)
        ]
        stats_by_tree = zip(
            counts.reshape(len(pools), -1).T, sums.reshape(len(pools), -1).T
        )
        return [
            {"treeID": tree, "nodeData": node}
            for tree, pool_stats in enumerate(
                stats_by_tree, start=partials["first_tree"][0].as_py()
            )
            for node in self._grow_tree(tree, bins, np.array(pool_stats))
        ]

    def _grow_tree(
        self, tree: int, bins: list[np.ndarray], pool_stats: np.ndarray
    ) -> list[dict]:
        """Train one tree and return its nodes in pre-order.

        The two rows of ``pool_stats`` hold each pool's bootstrap count and label sum. Node impurity
        (label variance) is not needed and is left as NaN.
        """
        rng, nodes = self._chance(f"tree {tree}"), []

        def build_subtree(pool_indices: np.ndarray, depth: int) -> int:
            node_stats = pool_stats.take(pool_indices, axis=1)
            count, label_sum = node_stats.sum(axis=1)
            node = {
                "id": len(nodes),
                "prediction": label_sum / count,
                "rawCount": int(count),
            }
            node |= {
                "impurity": math.nan,
                "impurityStats": [count, label_sum, math.nan],
            }
            node |= {
                "gain": -1.0,
                "leftChild": -1,
                "rightChild": -1,
                "split": (-1, [], -1),
            }
            nodes.append(node)
            if depth == self.max_depth:
                return node["id"]
            feature_subset = rng.permutation(len(bins))[: self.tried]
            splits = (
                self._best_split(i, bins[i].take(pool_indices), node_stats)
                for i in feature_subset
            )
            gain, feature, left_bins = max(splits, key=lambda split: split[0])
            if gain > 0:
                goes_left = np.isin(bins[feature].take(pool_indices), left_bins)
                node["gain"], node["split"] = gain, (feature, [left_bins[-1] + 0.5], -1)
                if self.unordered[feature]:
                    node["split"] = feature, left_bins, self.widths[feature]
                node["leftChild"] = build_subtree(pool_indices[goes_left], depth + 1)
                node["rightChild"] = build_subtree(pool_indices[~goes_left], depth + 1)
            return node["id"]

        build_subtree(np.flatnonzero(pool_stats[0]), 0)
        return nodes

    def _best_split(
        self, feature: int, bins: np.ndarray, pool_stats: np.ndarray
    ) -> tuple:
        """Return ``(gain, feature, left_bins)`` for the split that most reduces mean squared error.

        For a categorical feature, the optimal split is a threshold on its levels sorted by mean label.
        """
        counts, sums = (np.bincount(bins, values) for values in pool_stats)
        bin_order = np.flatnonzero(counts)
        if len(bin_order) < 2:
            return 0.0, feature, []
        if self.unordered[feature]:
            bin_order = bin_order[
                np.argsort(sums[bin_order] / counts[bin_order], kind="stable")
            ]
        counts = counts[bin_order].cumsum()
        sums = sums[bin_order].cumsum()
        left_counts = counts[:-1]
        right_counts = counts[-1] - counts[:-1]
        mean_diffs = sums[:-1] / left_counts - (sums[-1] - sums[:-1]) / right_counts
        gains = left_counts * right_counts * (mean_diffs / counts[-1]) ** 2
        gains[np.minimum(left_counts, right_counts) < self.min_leaf_rows] = 0
        return gains.max(), feature, bin_order[: gains.argmax() + 1].tolist()
