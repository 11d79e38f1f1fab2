"""Gini decision trees, with cross-validation of depth and leaf size.

Spark ML holds a tree in driver memory, so it is used only for the top levels (the top tree), whose
size is bounded. Deeper levels are stored in a DataFrame; see :mod:`statloom.models.tree_branches`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.models import tree_branches
from statloom.models.passes import Batches
from statloom.models.training import (
    FEATURES_COLUMN,
    TREE_BINS,
    TrainingSet,
    class_index,
    most_probable_class,
    with_tree_features,
)
from statloom.models.tree_nodes import save_model, tree_nodes
from statloom.models.tuning import GridScores
from statloom.operators.encoding import FeatureEncoding
from statloom.operators.reshape import all_not_null
from statloom.runtime import ROWS_PER_TASK, materialize, num_tasks_for_rows
from statloom.sources.store import TableStore
from statloom.sources.tables import literal_table

TOP_DEPTH = 10


@dataclass(frozen=True)
class ClassificationTree:
    """A fitted classification tree.

    For a deep tree, ``roots`` maps each leaf of the top tree to a node ID, and ``branches`` holds
    the subtrees rooted at those nodes, up to ``levels`` deep.
    """

    model: DecisionTreeClassificationModel
    encoding: FeatureEncoding
    classes: tuple
    roots: tuple[int, ...] = ()
    branches: DataFrame | None = None
    levels: int = 0

    def score(self, df: DataFrame) -> DataFrame:
        """Add each row's ``leaf``, ``predicted`` class and per-class ``probability`` array.

        All three are null for a row with a null feature.
        """
        is_complete = all_not_null(self.encoding.features)
        scored_df = self._through_top(df)
        probabilities = vector_to_array(F.col("_shares"))
        if self.levels:
            scored_df = tree_branches.route_to_leaves(scored_df, self.branches)
            probabilities = F.expr(
                "transform(_counts, n -> n / aggregate(_counts, 0L, (a, b) -> a + b))"
            )
        return scored_df.withColumn(
            "probability", F.when(is_complete, probabilities)
        ).select(
            *df.columns,
            F.when(is_complete, F.col("_node")).alias("leaf"),
            most_probable_class(F.col("probability"), self.classes).alias("predicted"),
            "probability",
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's normalized impurity decrease and its rank (``place``)."""
        splits_df = tree_nodes(spark, self.model).filter("leftChild >= 0")
        gains_df = splits_df.selectExpr(
            "split.featureIndex AS feature", "gain * rawCount AS gain"
        )
        if self.levels:
            gains_df = gains_df.union(self.branches.select("feature", "gain").dropna())
        gain_by_feature = dict(gains_df.groupBy("feature").sum("gain").collect())
        total_gain = sum(gain_by_feature.values()) or 1.0
        importances = [
            (name, gain_by_feature.get(i, 0.0) / total_gain)
            for i, name in enumerate(self.encoding.features)
        ]
        ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
        rows = [(*item, rank) for rank, item in enumerate(ranked, start=1)]
        return literal_table(
            spark, rows, "feature string, importance double, place int"
        )

    def save(self, store: TableStore, name: str) -> None:
        """Save the tree and its encoding. The metadata table that links them is written last."""
        model_dir = save_model(store, name, self.model)
        if self.levels:
            self.branches.write.parquet(f"{store.root}/{model_dir}/branches")
        metadata = {
            "classes": list(self.classes),
            "model_folder": model_dir,
            "branch_levels": self.levels,
        }
        metadata_df = self.encoding.to_table(store.spark).withColumn(
            "roots", self._root_array()
        )
        store.replace(
            name,
            metadata_df.withColumns({key: F.lit(metadata[key]) for key in metadata}),
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> ClassificationTree:
        """Load a tree written by :meth:`save`."""
        metadata_df = store.read(name)
        metadata = metadata_df.first().asDict()
        model_dir = f"{store.root}/{metadata['model_folder']}"
        levels = metadata.get("branch_levels", 0)
        return cls(
            DecisionTreeClassificationModel.load(model_dir),
            FeatureEncoding.from_table(metadata_df),
            tuple(metadata["classes"]),
            tuple(metadata.get("roots", ())),
            store.spark.read.parquet(f"{model_dir}/branches") if levels else None,
            levels,
        )

    def _through_top(self, df: DataFrame) -> DataFrame:
        """Add each row's ``_bins`` and the leaf ``_node`` it reaches in the top tree."""
        scored_df = self.model.transform(with_tree_features(df, self.encoding))
        leaf = F.col("_leaf").cast("bigint")
        return scored_df.withColumns(
            {
                "_node": self._root_array()[leaf] if self.roots else leaf,
                "_bins": vector_to_array(F.col(FEATURES_COLUMN)).cast("array<int>"),
            }
        )

    def _root_array(self) -> Column:
        return F.expr(f"array({', '.join(map(str, self.roots))})").cast("array<bigint>")


def fit_classification_tree(
    training: TrainingSet,
    classes: Sequence,
    max_depth: int,
    min_leaf_rows: int,
    seed: int = 1,
    bins: int = TREE_BINS,
) -> ClassificationTree:
    """Fit a Gini tree, splitting categorical features by subset and numeric ones at bin edges."""
    return _fit_tree(training.binned(bins), classes, max_depth, min_leaf_rows, seed)


def tune_class_tree(
    training: TrainingSet,
    classes: Sequence,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
    folds: int = 5,
    seed: int = 1,
    bins: int = TREE_BINS,
) -> tuple[GridScores, ClassificationTree]:
    """Cross-validate every ``max_depth`` and ``min_leaf_rows``, and refit the best on all rows.

    A depth-limited greedy tree is a truncation of any deeper one, so only the deepest tree is
    fitted per fold and leaf size. The validation rows score all depths in a single traversal.
    """
    training = training.binned(bins).vectorized()
    cv_splits = training.cross_validation(folds, seed)
    fit_params = list(product(leaf_sizes, cv_splits))

    def fit_fold(params: tuple[int, int]) -> _TopTree:
        leaf_size, fold = params
        top_tree = _fit_top_tree(
            cv_splits[fold][0], classes, max(depths), leaf_size, seed
        )
        return _TopTree.trace(training, top_tree, fold)

    top_trees, correct_counts = training.run_fits(fit_fold, fit_params), {}
    if top_trees:
        config = _build_growth_config(training, classes, max(depths))
        encoded_df = _encode_rows(training, classes, training.fold(folds, seed))
        correct_counts = _count_correct_in_top_trees(encoded_df, top_trees, config)
        if branch_depths := [depth for depth in set(depths) if depth > TOP_DEPTH]:
            correct_counts |= tree_branches.count_correct_by_depth(
                _branches(encoded_df, top_trees, config), branch_depths
            )

    def compute_accuracy(depth: int, leaf_size: int, fold: int) -> float | None:
        if fold not in cv_splits:
            return None
        return correct_counts[fit_params.index((leaf_size, fold)), depth] / (
            training.size - cv_splits[fold][0].size
        )

    scores = GridScores(
        "max_depth int, min_leaf_rows int",
        {
            params: [compute_accuracy(*params, fold) for fold in range(folds)]
            for params in product(depths, leaf_sizes)
        },
    )
    return scores, _fit_tree(training, classes, *scores.best, seed)


def _fit_tree(
    training: TrainingSet,
    classes: Sequence,
    max_depth: int,
    min_leaf_rows: int,
    seed: int,
) -> ClassificationTree:
    top_tree = _fit_top_tree(training, classes, max_depth, min_leaf_rows, seed)
    if max_depth <= TOP_DEPTH:
        return top_tree
    flat_tree = _TopTree.trace(training, top_tree)
    encoded_df = _encode_rows(training, classes, F.lit(0))
    branches = materialize(
        _branches(
            encoded_df, [flat_tree], _build_growth_config(training, classes, max_depth)
        )
    )
    roots = tuple(flat_tree.roots.tolist())
    levels = max_depth + 1 - min(roots).bit_length()
    return replace(top_tree, roots=roots, branches=branches, levels=levels)


def _fit_top_tree(
    training: TrainingSet,
    classes: Sequence,
    max_depth: int,
    min_leaf_rows: int,
    seed: int,
) -> ClassificationTree:
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    label = class_index(training.target, classes).alias(
        "label", metadata=label_metadata
    )
    estimator = DecisionTreeClassifier(
        maxDepth=min(max_depth, TOP_DEPTH),
        minInstancesPerNode=min_leaf_rows,
        maxBins=training.tree_bins,
        seed=seed,
        featuresCol=FEATURES_COLUMN,
        leafCol="_leaf",
        probabilityCol="_shares",
        rawPredictionCol="",
        predictionCol="",
    )
    return ClassificationTree(
        estimator.fit(training.tree_input(label)), training.encoding, tuple(classes)
    )


def _build_growth_config(
    training: TrainingSet, classes: Sequence, max_depth: int
) -> tree_branches.GrowthConfig:
    is_categorical = tuple(
        count is not None for count in training.encoding.level_counts
    )
    return tree_branches.GrowthConfig(
        len(classes), training.tree_bins, is_categorical, max_depth
    )


@dataclass(frozen=True)
class _TopTree:
    """A top tree flattened into arrays, so a single scan can route rows through many trees.

    A row at node i moves to ``steps[i, bin]``, where ``bin`` is its bin for ``features[i]``.
    ``roots`` holds the subtree root ID for each of the ``leaves``. ``verdicts[depth, leaf]`` is the
    class predicted by the leaf's ancestor at that depth. ``fold`` is the held-out fold.
    """

    features: np.ndarray
    steps: np.ndarray
    leaves: np.ndarray
    roots: np.ndarray
    verdicts: np.ndarray
    min_leaf_rows: int
    fold: int

    @classmethod
    def trace(
        cls, training: TrainingSet, top_tree: ClassificationTree, fold: int = -1
    ) -> _TopTree:
        nodes = tree_nodes(training.spark, top_tree.model).toArrow().sort_by("id")
        predictions, left, right = (
            nodes[name].to_numpy() for name in ("prediction", "leftChild", "rightChild")
        )
        bins = np.arange(training.tree_bins)
        features = np.zeros(len(nodes), int)
        transitions = np.empty((len(nodes), len(bins)), np.min_scalar_type(len(nodes)))
        for node, split in enumerate(nodes["split"].to_pylist()):
            transitions[node] = node
            if left[node] >= 0:
                split_values = split["leftCategoriesOrThreshold"]
                is_left = (
                    bins <= split_values[0]
                    if split["numCategories"] < 0
                    else np.isin(bins, split_values)
                )
                features[node] = split["featureIndex"]
                transitions[node] = np.where(is_left, left[node], right[node])

        leaves = np.flatnonzero(left < 0)
        ancestors = np.zeros_like(leaves)
        root_ids = np.ones_like(leaves)
        predictions_by_depth = []
        for _ in range(top_tree.model.getMaxDepth() + 1):
            predictions_by_depth.append(predictions[ancestors])
            # Spark's node IDs are in pre-order, so all IDs in a left subtree precede the right child.
            is_internal = left[ancestors] >= 0
            is_right = leaves >= right[ancestors]
            root_ids = np.where(is_internal, 2 * root_ids + is_right, root_ids)
            children = np.where(is_right, right[ancestors], left[ancestors])
            ancestors = np.where(is_internal, children, ancestors)
        min_leaf_rows = top_tree.model.getMinInstancesPerNode()
        return cls(
            features,
            transitions,
            leaves,
            root_ids,
            np.int32(predictions_by_depth),
            min_leaf_rows,
            fold,
        )

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """Route each row of a block to a leaf and return that leaf's index in ``leaves``."""
        nodes = np.zeros(len(rows), int)
        bin_offsets = np.arange(2, rows.size, rows.shape[1])
        for _ in self.verdicts[1:]:
            bins = rows.take(bin_offsets + self.features.take(nodes))
            nodes[:] = self.steps.take(nodes * self.steps.shape[1] + bins)
        return np.searchsorted(self.leaves, np.arange(len(self.steps))).take(nodes)


def _encode_rows(training: TrainingSet, classes: Sequence, fold: Column) -> DataFrame:
    encoded_df = training.tree_rows().select(
        class_index(training.target, classes).cast("int").alias("label"),
        fold.alias("fold"),
        vector_to_array(F.col(FEATURES_COLUMN)).cast("array<int>").alias("bins"),
    )
    return encoded_df.coalesce(num_tasks_for_rows(training.spark, training.size))


def _iter_fold_blocks(
    batches: Batches, config: tree_branches.GrowthConfig
) -> Iterator[tuple]:
    """Yield ``(folds, rows)`` for each block of encoded rows, with the held-out flag unset."""
    buffer = []
    for batch in batches:
        rows = np.zeros((len(batch), 2 + len(config.unordered)), config.row_type)
        rows[:, 0] = batch["label"].to_numpy()
        rows[:, 2:] = batch["bins"].flatten().to_numpy().reshape(len(batch), -1)
        buffer.append((batch["fold"].to_numpy().copy(), rows))
        if sum(len(folds) for folds, _ in buffer) >= ROWS_PER_TASK:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _count_correct_in_top_trees(
    encoded_df: DataFrame,
    top_trees: Sequence[_TopTree],
    config: tree_branches.GrowthConfig,
) -> dict[tuple[int, int], int]:
    """Count correct predictions on held-out rows for each top tree and depth."""

    def count_correct(batches: Batches) -> Batches:
        for folds, rows in _iter_fold_blocks(batches, config):
            for tree_id, top_tree in enumerate(top_trees):
                held_out = rows[folds == top_tree.fold]
                correct_counts = (
                    top_tree.verdicts[:, top_tree.leaf_of(held_out)] == held_out[:, 0]
                ).sum(axis=1)
                yield pa.record_batch({"tree": [tree_id], "correct": [correct_counts]})

    counts_df = encoded_df.mapInArrow(
        count_correct, "tree bigint, correct array<bigint>"
    )
    depth_counts_df = counts_df.selectExpr("tree", "posexplode(correct) AS (depth, n)")
    totals = depth_counts_df.groupBy("tree", "depth").sum("n").collect()
    return {(tree_id, depth): n for tree_id, depth, n in totals}


def _branches(
    encoded_df: DataFrame,
    top_trees: Sequence[_TopTree],
    config: tree_branches.GrowthConfig,
) -> DataFrame:
    """Grow a subtree from every leaf of the top trees and return the nodes."""

    def partition_by_leaf(batches: Batches) -> Batches:
        for folds, rows in _iter_fold_blocks(batches, config):
            for tree_id, top_tree in enumerate(top_trees):
                rows[:, 1] = folds == top_tree.fold
                yield config.pack(
                    tree_id,
                    top_tree.min_leaf_rows,
                    top_tree.roots,
                    top_tree.leaf_of(rows),
                    rows,
                )

    return config.grow(
        encoded_df.mapInArrow(partition_by_leaf, tree_branches.BLOCK_SCHEMA)
    )
