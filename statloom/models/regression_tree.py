"""Regression trees with cost-complexity pruning (Breiman et al. 1984).

Trees are grown level by level using cumulative sums over every value of every predictor, so the
split search is exact. Each split must reduce the error by a fixed fraction of the root error, which
keeps trees small (at most 101 leaves for 1%). They are therefore pruned on the driver and scored as
SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from statloom.functions.sql import quoted, sql_double, sql_string
from statloom.models.training import TrainingSet
from statloom.operators.ordering import running_totals
from statloom.operators.reshape import summarize
from statloom.runtime import materialize
from statloom.sources.tables import literal_table

MIN_LEAF_ROWS = 5
MIN_GAIN = 0.01

_SUM_EXPRESSIONS = {"n": "count(*)", "total": "sum(_y)", "squares": "sum(_y * _y)"}


@dataclass(frozen=True)
class Split:
    """Rows go left when ``feature`` is at most ``threshold``, or is one of ``left_levels``."""

    feature: str
    threshold: float | None = None
    left_levels: tuple[str, ...] | None = None

    def rule(self, left: bool) -> str:
        """Return the SQL predicate for the left or right side of the split."""
        name = self.feature if self.feature.isidentifier() else quoted(self.feature)
        if self.left_levels is None:
            return f"{name} {'<=' if left else '>'} {self.threshold!r}"
        levels = ", ".join(map(sql_string, self.left_levels))
        return f"{name} {'IN' if left else 'NOT IN'} ({levels})"


@dataclass(frozen=True)
class Node:
    """A node and its subtree. The root has ``number`` 1 and node i has children 2i and 2i + 1.

    ``n``, ``mean`` and ``sse`` are the count, mean target and sum of squared errors of the
    node's training rows.
    """

    number: int
    n: int
    mean: float
    sse: float
    split: Split | None = None
    children: tuple[Node, ...] = ()

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    @property
    def leaves(self) -> list[Node]:
        """The leaf nodes, sorted by ascending mean."""
        return sorted(
            (node for node in self.walk() if not node.split), key=lambda node: node.mean
        )

    @property
    def error(self) -> float:
        """The subtree's sum of squared errors on the training data."""
        return sum(leaf.sse for leaf in self.leaves)

    def per_leaf(self, leaf_expr: Callable[[Node], str]) -> str:
        """Build SQL that evaluates ``leaf_expr`` for each row's leaf. Unseen levels go right."""
        if not self.split:
            return leaf_expr(self)
        left, right = (child.per_leaf(leaf_expr) for child in self.children)
        return f"if({self.split.rule(left=True)}, {left}, {right})"

    def prediction(self) -> Column:
        """Return the mean training target of each row's leaf."""
        return F.expr(self.per_leaf(lambda leaf: sql_double(leaf.mean)))


def grow_tree(
    training: TrainingSet,
    min_leaf_rows: int = MIN_LEAF_ROWS,
    min_gain: float = MIN_GAIN,
) -> Node:
    """Grow a tree in which each split reduces SSE by at least ``min_gain`` times the root SSE."""
    return grow_trees(training, [F.lit(True)], min_leaf_rows, min_gain)[0]


def grow_trees(
    training: TrainingSet,
    subsets: Sequence[Column],
    min_leaf_rows: int = MIN_LEAF_ROWS,
    min_gain: float = MIN_GAIN,
) -> list[Node]:
    """Grow one tree per non-empty subset, as in :func:`grow_tree`, sharing one scan per level."""
    offset = training.rows.agg(F.avg(training.target)).first()[0]
    tree_ids = F.array(*(F.when(subset, tree) for tree, subset in enumerate(subsets)))
    df = training.rows.select(
        *training.encoding.features,
        (F.col(training.target).cast("double") - offset).alias("_y"),
        F.explode(tree_ids).alias("_tree"),
    ).filter("_tree IS NOT NULL")

    def build_node(node_id: int, n: int, total: float, sum_squares: float) -> Node:
        return Node(
            node_id, n, offset + total / n, max(sum_squares - total**2 / n, 0.0)
        )

    roots = summarize(
        df, ["_tree"], **_SUM_EXPRESSIONS, varies="min(_y) < max(_y)"
    ).collect()
    trees = [
        build_node(1, *sums) if has_variance else replace(build_node(1, *sums), sse=0.0)
        for _, *sums, has_variance in sorted(roots)
    ]
    leaves = list(enumerate(trees))
    while leaves := [
        (tree, leaf)
        for tree, leaf in leaves
        if leaf.n >= 2 * min_leaf_rows
        and leaf.sse > 0
        and leaf.sse >= min_gain * trees[tree].sse
    ]:
        best_splits = _best_splits(df, training, trees, leaves, offset, min_leaf_rows)
        parents, leaves = leaves, []
        for slot, (split, left) in best_splits.items():
            tree, parent = parents[slot]
            total = parent.n * (parent.mean - offset)
            parent_sums = parent.n, total, parent.sse + total**2 / parent.n
            right = (
                parent_sum - left_sum for parent_sum, left_sum in zip(parent_sums, left)
            )
            children = build_node(2 * parent.number, *left), build_node(
                2 * parent.number + 1, *right
            )
            if (
                parent.sse - sum(child.sse for child in children)
                >= min_gain * trees[tree].sse
            ):
                trees[tree] = _attach_subtrees(
                    trees[tree], replace(parent, split=split, children=children)
                )
                leaves += [(tree, child) for child in children]
    return trees


def pruning_sequence(tree: Node) -> list[Node]:
    """Return the nested subtrees produced by weakest-link pruning, from ``tree`` to its root."""
    subtrees = [tree]
    while subtrees[-1].split:
        lowest_gain = min(
            _gain_per_leaf(node) for node in subtrees[-1].walk() if node.split
        )
        subtrees.append(_cut(subtrees[-1], lowest_gain))
    return subtrees


def prune_to_size(tree: Node, leaves: int) -> Node:
    """Return the smallest pruned subtree with at least ``leaves`` leaves, or ``tree`` if none."""
    candidates = [
        subtree for subtree in pruning_sequence(tree) if len(subtree.leaves) >= leaves
    ]
    return candidates[-1] if candidates else tree


def cross_validate_sizes(
    training: TrainingSet,
    tree: Node,
    grow_fn: Callable[[TrainingSet, Sequence[Column]], list[Node]] = grow_trees,
    num_folds: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Return the training and cross-validation error for each size in the pruning sequence.

    Each fold is scored by a tree that ``grow_fn`` fits on the other folds, pruned to the closest
    available size. ``best`` flags the lowest ``cv_sse``; ties go to fewer leaves.
    """
    subtrees = pruning_sequence(tree)[::-1]
    sizes = [len(subtree.leaves) for subtree in subtrees]

    def evaluate_fold(fold_input: tuple[Node, DataFrame]) -> Row:
        fold_tree, validation_df = fold_input
        candidates = pruning_sequence(fold_tree)
        closest = (
            min(candidates, key=lambda t: abs(len(t.leaves) - size)) for size in sizes
        )
        residuals = (
            subtree.prediction() - F.col(training.target) for subtree in closest
        )
        return validation_df.agg(
            *(F.sum(residual**2) for residual in residuals)
        ).first()

    folds = training.cross_validation(num_folds, seed)
    train_filters = [training.fold(num_folds, seed) != fold for fold in folds]
    fold_trees = grow_fn(training, train_filters) if folds else []
    errors = training.run_fits(
        evaluate_fold, zip(fold_trees, (df for _, df in folds.values()))
    )
    cv_sse = [math.fsum(fold_sse[i] for fold_sse in errors) for i in range(len(sizes))]
    best = cv_sse.index(min(cv_sse))
    rows = [
        (sizes[i], subtree.error, cv_sse[i], i == best)
        for i, subtree in enumerate(subtrees)
    ]
    schema = "leaves int, train_sse double, cv_sse double, best boolean"
    return literal_table(training.spark, rows, schema)


def tree_to_table(spark: SparkSession, tree: Node) -> DataFrame:
    """Serialize a tree to a DataFrame with one row per node. Leaves have a null ``feature``."""

    def to_row(node: Node) -> tuple:
        split = astuple(node.split) if node.split else (None, None, None)
        return node.number, *split, node.n, node.mean, node.sse

    return literal_table(
        spark,
        map(to_row, tree.walk()),
        "node bigint, feature string, threshold double, left_levels array<string>, "
        "n bigint, mean double, sse double",
    )


def tree_from_table(nodes_df: DataFrame) -> Node:
    """Deserialize a tree from the output of :func:`tree_to_table`."""
    rows_by_id = {row.node: row for row in nodes_df.collect()}

    def build(node_id: int) -> Node:
        row = rows_by_id[node_id]
        node = Node(node_id, row.n, row.mean, row.sse)
        if row.feature is None:
            return node
        split = Split(
            row.feature, row.threshold, row.left_levels and tuple(row.left_levels)
        )
        return replace(
            node, split=split, children=(build(2 * node_id), build(2 * node_id + 1))
        )

    return build(1)


def segment_table(spark: SparkSession, tree: Node) -> DataFrame:
    """Return one ``segment`` per leaf, numbered by ascending mean, with its SQL ``rule``."""
    rules = dict(leaf_rules(tree))
    rows = [
        (i, rules[leaf.number], leaf.n, leaf.mean)
        for i, leaf in enumerate(tree.leaves, start=1)
    ]
    return literal_table(spark, rows, "segment int, rule string, n bigint, mean double")


def leaf_rules(node: Node, conditions: Sequence[str] = ()) -> Iterator[tuple[int, str]]:
    """Yield each leaf's node number and the SQL predicate that selects its rows."""
    if not node.split:
        yield node.number, " AND ".join(conditions) or "TRUE"
    for child, is_left in zip(node.children, (True, False)):
        yield from leaf_rules(child, [*conditions, node.split.rule(is_left)])


def score_tree(df: DataFrame, tree: Node) -> DataFrame:
    """Add each row's ``leaf``, numbered by ascending mean, and its ``predicted`` value."""
    leaves = tree.leaves
    segment = F.expr(tree.per_leaf(lambda leaf: str(leaves.index(leaf) + 1)))
    return df.withColumns({"leaf": segment, "predicted": tree.prediction()})


def _best_splits(
    df: DataFrame,
    training: TrainingSet,
    trees: Sequence[Node],
    leaves: Sequence[tuple[int, Node]],
    offset: float,
    min_leaf_rows: int,
) -> dict[int, tuple[Split, tuple]]:
    """Return each leaf's best valid split and left-child sums, keyed by index in ``leaves``.

    Categorical levels are sorted by mean target, since the optimal split is a cut in that order.
    """
    slots = {(tree, leaf.number): str(slot) for slot, (tree, leaf) in enumerate(leaves)}

    def route(tree: int) -> str:
        return trees[tree].per_leaf(lambda leaf: slots.get((tree, leaf.number), "-1"))

    cases = (
        f"WHEN {tree} THEN {route(tree)}"
        for tree in sorted({tree for tree, _ in leaves})
    )
    entries = [
        (
            f"{sql_string(name)}, double(NULL), string({quoted(name)})"
            if name in training.encoding.levels
            else f"{sql_string(name)}, double({quoted(name)}), string(NULL)"
        )
        for name in training.encoding.features
    ]
    routed_df = df.selectExpr(
        "*", f"stack(1, CASE _tree {' '.join(cases)} END) AS _slot"
    )
    unpivoted_df = routed_df.filter("_slot >= 0").selectExpr(
        "_slot AS slot",
        "_y",
        f"stack({len(entries)}, {', '.join(entries)}) AS (feature, x, level)",
    )
    stats_df = materialize(
        summarize(
            unpivoted_df, ["slot", "feature", "x", "level"], **_SUM_EXPRESSIONS
        ).withColumn("x", F.expr("coalesce(x, total / n)"))
    )
    sum_cols = {f"left_{name}": name for name in _SUM_EXPRESSIONS}
    cumulative_df = running_totals(
        stats_df, ["x", "level"], sum_cols, by=["slot", "feature"]
    )

    parents_df = literal_table(
        training.spark,
        [
            (slot, leaf.n, leaf.mean - offset, leaf.sse)
            for slot, (_, leaf) in enumerate(leaves)
        ],
        "slot int, size bigint, mean double, sse double",
    )
    # Round off floating-point noise from summation order so that ties break deterministically.
    gain = "round(pow(left_total - left_n * mean, 2) * size / left_n / (size - left_n) / sse, 10)"
    candidates_df = cumulative_df.join(F.broadcast(parents_df), "slot").filter(
        f"least(left_n, size - left_n) >= {min_leaf_rows}"
    )
    best_df = summarize(
        candidates_df,
        ["slot"],
        best=f"max(({gain}, feature, x, level, {', '.join(sum_cols)}))",
    )
    splits = dict(best_df.collect())

    categorical = [
        (slot, best.feature) for slot, best in splits.items() if best.level is not None
    ]
    keys_df = F.broadcast(
        literal_table(training.spark, categorical, "slot int, feature string")
    )
    levels = (
        stats_df.join(keys_df, ["slot", "feature"]).collect() if categorical else []
    )

    def to_split(slot: int, best: Row) -> Split:
        if best.level is None:
            return Split(best.feature, threshold=best.x)
        left_levels = (
            r.level
            for r in levels
            if r.slot == slot and (r.x, r.level) <= (best.x, best.level)
        )
        return Split(best.feature, left_levels=tuple(sorted(left_levels)))

    return {
        slot: (to_split(slot, row), row[-len(sum_cols) :])
        for slot, row in sorted(splits.items())
    }


def _attach_subtrees(node: Node, subtree: Node) -> Node:
    if node.number == subtree.number:
        return subtree
    return replace(
        node,
        children=tuple(_attach_subtrees(child, subtree) for child in node.children),
    )


def _gain_per_leaf(node: Node) -> float:
    return (node.sse - node.error) / (len(node.leaves) - 1)


def _cut(node: Node, gain: float) -> Node:
    if not node.split or math.isclose(_gain_per_leaf(node), gain):
        return replace(node, split=None, children=())
    return replace(node, children=tuple(_cut(child, gain) for child in node.children))
