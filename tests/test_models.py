"""Tests for models on small synthetic datasets with known structure and on degenerate inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from statloom.models import (
    class_tree,
    cluster_count,
    kmeans,
    linear,
    logistic,
    passes,
    regression_tree,
    tree_branches,
)
from statloom.models.forest import fit_forest
from statloom.models.kmeans import PointTables, fit_kmeans
from statloom.models.projection import principal_components
from statloom.models.regression_tree import Node, Split
from statloom.models.training import TrainingSet
from statloom.sources.store import TableStore
from tests import brute_force
from tests.support import assert_same_rows

CLASSES = (1, 2, 3, 4)


@pytest.fixture(scope="module")
def labelled(spark) -> TrainingSet:
    """Build a training set that contains three of the four classes.

    The label is a noisy function of two numeric features and one categorical feature.
    """
    df = spark.range(1500, numPartitions=2).selectExpr(
        "id",
        "1000 + 50 * randn(1) AS a",
        "randn(2) AS b",
        "7 AS same",
        "string(id % 5) AS c",
    )
    score = "(a - 1000) / 50 + b * int(c = '1') - int(c = '3') + randn(3) / 2"
    labelled_df = df.selectExpr(
        "*", f"int(width_bucket({score}, -0.5, 0.5, 1)) + 1 AS y"
    )
    return TrainingSet.prepare(labelled_df, "id", "y", ["a", "c", "b", "same"], ["c"])


def test_least_squares_is_numerically_stable_with_large_offset(spark):
    df = spark.range(500).selectExpr("1e9 + id AS a", "(id * id) % 7 * 1e-6 AS b")
    model = linear.fit_linear(
        df.selectExpr("*", "(a - 1e9) * 2 + 3e6 * b AS y"), "y", ["a", "b"]
    )
    assert model.estimates == pytest.approx((-2e9, 2, 3e6))
    assert model.adj_r2 == pytest.approx(1)


def test_rank_deficient_models_report_nulls(spark):
    df = spark.range(40).selectExpr(
        "sin(id) AS y",
        "id / 10 AS a",
        "3 - id / 7 AS b",
        "0.1D AS same",
        "string(id > 9) AS c",
    )
    df = df.selectExpr("*", "int(a >= 1) AS like_c")
    designs = {"collinear": ["a", "b"], "constant": ["same"], "hidden": ["c", "like_c"]}
    models = linear.fit_linear_models(df, "y", designs, ["c"])
    models["empty"] = linear.fit_linear(df.limit(0), "y", ["a", "c"], ["c"])
    assert all(model.estimates is None for model in models.values())
    assert linear.best_by_adjusted_r2(models) is None
    assert (
        linear.inference_table(spark, models)
        .drop("model", "term")
        .dropna("all")
        .isEmpty()
    )
    statistics = linear.fit_statistics(df, models).orderBy("place").collect()
    assert [row.model for row in statistics] == sorted(models)
    assert {value for row in statistics for value in row[3:-1]} == {None}


def test_stored_coefficients_are_matched_by_name(table):
    terms = [("b", 10.0), ("kind=x=1", 100.0), ("intercept", 0.5), ("a", 1.0)]
    df = table(
        "kind string, b double, a double",
        [("x=1", 2, 3), ("new", 2, 3), ("new", None, 3)],
    )
    scored = linear.score_from_table(
        df, table("term string, estimate double", terms), "y"
    )
    assert [row.y for row in scored.collect()] == [123.5, 23.5, None]


def test_degenerate_group_does_not_affect_other_groups(table):
    generators = {
        "sound": lambda i: (i, i * i, 1 + 2 * i + 3 * i * i),
        "constant": lambda i: (0.1, i, i),
        "collinear": lambda i: (i / 3, i / 7, i * i),
        "level": lambda i: (i, i * i, 4),
    }
    rows = [
        (name, *make_row(i)) for name, make_row in generators.items() for i in range(6)
    ]
    rows += [("small", *generators["sound"](i)) for i in range(4)]
    df = table("g string, a double, b double, y double", rows)
    expected = [
        ("sound", 6, 1.0, 2.0, 3.0, 1.0),
        ("constant", 6, None, None, None, None),
        ("collinear", 6, None, None, None, None),
        ("level", 6, 4.0, 0.0, 0.0, None),
        ("small", 4, None, None, None, None),
    ]
    assert_same_rows(
        linear.fit_linear_by_group(df, "y", ["a", "b"], ["g"], min_rows=5), expected
    )


@pytest.mark.parametrize("many_scans", [False, True])
def test_partial_sums_are_merged_in_stages(spark, monkeypatch, many_scans):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    numbers = passes.NumericTable(
        spark.range(100, numPartitions=11).where("id >= 20"), many_scans
    )
    total = numbers.total(
        lambda block: np.array([[len(block), block.sum()]]), block_rows=4
    )
    assert total.tolist() == [[80, sum(range(20, 100))]]


def test_logistic_regression_matches_spark_ml(labelled):
    features = array_to_vector(labelled.encoding.with_indicators())
    df = labelled.rows.coalesce(1).withColumns(
        {"label": F.col("y") - 1, "features": features}
    )
    baseline = LogisticRegression(
        regParam=0.02, elasticNetParam=0.5, family="multinomial"
    ).fit(df)
    expected = (
        baseline.transform(df)
        .orderBy("id")
        .select(vector_to_array("probability"))
        .collect()
    )

    scores, tuned = logistic.tune_logistic(labelled, CLASSES, [0.02, 5.0], [0.5])
    assert scores.best == (0.02, 0.5)
    for model in (tuned, logistic.fit_logistic(labelled, CLASSES, 0.02, 0.5)):
        probabilities = np.stack(
            model.score(labelled.rows).orderBy("id").toPandas().probability
        )
        assert np.allclose(
            probabilities[:, :3], [row[0] for row in expected], atol=0.01
        )
        assert not probabilities[:, 3].any()


def test_fit_raises_on_non_convergence(labelled):
    with pytest.raises(RuntimeError, match="did not converge"):
        logistic.fit_logistic(labelled, CLASSES, 0.02, 0.5, max_scans=2)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_kmeans(
            PointTables.of(labelled.rows, ["a"], "a"),
            [3],
            sample_points=50,
            max_iterations=1,
        )


def test_truncated_tree_matches_accuracy_of_shallower_tree(labelled, monkeypatch):
    monkeypatch.setattr(class_tree, "TOP_DEPTH", 3)
    scores, _ = class_tree.tune_class_tree(labelled, CLASSES, [2, 5, 8], [2], folds=2)
    train, held_out = labelled.binned(32).cross_validation(2, seed=1)[0]
    monkeypatch.setattr(TrainingSet, "binned", lambda training, bins: training)
    for depth in (2, 5, 8):
        scored = (
            class_tree.fit_classification_tree(train, CLASSES, depth, 2)
            .score(held_out)
            .toPandas()
        )
        assert scores.fold_accuracy[depth, 2][0] == np.mean(
            scored.predicted == scored.y
        )


def test_level_wise_growth_matches_single_task_growth(labelled, monkeypatch, tmp_path):
    monkeypatch.setattr(class_tree, "TOP_DEPTH", 1)
    single_task_tree = class_tree.fit_classification_tree(labelled, CLASSES, 6, 4)
    monkeypatch.setattr(tree_branches, "ROWS_PER_BRANCH", 300)
    level_wise_tree = class_tree.fit_classification_tree(labelled, CLASSES, 6, 4)
    assert level_wise_tree.model.numNodes == 3
    assert_same_rows(level_wise_tree.branches, single_task_tree.branches.collect())

    store = TableStore(labelled.spark, tmp_path)
    level_wise_tree.save(store, "tree")
    scored = (
        class_tree.ClassificationTree.load(store, "tree")
        .score(labelled.rows)
        .toPandas()
    )
    class_proportions = pd.crosstab(scored.leaf, scored.y, normalize="index")
    assert np.allclose(
        np.stack(scored.probability)[:, :3], class_proportions.loc[scored.leaf]
    )
    assert scored.leaf.value_counts().min() >= 4 and 32 < len(class_proportions) <= 64


def test_deep_numeric_splits_match_spark_ml(labelled, monkeypatch):
    training = TrainingSet.prepare(labelled.rows, "id", "y", ["a", "b"])
    expected = class_tree.fit_classification_tree(training, CLASSES, 5, 10).score(
        training.rows
    )
    monkeypatch.setattr(class_tree, "TOP_DEPTH", 1)
    actual = class_tree.fit_classification_tree(training, CLASSES, 5, 10).score(
        training.rows
    )
    assert_same_rows(
        actual.select("id", "predicted"), expected.select("id", "predicted").collect()
    )


@pytest.mark.parametrize("counted_values", [100_000, 0])
def test_bin_edges_are_exact_quantiles_by_counting_and_ranking(
    spark, monkeypatch, counted_values
):
    monkeypatch.setattr("statloom.models.training.MAX_COUNTED_VALUES", counted_values)
    df = spark.range(1_001).selectExpr(
        "id", "sin(id) AS a", "id * id % 7 AS b", "1 AS c", "1 y"
    )
    edges = TrainingSet.prepare(df, "id", "y", ["a", "b", "c"]).binned(8).encoding.edges
    for name, column in df.select("a", "b", "c").toPandas().items():
        sorted_values = sorted(column)
        assert list(edges[name]) == sorted(
            {sorted_values[1_001 * i // 8] for i in range(1, 8)}
        )


def test_fit_is_independent_of_partitioning_and_parallelism(spark, monkeypatch):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "id", "randn(1) AS a", "randn(2) AS b"
    )
    df = df.selectExpr("*", "1 + int(a * b + randn(3) > 0) AS y")

    def fit_and_predict(cores: int) -> list:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        training = TrainingSet.prepare(df.repartition(cores), "id", "y", ["a", "b"])
        models = class_tree.fit_classification_tree(
            training, CLASSES, 6, 2
        ), fit_forest(training, 3, 4)
        return [model.score(df).select("predicted").collect() for model in models]

    assert fit_and_predict(4) == fit_and_predict(8)


def test_unseen_category_gets_reserved_code(labelled, table):
    unseen_df = table(
        "a double, b double, same int, c string", [(0, 0, 0, "new"), (0, 0, 0, None)]
    )
    assert unseen_df.select(labelled.encoding.with_codes()[1]).collect() == [
        (-1,),
        (None,),
    ]


def test_classifiers_handle_tiny_single_class_dataset(table):
    df = table("id int, c string, y int", [(1, "p", 2), (2, "q", 2), (3, "", 2)])
    training = TrainingSet.prepare(df, "id", "y", ["c"], ["c"])
    unseen_df = table("c string", [("new",)])
    for scores, model in (
        logistic.tune_logistic(training, CLASSES, [0.1], [0.5]),
        class_tree.tune_class_tree(training, CLASSES, [2], [1]),
    ):
        assert scores.best_accuracy == 1
        assert_same_rows(
            model.score(unseen_df).select("predicted", "probability"),
            [(2, [0, 1, 0, 0])],
        )
    with pytest.raises(ValueError, match="no rows"):
        TrainingSet.prepare(df.limit(0), "id", "y", ["c"], ["c"])


def test_pruning_removes_weakest_links_first():
    def node(node_id: int, sse: float, *children: Node) -> Node:
        return Node(
            node_id,
            10,
            float(node_id),
            sse,
            Split("x", 0.0) if children else None,
            children,
        )

    # The left subtree has a low-gain split above a high-gain one, so it is pruned in one step.
    left = node(2, 30, node(4, 19, node(8, 5), node(9, 5)), node(5, 10))
    tree = node(1, 100, left, node(3, 20, node(6, 6), node(7, 6)))
    sequence = regression_tree.pruning_sequence(tree)
    assert [(len(t.leaves), t.error) for t in sequence] == [
        (5, 32),
        (3, 42),
        (2, 50),
        (1, 100),
    ]
    assert [
        len(regression_tree.prune_to_size(tree, n).leaves) for n in (1, 3, 4, 9)
    ] == [1, 3, 5, 5]


def test_regression_tree_grows_while_splits_reduce_error(spark):
    df = spark.range(200).selectExpr(
        "id", "id div 20 AS x", "double(id div 20 % 2) AS y"
    )
    tree = regression_tree.grow_tree(TrainingSet.prepare(df, "id", "y", ["x"]))
    assert len(tree.leaves) == 10 and tree.error == pytest.approx(0)
    root_only = regression_tree.grow_tree(
        TrainingSet.prepare(df.where("y = 1"), "id", "y", ["x"])
    )
    assert_same_rows(
        regression_tree.segment_table(spark, root_only), [(1, "TRUE", 100, 1.0)]
    )


def test_segment_rules_escape_category_values(spark, table):
    rows = [
        (i, category, i % 3) for i, category in enumerate(["it's", "a\\b", ""] * 10)
    ]
    df = table("id int, c string, y double", rows)
    tree = regression_tree.grow_tree(TrainingSet.prepare(df, "id", "y", ["c"], ["c"]))
    for segment in regression_tree.segment_table(spark, tree).collect():
        assert {row.y for row in df.where(segment.rule).collect()} == {
            segment.segment - 1
        }


def test_gap_and_silhouette_recover_three_synthetic_clusters(table):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0, 0], [12, 9, 0], [20, -9, 5]])
    x = centres[rng.integers(3, size=1500)] + rng.normal(size=(1500, 3))
    points = PointTables.of(
        table("a double, b double, c double", x.tolist()), ["a", "b", "c"], "a"
    )
    fits = fit_kmeans(points, range(1, 6))
    assert np.allclose(fits[3].centres, centres, atol=0.2)
    assert cluster_count.gap_table(points, fits).where("chosen").first().k == 3
    distances = brute_force.pairwise_distances(x, x)
    for row in (
        cluster_count.silhouette_table(points, fits).where("cluster = 1").collect()
    ):
        assignments = brute_force.pairwise_distances(x, fits[row.k].centres).argmin(
            axis=1
        )
        exact = brute_force.mean_silhouette(distances, assignments)
        assert (row.silhouette, row.best) == (
            pytest.approx(exact, abs=0.015),
            row.k == 3,
        )


def test_silhouette_estimate_is_refined_until_within_error_bound(table, monkeypatch):
    monkeypatch.setattr(cluster_count, "LANDMARKS", 12)
    x = np.random.default_rng(2).normal(size=(600, 3))
    points = PointTables.of(
        table("a double, b double, c double", x.tolist()), ["a", "b", "c"], "a"
    )
    fits = fit_kmeans(points, [4], starts=1)
    assignments = brute_force.pairwise_distances(x, fits[4].centres).argmin(axis=1)
    exact = brute_force.mean_silhouette(
        brute_force.pairwise_distances(x, x), assignments
    )
    coarse, fine = (
        cluster_count.mean_silhouettes(points, fits, max_error=e)[4] for e in (1, 0.002)
    )
    assert abs(fine - exact) <= 0.002 < abs(coarse - exact)


def test_empty_cluster_is_reseeded(table, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_seed_centres", lambda *_: [(0, np.array([[0.0], [1e6]]))]
    )
    points = PointTables.of(table("x double", [(0,), (1,), (10,), (11,)]), ["x"], "x")
    assert fit_kmeans(points, [2])[2].centres.tolist() == [[0.5], [10.5]]


def test_outlier_forms_separate_cluster(spark):
    df = spark.range(50_000).selectExpr("if(id = 77, 1e9, id) AS x")
    assert fit_kmeans(PointTables.of(df, ["x"], "x"), [2])[2].sizes.tolist() == [
        49_999,
        1,
    ]


def test_cluster_count_is_capped_at_distinct_point_count(table):
    df = table("x double, y double", [(0, 5)] * 50 + [(1, 5), (9, 5)])
    points = PointTables.of(df, ["x", "y"], "x")
    fits = fit_kmeans(points, range(1, 11))
    assert {k: fit.sizes.tolist() for k, fit in fits.items()} == {
        1: [52],
        2: [51, 1],
        3: [50, 1, 1],
    }
    assert [row.k for row in cluster_count.gap_table(points, fits).collect()] == [1, 2]
    assert cluster_count.mean_silhouettes(points, {3: fits[3]}) == {
        3: pytest.approx(50 / 52)
    }
    assert cluster_count.silhouette_table(points, {1: fits[1]}).isEmpty()
    assert {row.pc2 for row in principal_components(df, ["x", "y"]).collect()} == {0}


def test_tuning_partition_count_does_not_grow_with_tree_count(labelled, monkeypatch):
    monkeypatch.setattr(class_tree, "TOP_DEPTH", 1)
    grow = tree_branches.GrowthConfig.grow
    partition_counts = []

    def spy_grow(config, blocks):
        partition_counts.append(blocks.rdd.getNumPartitions())
        return grow(config, blocks)

    monkeypatch.setattr(tree_branches.GrowthConfig, "grow", spy_grow)
    class_tree.tune_class_tree(labelled, CLASSES, [3], [1, 2], folds=2)
    assert partition_counts == [labelled.rows.rdd.getNumPartitions()] * 2
