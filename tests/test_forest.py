"""Tests that random forests avoid redundant computation across rows and sub-forests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.models import forest, pooled_forest, training, tree_nodes
from statloom.sources.store import TableStore
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def examples(spark) -> training.TrainingSet:
    df = spark.range(600, numPartitions=2).selectExpr(
        "id", "sin(id) AS a", "string(id % 3) AS c"
    )
    labelled_df = df.selectExpr("*", "a + id % 3 AS y")
    return training.TrainingSet.prepare(labelled_df, "id", "y", ["a", "c"], ["c"])


@pytest.fixture(scope="module")
def fitted(examples) -> forest.Forest:
    return forest.fit_forest(examples, trees=4, max_depth=3, bins=4)


@pytest.fixture
def rows_through_trees(monkeypatch) -> list[int]:
    transform = RandomForestRegressionModel.transform
    row_counts = []

    def spy_transform(model, df):
        row_counts.append(df.count())
        return transform(model, df)

    monkeypatch.setattr(RandomForestRegressionModel, "transform", spy_transform)
    return row_counts


def test_feature_importance_scores_each_bin_combination_once(
    examples, fitted, rows_through_trees
):
    importances = forest.forest_importance(fitted, examples.rows, "id", "y").collect()
    assert [row.mse_increase > 0 for row in importances] == [True, True]
    assert rows_through_trees == [4 * 3]


def test_sub_forests_read_materialized_feature_vectors(examples, monkeypatch, capsys):
    monkeypatch.setattr(forest.RandomForestRegressor, "fit", lambda _, df: df.explain())
    forest.fit_forest(examples, trees=1)
    plan = capsys.readouterr().out
    assert training.FEATURES_COLUMN in plan and "UDF" not in plan


def test_loaded_forest_per_bin_scores_match_per_row_scores(
    examples, fitted, rows_through_trees, table, tmp_path
):
    store = TableStore(examples.spark, tmp_path)
    fitted.save(store, "forest")
    edge_df = table(
        "a double, c string", [(None, "1"), (0.5, None), (9.0, "new"), (9.0, "new")]
    )
    df = examples.rows.select("a", "c").union(edge_df)
    scored = forest.Forest.load(store, "forest").score(df)
    assert rows_through_trees == [4 * 3]
    per_row_df = fitted.groves[0].transform(
        training.with_tree_features(df, fitted.encoding)
    )
    assert_same_rows(scored, per_row_df.drop(training.FEATURES_COLUMN).collect())


def test_large_training_set_is_pooled_and_bootstrapped_per_tree(
    examples, monkeypatch, tmp_path
):
    monkeypatch.setattr(pooled_forest, "MIN_ROWS", 600)
    monkeypatch.setattr(pooled_forest, "PIECE_ROWS", 20)
    monkeypatch.delattr(forest, "RandomForestRegressor")
    store = TableStore(examples.spark, tmp_path)
    forest.fit_forest(examples, trees=203, bins=4).save(store, "forest")
    loaded = forest.Forest.load(store, "forest")

    nodes = tree_nodes.forest_nodes(examples.spark, *loaded.groves).toPandas()
    roots = nodes[nodes.id == 0]
    labels = examples.rows.toPandas().y
    assert len(roots) == 203 and nodes.rawCount.min() >= 5
    assert roots.rawCount.mean() == pytest.approx(600, rel=0.01)
    assert roots.rawCount.std() == pytest.approx(600**0.5, rel=0.2)
    assert roots.prediction.std() == pytest.approx(labels.std() / 600**0.5, rel=0.2)
    assert {split["featureIndex"] for split in roots.split} == {0, 1}

    scored = loaded.score(examples.rows)
    assert scored.selectExpr("avg(pow(y - predicted, 2))").first()[0] < labels.var() / 4
    refitted = forest.fit_forest(examples, trees=203, bins=4)
    assert_same_rows(refitted.score(examples.rows), scored.collect())


def test_pooled_tree_matches_tree_fitted_on_individual_rows(spark):
    df = spark.range(900).selectExpr("id", "sin(id) AS a", "string(id % 5) AS c")
    df = df.selectExpr("*", "a * a + id * 3 % 5 / 4 + cos(id * id) AS y")
    examples = training.TrainingSet.prepare(df, "id", "y", ["a", "c"], ["c"]).binned(8)
    encoded_df = examples.tree_input(F.col("y").alias("label"))
    params = {
        "featuresCol": training.FEATURES_COLUMN,
        "maxDepth": 4,
        "minInstancesPerNode": 40,
    }
    spark_model = DecisionTreeRegressor(**params).fit(encoded_df)

    pools = encoded_df.groupBy(vector_to_array(F.col(training.FEATURES_COLUMN)))
    bins, *pool_stats = zip(*pools.agg(F.count("*"), F.sum("label")).collect())
    config = pooled_forest.PooledGrowthConfig.of(examples, 1, 2, 4, 40, 1)
    nodes = config._grow_tree(0, list(np.array(bins, int).T), np.array(pool_stats))
    schema = to_arrow_schema(StructType.fromDDL(tree_nodes.FOREST_SCHEMA))
    node_table = pa.Table.from_pylist(
        [{"treeID": 0, "nodeData": node} for node in nodes], schema
    )
    pooled_model = tree_nodes.forest_from_nodes(
        spark.createDataFrame(node_table), 1, 2, **params
    )
    assert pooled_model.totalNumNodes == spark_model.numNodes > 15
    expected = spark_model.transform(encoded_df).select("label", "prediction").collect()
    assert_same_rows(
        pooled_model.transform(encoded_df).select("label", "prediction"), expected
    )


def test_pooling_is_skipped_above_max_pools(examples, monkeypatch):
    monkeypatch.setattr(pooled_forest, "MIN_ROWS", 600)
    monkeypatch.setattr(pooled_forest, "MAX_POOLS", 4 * 3 - 1)
    binned = examples.binned(4)
    assert (
        pooled_forest.PooledGrowthConfig.of(binned, 1, 1, 3, 5, 1).pool(binned) is None
    )
