"""End-to-end medical cost study, plus the quoting and member segmentation jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.sql import sql_string
from statloom.models import cluster_count, linear, regression_tree
from statloom.models.forest import Forest, fit_forest, forest_importance
from statloom.models.kmeans import Clustering, PointTables
from statloom.models.training import TrainingSet
from statloom.operators.metrics import mean_squared_error
from statloom.operators.profiling import profile
from statloom.operators.reshape import all_not_null
from statloom.operators.splits import train_and_test
from statloom.plans.insurance import clusters, tables, trees
from statloom.plans.insurance.regression import fit_cost_regression
from statloom.runtime import run_concurrently
from statloom.sources.store import TableStore
from statloom.sources.tables import literal_table

_FOREST, _TREE = "cost_forest", "cost_tree"
_COMPARISON_SCHEMA = "model_type string, train_rows bigint, test_rows bigint, test_mse double, recommended boolean"


def medical_cost_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimited: bool = False,
) -> DataFrame:
    """Fit three model types on the same split, write their reports, and recommend one by test MSE.

    If ``delimited`` is true, ``data_dir`` contains member CSV files instead of Parquet tables.
    """
    store = TableStore(spark, output_dir)
    members = _members(store, data_dir, delimited)
    train, test = train_and_test(tables.split_members(members))
    training = tables.build_training_set(train)
    forest, tree_pred, linear_pred, _ = run_concurrently(
        spark,
        partial(_run_forest_analysis, store, training, test),
        partial(_run_tree_analysis, store, training),
        partial(_run_regression_analysis, store, training),
        partial(_run_member_analysis, store, members),
    )

    predictions = {
        "Multiple Linear Regression": linear_pred,
        "Regression Tree": tree_pred,
        "Random Forest": F.col("predicted"),
    }
    actual = F.col(tables.TARGET)
    mse_exprs = (
        F.bround(mean_squared_error(actual, pred), 4) for pred in predictions.values()
    )
    n_test, *mse_values = forest.score(test).agg(F.count("*"), *mse_exprs).first()
    mse_by_model = {
        name: mse for name, mse in zip(predictions, mse_values) if mse is not None
    }
    best_name = min(mse_by_model, key=mse_by_model.get, default=None)
    rows = [
        (name, training.size, n_test, mse_by_model.get(name), name == best_name)
        for name in predictions
    ]
    return store.replace(
        "model_comparison", literal_table(spark, rows, _COMPARISON_SCHEMA)
    )


def member_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimited: bool = False,
    applicants: DataFrame | str | None = None,
) -> DataFrame:
    """Fit a random forest and a pruned tree on billed members, save both, and quote charges.

    ``applicants`` is a DataFrame or a path to CSV files, with ``member_id`` and the predictors.
    It defaults to all members. Rows that do not come from the training or test set have ``split``
    set to 'new'. If the training set is empty, no model is saved and all quotes are null.
    """
    store = TableStore(spark, output_dir)
    members = _members(store, data_dir, delimited)
    valid_members = tables.split_members(members)
    train, _ = train_and_test(valid_members)

    columns = [tables.KEY, *tables.PREDICTORS]
    new_split = F.lit("new").alias("split")
    if applicants is None:
        new_members = members.filter(~tables.is_valid_member().eqNullSafe(True)).select(
            *columns, new_split
        )
        applicants = valid_members.select(*columns, "split").union(new_members)
    else:
        if not isinstance(applicants, DataFrame):
            applicants = tables.load_member_files(spark, str(applicants))
        applicants = applicants.select(*columns, new_split)
    if train.isEmpty():
        null_exprs = (
            "double(NULL) quote",
            "string(NULL) rule",
            "double(NULL) typical_charges",
        )
        return store.replace(
            "quotes", applicants.selectExpr(tables.KEY, "split", *null_exprs)
        )

    training = tables.build_training_set(train)
    run_concurrently(
        spark,
        lambda: fit_forest(training).save(store, _FOREST),
        lambda: _store_pruned_tree(store, regression_tree.grow_tree(training)),
    )
    return store.replace(
        "quotes", quote_charges(applicants, store).drop(*tables.PREDICTORS)
    )


def quote_charges(applicants: DataFrame, store: TableStore) -> DataFrame:
    """Add ``quote`` from the saved forest, and ``rule`` and ``typical_charges`` from the saved tree.

    All three are null for applicants with any null predictor.
    """
    tree = regression_tree.tree_from_table(store.read(_TREE))
    rules = dict(regression_tree.leaf_rules(tree))
    quote_exprs = {
        "quote": F.exp("predicted"),
        "rule": F.expr(tree.per_leaf(lambda leaf: sql_string(rules[leaf.number]))),
        "typical_charges": F.exp(tree.prediction()),
    }
    is_complete = all_not_null(tables.PREDICTORS)
    quote_cols = (
        F.when(is_complete, expr).alias(name) for name, expr in quote_exprs.items()
    )
    return (
        Forest.load(store, _FOREST)
        .score(applicants)
        .select(*applicants.columns, *quote_cols)
    )


def member_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimited: bool = False,
) -> DataFrame:
    """Cluster members using the k with the best silhouette score, and summarize each cluster.

    Returns no rows if there are fewer than two distinct points.
    """
    store = TableStore(spark, output_dir)
    members = _members(store, data_dir, delimited)
    points = clusters.build_member_points(members)
    best = _store_curves(store, points)["silhouette_curve"].filter("best").first()
    clustering = clusters.fit_clusters(points, best.k if best else 0)
    silhouette = (
        cluster_count.mean_silhouettes(points, {best.k: clustering})[best.k]
        if best
        else None
    )

    centroids, pca_scores = _store_clusters(store, members, points, clustering)
    pca_means = pca_scores.groupBy("cluster").agg(
        F.avg("pc1").alias("pc1"), F.avg("pc2").alias("pc2")
    )
    segments = centroids.join(pca_means, "cluster").select(
        "cluster", "n", *tables.NUMERIC_COLUMNS, "pc1", "pc2"
    )
    return store.replace(
        "segments", segments.withColumn("silhouette", F.lit(silhouette).cast("double"))
    )


def _members(store: TableStore, data_dir: str, delimited: bool) -> DataFrame:
    if delimited:
        return store.replace("members", tables.load_member_files(store.spark, data_dir))
    return tables.load_members(store.spark, data_dir)


def _store_pruned_tree(
    store: TableStore, full_tree: regression_tree.Node
) -> regression_tree.Node:
    pruned_tree = regression_tree.prune_to_size(full_tree, trees.PRUNED_LEAVES)
    store.replace(_TREE, regression_tree.tree_to_table(store.spark, pruned_tree))
    store.replace("cost_segments", trees.segments_in_currency(store.spark, pruned_tree))
    return pruned_tree


def _run_regression_analysis(store: TableStore, training: TrainingSet) -> Column:
    model = fit_cost_regression(training.rows)
    store.replace("coefficients", linear.inference_table(store.spark, {"costs": model}))
    return model.prediction()


def _run_tree_analysis(store: TableStore, training: TrainingSet) -> Column:
    full_tree = regression_tree.grow_tree(training)
    store.replace(
        "tree_size_errors", regression_tree.cross_validate_sizes(training, full_tree)
    )
    return _store_pruned_tree(store, full_tree).prediction()


def _run_forest_analysis(
    store: TableStore, training: TrainingSet, test: DataFrame
) -> Forest:
    forest = fit_forest(training)
    forest.save(store, _FOREST)
    store.replace(
        "importances", forest_importance(forest, test, tables.KEY, tables.TARGET)
    )
    return forest


def _run_member_analysis(store: TableStore, members: DataFrame) -> None:
    points = clusters.build_member_points(members)
    run_concurrently(
        store.spark,
        partial(_store_curves, store, points),
        lambda: _store_clusters(store, members, points, clusters.fit_clusters(points)),
        lambda: store.replace(
            "profile",
            profile(members, tables.NUMERIC_COLUMNS, tables.CATEGORICAL_COLUMNS),
        ),
    )


def _store_curves(store: TableStore, points: PointTables) -> dict[str, DataFrame]:
    models_by_k = clusters.fit_clusters_per_k(points)
    return store.replace_all(
        {
            "elbow_curve": partial(
                cluster_count.centre_table, points, models_by_k.values()
            ),
            "silhouette_curve": partial(
                cluster_count.silhouette_table, points, models_by_k
            ),
            "gap_curve": partial(cluster_count.gap_table, points, models_by_k),
        }
    )


def _store_clusters(
    store: TableStore, members: DataFrame, points: PointTables, clustering: Clustering
) -> tuple[DataFrame, DataFrame]:
    pca_scores = store.replace(
        "cluster_map", clusters.project_members(members, clustering)
    )
    store.replace("cluster_members", pca_scores.select(tables.KEY, "cluster"))
    centroids = cluster_count.centre_table(points, [clustering])
    return store.replace("cluster_centres", centroids), pca_scores
