"""Tests for cost models and member clustering, using brute-force references and held-out error."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statloom.plans.insurance import clusters, regression, tables, trees
from statloom.plans.insurance.job import (
    medical_cost_study,
    member_quotes,
    member_segmentation,
    quote_charges,
)
from statloom.plans.insurance.tables import NUMERIC_COLUMNS, PREDICTORS, TARGET
from statloom.sources.delimited import write_delimited
from statloom.sources.store import TableStore
from tests import brute_force
from tests.brute_force import LeastSquares, pairwise_distances
from tests.support import assert_same_rows, get_data_dir, read_pandas


def read_billed_members(data_dir: str) -> pd.DataFrame:
    members = (
        read_pandas(data_dir, "insurance_members")
        .query("charges > 0")
        .set_index("member_id")
    )
    return members.assign(log_charges=np.log(members.charges))


def read_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    complete_cases = read_billed_members(data_dir).dropna()
    members = complete_cases.sort_index(key=lambda ids: ids.map(brute_force.digest))
    return (
        members.iloc[: len(members) * 7 // 10],
        members.iloc[len(members) * 7 // 10 :],
    )


def read_member_points(data_dir: str) -> pd.DataFrame:
    return read_billed_members(data_dir)[list(NUMERIC_COLUMNS)].dropna().sort_index()


def split_gains(df: pd.DataFrame) -> dict[str, float]:
    y = df[[TARGET]].to_numpy()
    return {name: brute_force.best_split(df[name], y, 5)[0] for name in PREDICTORS}


def to_pandas_by_member(df) -> pd.DataFrame:
    return df.toPandas().set_index("member_id").sort_index()


def squared_error(df: pd.DataFrame, predicted) -> float:
    return np.mean((df[TARGET] - predicted) ** 2)


@pytest.fixture(scope="module")
def report(spark, medium_dir, tmp_path_factory):
    """Run the full study once from delimited files and return a reader for its saved reports."""
    output_dir = tmp_path_factory.mktemp("costs")
    write_delimited(
        tables.load_members(spark, medium_dir).drop(TARGET), str(output_dir / "files")
    )
    medical_cost_study(spark, str(output_dir / "files"), output_dir, delimited=True)
    return lambda name: TableStore(spark, output_dir).read(name).toPandas()


def test_member_files_round_trip(spark, awkward_dir, tmp_path):
    members = tables.load_members(spark, awkward_dir)
    write_delimited(members.drop(TARGET).repartition(3), str(tmp_path / "files"))
    loaded = tables.load_member_files(spark, str(tmp_path / "files"))
    assert loaded.dtypes == members.dtypes
    assert sorted(loaded.collect()) == sorted(members.replace("", None).collect())


def test_regression_matches_reference_fit(spark, awkward_dir):
    train, test = read_train_test(awkward_dir)
    fit = LeastSquares(train, TARGET, PREDICTORS)
    assert_same_rows(regression.cost_coefficients(spark, awkward_dir), fit.inference())
    assert_same_rows(
        regression.cost_regression_fit(spark, awkward_dir), [fit.statistics()]
    )
    errors = []
    for split, df in (("train", train), ("test", test)):
        mse = squared_error(df, fit.predict(df))
        errors.append(
            (split, len(df), mse, mse**0.5, squared_error(df, train[TARGET].mean()))
        )
    assert_same_rows(regression.cost_regression_errors(spark, awkward_dir), errors)


def test_tree_splits_are_optimal_with_high_cardinality_feature(spark, tmp_path):
    # Synthetic changes: jitter bmi so it is nearly unique, and give five smokers near-zero charges.
    perturbed = read_billed_members(get_data_dir("sf0.1")).drop(columns=TARGET)
    noise = np.random.default_rng(0).uniform(-0.05, 0.05, len(perturbed))
    perturbed["bmi"] = (perturbed.bmi + noise).round(3)
    smoker_ids = (
        read_train_test(get_data_dir("sf0.1"))[0].query("smoker == 'yes'").index
    )
    perturbed.loc[perturbed.bmi[smoker_ids].nlargest(5).index, "charges"] = 0.5
    int_dtypes = dict.fromkeys(("age", "children"), "Int32")
    perturbed.astype(int_dtypes).reset_index().to_parquet(
        tmp_path / "insurance_members.parquet"
    )

    nodes = {row.node: row for row in trees.cost_tree(spark, tmp_path).collect()}
    assert min(node.n for node in nodes.values()) < 10
    members_by_node = {1: read_train_test(tmp_path)[0]}
    min_gain = 0.01 * nodes[1].sse
    for node_id, node in sorted(nodes.items()):
        df = members_by_node[node_id]
        y = df[TARGET].to_numpy()
        best_gain = max(split_gains(df).values())
        assert (node.n, node.mean, node.sse) == pytest.approx(
            (len(y), y.mean(), y.var() * len(y))
        )
        if node.feature is None:
            assert best_gain < min_gain
            continue
        values = df[node.feature]
        is_left = (
            values.isin(node.left_levels)
            if node.left_levels
            else values <= node.threshold
        )
        members_by_node[2 * node_id], members_by_node[2 * node_id + 1] = (
            df[is_left],
            df[~is_left],
        )
        assert node.sse - nodes[2 * node_id].sse - nodes[
            2 * node_id + 1
        ].sse == pytest.approx(best_gain)
        assert best_gain >= min_gain


def test_pruned_tree_predicts_held_out_members(spark, medium_dir):
    train, test = read_train_test(medium_dir)
    scored = to_pandas_by_member(trees.pruned_tree_scores(spark, medium_dir))
    assert set(scored.query("split == 'test'").index) == set(test.index)
    leaf_means = scored.loc[train.index].groupby("leaf")[["actual", "predicted"]].mean()
    assert len(leaf_means) >= 6 and leaf_means.predicted.is_monotonic_increasing
    assert np.allclose(leaf_means.actual, leaf_means.predicted)
    mse = squared_error(test, scored.predicted[test.index])
    assert mse <= 0.35 * squared_error(test, train[TARGET].mean())


def test_each_training_member_matches_exactly_one_rule(spark, awkward_dir):
    train = read_train_test(awkward_dir)[0].reset_index()
    matched_ids = []
    for segment in trees.cost_segments(spark, awkward_dir).collect():
        matched = duckdb.from_df(train).filter(segment.rule).df()
        matched_ids += list(matched.member_id)
        assert len(matched) == segment.n_members
        assert segment.typical_charges == pytest.approx(np.exp(matched[TARGET].mean()))
    assert sorted(matched_ids) == sorted(train.member_id)


def test_random_forest_outperforms_linear_regression(spark, medium_dir):
    train, test = read_train_test(medium_dir)
    scored = to_pandas_by_member(trees.forest_scores(spark, medium_dir))
    assert sorted(scored.index) == sorted(test.index)
    assert scored.predicted.between(train[TARGET].min(), train[TARGET].max()).all()
    linear_predictions = LeastSquares(train, TARGET, PREDICTORS).predict(test)
    assert squared_error(test, scored.predicted) < squared_error(
        test, linear_predictions
    )


def test_two_clusters_are_optimal(spark, awkward_dir, tmp_path):
    points = read_member_points(awkward_dir)
    assignments = to_pandas_by_member(
        clusters.member_clusters(spark, awkward_dir, tmp_path)
    )
    centroids = points.groupby(assignments.cluster).mean()
    distances = pairwise_distances(points, centroids)
    assert centroids.charges.is_monotonic_increasing
    assert list(distances.argmin(axis=1) + 1) == list(assignments.cluster)
    assert np.allclose(distances.min(axis=1), assignments.distance)
    assert (assignments.distance**2).sum() <= 1.01 * brute_force.optimal_wss_1d(
        points.charges, 2
    )[1]
    sizes = TableStore(spark, tmp_path).read("cluster_centres").select("cluster", "n")
    assert_same_rows(sizes, assignments.cluster.value_counts().items())


def test_cluster_map_matches_pca_projection(spark, awkward_dir):
    points = read_member_points(awkward_dir)
    standardized = ((points - points.mean()) / points.std()).to_numpy()
    components = np.linalg.svd(standardized, full_matrices=False).Vh[:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    actual = to_pandas_by_member(clusters.cluster_map(spark, awkward_dir))
    assert np.allclose(actual[["pc1", "pc2"]], standardized @ components.T)
    centroids = points.groupby(actual.cluster).mean()
    assert list(centroids.index) == [1, 2] and centroids.charges.is_monotonic_increasing
    assert list(pairwise_distances(points, centroids).argmin(axis=1) + 1) == list(
        actual.cluster
    )


def test_quotes_use_saved_models(spark, medium_dir, tmp_path):
    train, test = read_train_test(medium_dir)
    members = (
        read_pandas(medium_dir, "insurance_members").set_index("member_id").sort_index()
    )
    quotes = to_pandas_by_member(member_quotes(spark, medium_dir, tmp_path))
    assert list(quotes.index) == list(members.index)
    for split, df in (
        ("train", train),
        ("test", test),
        ("new", members.drop([*train.index, *test.index])),
    ):
        assert set(quotes.index[quotes.split == split]) == set(df.index)
    incomplete = members[list(PREDICTORS)].isna().any(axis=1)
    assert all(
        quotes[name].isna().equals(incomplete)
        for name in ("quote", "rule", "typical_charges")
    )

    linear_mse = squared_error(
        test, LeastSquares(train, TARGET, PREDICTORS).predict(test)
    )
    assert squared_error(test, np.log(quotes.quote[test.index])) < linear_mse
    assert (
        squared_error(test, np.log(quotes.typical_charges[test.index]))
        < 1.25 * linear_mse
    )
    for rule, group in quotes.groupby("rule"):
        matched = duckdb.from_df(members[~incomplete].reset_index()).filter(rule).df()
        assert sorted(matched.member_id) == list(group.index)
        assert np.allclose(
            np.log(group.typical_charges), train[TARGET].reindex(group.index).mean()
        )

    members.drop(columns="charges").head(20).to_csv(tmp_path / "applicants.csv")
    applicants = tables.load_member_files(spark, str(tmp_path / "applicants.csv"))
    applicant_quotes = to_pandas_by_member(
        quote_charges(applicants, TableStore(spark, tmp_path))
    )
    assert np.allclose(applicant_quotes.quote, quotes.quote.head(20), equal_nan=True)


def test_jobs_handle_no_billed_members(spark, awkward_dir, tmp_path):
    members = (
        tables.load_members(spark, awkward_dir)
        .drop(TARGET)
        .withColumn("charges", F.lit(0.0))
    )
    members.write.parquet(str(tmp_path / "insurance_members.parquet"))
    quotes = member_quotes(spark, tmp_path).drop("member_id").distinct()
    assert_same_rows(quotes, [("new", None, None, None)])
    assert member_segmentation(spark, tmp_path).isEmpty()


def test_segmentation_uses_clustering_with_best_silhouette(
    spark, awkward_dir, tmp_path
):
    points = read_member_points(awkward_dir)
    store = TableStore(spark, tmp_path)
    segments = (
        member_segmentation(spark, awkward_dir, tmp_path)
        .toPandas()
        .sort_values("cluster")
    )
    assert len(segments) == store.read("silhouette_curve").where("best").first().k
    labels = pairwise_distances(points, segments[list(NUMERIC_COLUMNS)]).argmin(axis=1)
    assert list(segments.n) == list(np.bincount(labels))
    assert segments.charges.is_monotonic_increasing
    expected = brute_force.mean_silhouette(pairwise_distances(points, points), labels)
    assert np.allclose(segments.silhouette, expected, atol=0.01)
    assert list(to_pandas_by_member(store.read("cluster_members")).cluster) == list(
        labels + 1
    )
    assert np.allclose(
        to_pandas_by_member(store.read("cluster_map")).groupby("cluster").mean(),
        segments[["pc1", "pc2"]],
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (trees.tree_size_errors, "tree_size_errors"),
        (trees.cost_importances, "importances"),
        (clusters.elbow_curve, "elbow_curve"),
        (clusters.silhouette_curve, "silhouette_curve"),
        (clusters.gap_curve, "gap_curve"),
        (clusters.cluster_map, "cluster_map"),
    ],
)
def test_query_matches_saved_study_report(spark, medium_dir, report, query, name):
    assert_same_rows(query(spark, medium_dir), report(name).itertuples(index=False))


def test_study_compares_models(report, medium_dir):
    train, test = read_train_test(medium_dir)
    comparison = report("model_comparison").set_index("model_type")
    linear_mse = squared_error(
        test, LeastSquares(train, TARGET, PREDICTORS).predict(test)
    )
    assert set(zip(comparison.train_rows, comparison.test_rows)) == {
        (len(train), len(test))
    }
    assert comparison.test_mse["Multiple Linear Regression"] == round(linear_mse, 4)
    assert comparison.test_mse["Regression Tree"] <= 1.25 * linear_mse
    assert list(comparison.index[comparison.recommended]) == ["Random Forest"]


def test_study_cross_validates_tree_sizes(report):
    cv_results = report("tree_size_errors").set_index("leaves").sort_index()
    assert cv_results.index[0] == 1 and cv_results.train_sse.is_monotonic_decreasing
    assert (cv_results.cv_sse / cv_results.train_sse).between(0.8, 1.3).all()
    assert list(cv_results.index[cv_results.best]) == [cv_results.cv_sse.idxmin()]


def test_study_ranks_strongest_predictors_first(report, medium_dir):
    gains = split_gains(read_train_test(medium_dir)[0])
    top_predictors = sorted(gains, key=gains.get, reverse=True)[:2]
    importances = report("importances")
    assert importances.impurity_share.sum() == pytest.approx(1)
    assert (
        list(importances.sort_values("impurity_place").predictor[:2]) == top_predictors
    )
    assert (
        list(importances.sort_values("shuffle_place").predictor[:2]) == top_predictors
    )


def test_study_finds_near_optimal_clusters_for_each_k(report, medium_dir):
    points = read_member_points(medium_dir)
    optimal_wss = brute_force.optimal_wss_1d(points.charges, 10)
    curve = report("elbow_curve").sort_values(["k", "cluster"])
    assert curve.wss.is_monotonic_decreasing and len(curve) == 55
    for k, group in curve.groupby("k"):
        distances = pairwise_distances(points, group[list(NUMERIC_COLUMNS)])
        labels = distances.argmin(axis=1)
        assert (
            list(np.bincount(labels)) == list(group.n)
            and group.charges.is_monotonic_increasing
        )
        assert np.allclose(
            np.bincount(labels, distances.min(axis=1) ** 2), group.cluster_wss
        )
        assert group.wss.iloc[0] <= 1.1 * optimal_wss[k - 1]
    assert np.allclose(curve[list(NUMERIC_COLUMNS)].iloc[0], points.mean())


def test_study_silhouettes_match_brute_force(report, medium_dir):
    points = read_member_points(medium_dir)
    distances = pairwise_distances(points, points)
    curve = report("silhouette_curve").sort_values(["k", "cluster"])
    assert set(curve.k) == set(range(2, 11))
    assert set(curve.k[curve.best]) == {curve.k[curve.silhouette.idxmax()]}
    for _, group in curve.groupby("k"):
        labels = pairwise_distances(points, group[list(NUMERIC_COLUMNS)]).argmin(axis=1)
        expected = brute_force.mean_silhouette(distances, labels)
        assert group.silhouette.iloc[0] == pytest.approx(expected, abs=0.005)


def test_study_gap_statistic_uses_uniform_reference(report, medium_dir):
    charges = read_member_points(medium_dir).charges
    curve = report("gap_curve").set_index("k").sort_index()
    # Charges dominate the other columns, so uniform reference data forms k equal 1-D intervals.
    expected_log_w = np.log(len(charges) * (np.ptp(charges) / curve.index) ** 2 / 12)
    assert np.allclose(curve.expected_log_w, expected_log_w, atol=0.05)
    assert np.allclose(curve.gap, curve.expected_log_w - curve.log_w)
    meets_criterion = curve.gap >= (curve.gap - curve.std_error).shift(
        -1, fill_value=-np.inf
    )
    assert list(curve.index[curve.chosen]) == [meets_criterion.idxmax()]
