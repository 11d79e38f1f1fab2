"""Tests for the forest cover classifiers, using reference fits and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from statloom.models.class_tree import ClassificationTree
from statloom.models.logistic import LogisticModel
from statloom.operators.splits import train_and_test
from statloom.plans.cover import classifiers, tables
from statloom.plans.cover.job import forest_cover_study
from statloom.plans.cover.tables import COVER_TYPES, FEATURES
from statloom.sources.delimited import write_delimited
from statloom.sources.store import TableStore
from tests import brute_force
from tests.support import assert_same_rows, read_pandas


def read_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    cells = read_pandas(data_dir, "forest_cells").dropna().query("1 <= cover_type <= 7")
    is_train = cells.cell_id.map(brute_force.digest) < "cccccccd"
    return cells[is_train], cells[~is_train]


def majority_class_rate(cells: pd.DataFrame) -> float:
    return cells.cover_type.value_counts(normalize=True).max()


def assert_valid_scores(scored: pd.DataFrame, test: pd.DataFrame) -> None:
    probabilities = np.stack(scored.probability)
    assert sorted(scored.cell_id) == sorted(test.cell_id)
    assert probabilities.shape[1] == 7 and np.allclose(probabilities.sum(axis=1), 1)
    assert list(probabilities.argmax(axis=1) + 1) == list(scored.predicted)
    assert (
        np.mean(scored.predicted == scored.cover_type)
        >= majority_class_rate(test) + 0.25
    )


@pytest.fixture(scope="module")
def tree_scores(spark, medium_dir) -> pd.DataFrame:
    return classifiers.tree_scores(spark, medium_dir).toPandas()


def test_cell_files_round_trip(spark, awkward_dir, tmp_path):
    cells = tables.load_cells(spark, awkward_dir)
    write_delimited(cells.repartition(3), str(tmp_path / "files"), separator="\t")
    expected = [
        (
            *row,
            None not in tuple(row)
            and 1 <= row.soil_type <= 40
            and 1 <= row.cover_type <= 7,
        )
        for row in cells.replace("", None).collect()
    ]
    assert_same_rows(tables.load_cell_files(spark, str(tmp_path / "files")), expected)


def reference_predictions(
    train: pd.DataFrame, test: pd.DataFrame, *hyperparams: float
) -> np.ndarray:
    x_train, x_test = (
        df[list(FEATURES)].astype({"soil_type": str}) for df in (train, test)
    )
    return brute_force.logistic_predictions(
        x_train, train.cover_type, x_test, *hyperparams
    )


def test_logistic_scores_match_reference_solver(spark, medium_dir):
    train, test = read_train_test(medium_dir)
    scored = classifiers.logistic_scores(spark, medium_dir).toPandas()
    assert_valid_scores(scored, test)
    expected = reference_predictions(
        train, test, classifiers.PENALTY, classifiers.L1_SHARE
    )
    assert (
        np.mean(scored.set_index("cell_id").predicted[test.cell_id] == expected) >= 0.97
    )


def test_cv_accuracy_matches_reference_solver_for_each_penalty(spark, medium_dir):
    train, test = read_train_test(medium_dir)
    for row in classifiers.logistic_tuning(spark, medium_dir).collect():
        predictions = reference_predictions(train, test, row.penalty, row.l1_share)
        assert row.cv_accuracy == pytest.approx(
            np.mean(predictions == test.cover_type), abs=0.04
        )


def test_tree_probabilities_match_leaf_training_class_proportions(
    tree_scores, medium_dir
):
    assert_valid_scores(
        tree_scores.query("split == 'test'"), read_train_test(medium_dir)[1]
    )
    train = tree_scores.query("split == 'train'")
    proportions = pd.crosstab(train.leaf, train.cover_type, normalize="index")
    assert np.allclose(
        np.stack(tree_scores.probability), proportions.loc[tree_scores.leaf]
    )
    assert train.leaf.value_counts().min() >= classifiers.MIN_LEAF_ROWS


def test_evaluation_reports_match_tree_predictions(spark, medium_dir, tree_scores):
    test = tree_scores.query("split == 'test'")
    counts = pd.crosstab(test.cover_type, test.predicted).reindex(
        columns=COVER_TYPES, fill_value=0
    )
    confusion = classifiers.tree_confusion(spark, medium_dir).toPandas()
    assert np.array_equal(
        confusion.pivot(index="actual", columns="predicted", values="n"), counts
    )
    metrics = (
        classifiers.tree_precision_recall(spark, medium_dir)
        .orderBy("cover_type")
        .toPandas()
    )
    assert np.allclose(metrics.precision, np.diag(counts) / counts.sum(axis=0))
    assert np.allclose(metrics.recall, np.diag(counts) / counts.sum(axis=1))


def test_feature_importances_approximate_brute_force_tree(spark, medium_dir):
    train = read_train_test(medium_dir)[0].astype({"soil_type": str})
    expected = brute_force.gini_importances(
        train[list(FEATURES)], train.cover_type, 10, 2
    )
    ranked = (
        classifiers.tree_importances(spark, medium_dir).toPandas().sort_values("place")
    )
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )
    assert dict(zip(ranked.feature, ranked.importance)) == pytest.approx(
        expected, abs=0.1
    )


def test_study_tunes_both_model_families_and_scores_with_best(
    spark, medium_dir, tmp_path
):
    train, test = read_train_test(medium_dir)
    write_delimited(
        tables.load_cells(spark, medium_dir), str(tmp_path / "files"), separator="\t"
    )
    scored = forest_cover_study(
        spark, str(tmp_path / "files"), tmp_path, delimited=True
    ).toPandas()
    assert_valid_scores(scored, test)

    store = TableStore(spark, tmp_path)
    grids = {
        family: store.read(f"{family}_tuning").toPandas()
        for family in ("logistic", "tree")
    }
    assert [len(grid) for grid in grids.values()] == [15, 33]
    for grid in grids.values():
        assert np.allclose(np.stack(grid.fold_accuracy).mean(axis=1), grid.cv_accuracy)
        assert list(grid.cv_accuracy[grid.best]) == [grid.cv_accuracy.max()]
    assert grids["tree"].cv_accuracy.min() >= majority_class_rate(train) + 0.15
    intercept_only_accuracy = (
        grids["logistic"].query("penalty == 1 and l1_share == 1").cv_accuracy.item()
    )
    assert intercept_only_accuracy == pytest.approx(
        majority_class_rate(train), abs=0.005
    )
    assert set(scored.model) == {
        max(grids, key=lambda family: grids[family].cv_accuracy.max())
    }
    assert_same_rows(
        store.read("split_sizes"), [("train", len(train)), ("test", len(test))]
    )
    accuracy = np.mean(scored.predicted == scored.cover_type)
    assert store.read("confusion").first().accuracy == accuracy


@pytest.mark.parametrize(
    ("tuning", "kind", "name"),
    [
        (classifiers.logistic_tuning, LogisticModel, "cover_logistic"),
        (classifiers.tree_tuning, ClassificationTree, "cover_tree"),
    ],
    ids=["logistic", "tree"],
)
def test_tuned_model_can_be_loaded_for_scoring(
    spark, awkward_dir, tmp_path, tuning, kind, name
):
    assert tuning(spark, awkward_dir, tmp_path).where("best").count() == 1
    train, _ = train_and_test(tables.split_cells(tables.load_cells(spark, awkward_dir)))
    scored = kind.load(TableStore(spark, tmp_path), name).score(train)
    assert_valid_scores(scored.toPandas(), read_train_test(awkward_dir)[0])
