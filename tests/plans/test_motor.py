"""Tests for motor regressions, KDE and approximate k-NN against brute-force references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from statloom.models import neighbour_search
from statloom.plans import get_reference_sql
from statloom.plans.motor import description, regression, similarity
from statloom.plans.motor.job import motor_study
from statloom.plans.motor.tables import NUMERIC_COLUMNS, YOKE
from statloom.sources.store import TableStore
from tests.brute_force import LeastSquares, pairwise_distances
from tests.support import assert_same_rows, read_pandas, run_sql


def read_complete_readings(data_dir: str) -> pd.DataFrame:
    readings = read_pandas(data_dir, "motor_readings").dropna(
        subset=[*NUMERIC_COLUMNS, YOKE]
    )
    return readings.set_index("reading_id").sort_index()


@pytest.fixture(scope="module")
def fits(awkward_dir) -> dict[str, LeastSquares]:
    readings = read_complete_readings(awkward_dir)
    return {
        name: LeastSquares(readings, "pm", x)
        for name, x in regression.MODEL_PREDICTORS.items()
    }


def test_coefficients(spark, awkward_dir, fits):
    expected = [(name, *row) for name, fit in fits.items() for row in fit.inference()]
    assert_same_rows(regression.temperature_coefficients(spark, awkward_dir), expected)


def test_fit_statistics(spark, awkward_dir, fits):
    ranked = sorted(fits, key=lambda name: -fits[name].adj_r2)
    expected = [
        (name, *fits[name].statistics(), i + 1) for i, name in enumerate(ranked)
    ]
    assert_same_rows(regression.temperature_model_fit(spark, awkward_dir), expected)


def test_density_approximates_exact_kde(spark, awkward_dir):
    pm = read_pandas(awkward_dir, "motor_readings").pm.dropna()
    spread = min(pm.std(), (pm.quantile(0.75) - pm.quantile(0.25)) / 1.34)
    bandwidth = 0.9 * spread * len(pm) ** -0.2
    grid = np.linspace(pm.min(), pm.max(), 512)
    z = np.subtract.outer(grid, pm.to_numpy()) / bandwidth
    expected = np.exp(-z * z / 2).mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)

    curve = (
        description.temperature_density(spark, awkward_dir)
        .toPandas()
        .sort_values("point")
    )
    assert list(curve.point) == list(range(1, 513))
    assert np.allclose(curve.x, grid) and np.allclose(curve.bandwidth, bandwidth)
    assert np.abs(curve.density - expected).max() <= 0.001 * expected.max()


def test_approximate_neighbours_have_high_recall(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(neighbour_search, "MIN_CELL_POINTS", 64)
    x = read_complete_readings(medium_dir)[list(similarity.PREDICTOR_SETS[7])]
    x = (x - x.min()) / (x.max() - x.min())
    train = x.iloc[: len(x) * 85 // 100]
    test = x.iloc[len(x) * 85 // 100 :]
    distances = pairwise_distances(test, train)

    neighbours = similarity.approximate_similar_readings(spark, medium_dir).toPandas()
    neighbours = neighbours.sort_values(["reading_id", "distance", "neighbour_id"])
    test_indices = test.index.get_indexer(neighbours.reading_id)
    true_distances = distances[
        test_indices, train.index.get_indexer(neighbours.neighbour_id)
    ]
    assert list(neighbours.place) == list(range(1, 11)) * len(test)
    assert not neighbours.duplicated(["reading_id", "neighbour_id"]).any()
    assert np.allclose(neighbours.distance, true_distances)
    assert np.mean(true_distances <= np.sort(distances)[test_indices, 9]) >= 0.9


def test_study_recommends_best_model_per_family(spark, awkward_dir, fits, tmp_path):
    confusion_rows = run_sql(awkward_dir, get_reference_sql(similarity.yoke_confusion))
    scores = {
        "linear": {len(fit.predictors): fit.adj_r2 for fit in fits.values()},
        "knn": {
            n_predictors: accuracy
            for n_predictors, *_, accuracy in sorted(confusion_rows)
        },
    }
    expected = [
        (
            family,
            n_predictors,
            score,
            n_predictors == max(family_scores, key=family_scores.get),
        )
        for family, family_scores in scores.items()
        for n_predictors, score in family_scores.items()
    ]
    assert_same_rows(motor_study(spark, awkward_dir, tmp_path), expected)
    for name in (
        "speed_scatter",
        "speed_trend",
        "temperature_histogram",
        "temperature_box_plots",
    ):
        assert TableStore(spark, tmp_path).read(name).toPandas().n.sum() == len(
            read_complete_readings(awkward_dir)
        )
