"""Tests for per-task neighbour search logic: approximate distances and bounded batch sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from statloom.models import geometry, neighbour_search

AXES = ["x", "y", "z"]


def make_cell_search(
    points: np.ndarray, k: int, depth: int
) -> neighbour_search._CellSearch:
    partitioner = geometry.KdPartitioner.divide(points, depth)
    boxes = partitioner.boxes(points, partitioner.locate(points))
    return neighbour_search._CellSearch(AXES, k, 100, boxes, reach=1.0, pool_tags=2)


def make_query_table(points: np.ndarray, **columns) -> pa.Table:
    extra_columns = {
        name: np.full(len(points), values) for name, values in columns.items()
    }
    return pa.table(
        {"query": np.arange(len(points)), **dict(zip(AXES, points.T)), **extra_columns}
    )


@pytest.mark.parametrize("apart", [0, 1e3, 1e9])
def test_distance_estimates_stay_within_error_bound_for_distant_clusters(apart):
    rng = np.random.default_rng(1)
    all_points = rng.normal(size=(460, 3)) + apart * rng.integers(2, size=(460, 1))
    queries, points = all_points[:60], all_points[60:]
    exact = geometry.squared_distances(queries, points)
    index = geometry.PointIndex(points, 9, 400)
    kth = np.sort(exact)[:, 8]
    bounds = index.bounds(queries)
    assert (kth <= bounds).all() and (
        bounds <= kth * (1 + 3 * geometry.ESTIMATE_ERROR)
    ).all()
    for query_idx, point_idx, estimates in index.search(queries, bounds):
        tolerance = geometry.ESTIMATE_ERROR * np.maximum(
            bounds[query_idx, None], estimates
        )
        assert (abs(estimates - exact[np.ix_(query_idx, point_idx)]) <= tolerance).all()


def test_exact_distances_are_computed_only_for_outermost_shell(monkeypatch):
    points = np.random.default_rng(2).integers(10, size=(900, 3)) / 10
    exact = geometry.squared_distances(points[:20], points)
    pair_counts = []

    def spy_paired_distances(a, b):
        pair_counts.append(len(a))
        return geometry.paired_distances(a, b)

    monkeypatch.setattr(neighbour_search, "paired_distances", spy_paired_distances)
    queries = make_query_table(points[:20], certain=0.25, bound=0.27)
    references = make_query_table(points, tag=1, weight=1)
    neighbour_counts = np.zeros(20, int)
    for row in (
        make_cell_search(points, 300, 0)
        .find_candidates(queries, references)
        .to_pylist()
    ):
        neighbour_counts[row["query"]] += sum(point["weight"] for point in row["found"])
    assert neighbour_counts.tolist() == (exact <= 0.27).sum(axis=1).tolist()
    assert 0 < sum(pair_counts) <= np.sum((exact > 0.249) & (exact < 0.271))


@pytest.mark.parametrize("step", ["plan_visits", "narrow_visits"])
def test_queries_overlapping_all_cells_are_emitted_in_bounded_batches(step):
    points = np.random.default_rng(3).random((1_024, 3))
    queries = make_query_table(points, certain=5.0, bound=9.0, cell=0)
    queries = queries.append_column(
        "n", [[[1] * neighbour_search.SHELLS] * len(points)]
    )
    batches = list(getattr(make_cell_search(points, 5, 7), step)(queries.to_batches()))
    visits = pa.Table.from_batches(batches).to_pandas()
    assert sorted(visits["query"] * 128 + visits["cell"]) == list(range(1_024 * 128))
    assert max(map(len, batches)) <= 16_384
