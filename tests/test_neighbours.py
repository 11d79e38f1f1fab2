"""Test neighbour search against brute force, with tiny cells to force every kind of split."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from statloom.models import neighbour_search, neighbours
from statloom.operators import joins
from tests.brute_force import pairwise_distances
from tests.support import assert_same_rows

SCHEMA = "id bigint, x double, y double, z double, label string"
AXES = ["x", "y", "z"]


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(neighbour_search, "MIN_CELL_POINTS", 8)
    monkeypatch.setattr(neighbour_search, "MAX_DEPTH", 3)
    monkeypatch.setattr(neighbour_search, "MAX_POINTS_PER_TASK", 90)
    monkeypatch.setattr(neighbour_search, "MAX_CANDIDATES_PER_TASK", 1_000)
    monkeypatch.setattr(neighbours, "COPIES_PER_BATCH", 50)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)


def make_point_cloud(size: int, seed: int, first_id: int) -> list[tuple]:
    """Generate random labelled points, including lattice ties, duplicates and a few outliers."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(size, 3))
    points[: size // 4] = rng.integers(-2, 3, size=(size // 4, 3))
    points[size // 4 : size // 2] = 0.25
    points[-3:] *= 50
    labels = rng.choice(["a", "b", "B"], size).tolist()
    return [
        (first_id + i, *point, labels[i]) for i, point in enumerate(points.tolist())
    ]


def brute_force_neighbours(test: list[tuple], train: list[tuple], k: int):
    """Yield each test row with its k nearest neighbours as (row, distance, rank), keeping ties."""
    distance_matrix = pairwise_distances(
        [row[1:4] for row in test], [row[1:4] for row in train]
    )
    for row, distances in zip(test, distance_matrix):
        ranks = np.searchsorted(np.sort(distances), distances) + 1
        yield row, [
            (train[i], distances[i], int(ranks[i])) for i in np.flatnonzero(ranks <= k)
        ]


@pytest.mark.parametrize(("training_rows", "k"), [(1500, 1), (1500, 7), (5, 10)])
def test_neighbours_with_ties(table, training_rows, k):
    train = make_point_cloud(training_rows, 1, 0)
    test = make_point_cloud(150, 2, 5000)
    actual = neighbours.nearest_neighbours(
        table(SCHEMA, test), table(SCHEMA, train), "id", AXES, k
    )
    expected = [
        (row[0], neighbour[0], distance, rank)
        for row, nearest in brute_force_neighbours(test, train, k)
        for neighbour, distance, rank in nearest
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("training_rows", "k", "listed"),
    [(1500, 6, 256), (1500, 6, 2), (1500, 70, 1), (5, 10, 1)],
    ids=["listed", "narrowed", "narrowed twice", "fewer than k"],
)
def test_classification_matches_brute_force(
    table, monkeypatch, training_rows, k, listed
):
    monkeypatch.setattr(neighbour_search, "MAX_LISTED_VOTERS", listed)
    train = make_point_cloud(training_rows, 3, 0)
    test = make_point_cloud(150, 4, 5000)
    expected = []
    for row, nearest in brute_force_neighbours(test, train, k):
        votes = Counter(neighbour[4] for neighbour, _, _ in nearest)
        winner = max(sorted(votes), key=votes.get)
        expected.append(
            (*row, winner, votes[winner], len(nearest), max(d for _, d, _ in nearest))
        )
    actual = neighbours.classify_by_neighbours(
        table(SCHEMA, test),
        table(SCHEMA, train),
        "id",
        AXES,
        "label",
        ["B", "a", "b"],
        k,
    )
    assert_same_rows(actual, expected)


def test_approximate_distances_stay_within_error_bound(table):
    train = make_point_cloud(1500, 5, 0)
    test = make_point_cloud(150, 6, 5000)
    actual = neighbours.approximate_neighbours(
        table(SCHEMA, test), table(SCHEMA, train), "id", AXES, 5, reach=0.5
    )
    approx = (
        actual.toPandas()
        .pivot(index="id", columns="place", values="distance")
        .to_numpy()
    )
    exact = np.sort(
        pairwise_distances([row[1:4] for row in test], [row[1:4] for row in train])
    )[:, :5]
    assert (approx >= exact - 1e-12).all() and (approx <= exact / 0.5 + 1e-12).all()


def test_search_stays_local_with_small_partitions_or_depth_limit(
    spark, table, monkeypatch
):
    coords = np.random.default_rng(8).random((8_300, 2)).tolist()
    points = table(
        "tag long, x double, y double, weight long",
        [(i, *coords[i], 1) for i in range(8_000)],
    )
    queries = table(
        "query long, x double, y double", [(i, *coords[i]) for i in range(8_000, 8_300)]
    )
    original_meet = neighbour_search._PartitionedPoints.meet
    calls = []

    def spy_meet(self, routed_queries, slice_size, *args):
        calls.append((self, routed_queries, slice_size))
        return original_meet(self, routed_queries, slice_size, *args)

    def count_candidate_pairs(max_depth: int, partition_size: int) -> int:
        monkeypatch.setattr(neighbour_search, "MAX_DEPTH", max_depth)
        monkeypatch.setattr(neighbour_search, "MAX_POINTS_PER_TASK", partition_size)
        assert (
            neighbour_search.find_nearest_points(
                queries, points, ["x", "y"], 30
            ).count()
            == 300 * 30
        )
        pair_counts = original_meet(
            *calls[-1], lambda a, b: pa.table({"n": [len(a) * len(b)]}), "n long"
        )
        return sum(row.n for row in pair_counts.collect())

    monkeypatch.setattr(neighbour_search._PartitionedPoints, "meet", spy_meet)
    baseline_pairs = count_candidate_pairs(15, 8_000)
    assert baseline_pairs < 300 * 8_000 / 10
    assert count_candidate_pairs(15, 25) < 1.5 * baseline_pairs
    assert count_candidate_pairs(1, 8_000) < 1.5 * baseline_pairs


def test_empty_training_set_gives_null_prediction(table):
    test = table(SCHEMA, [(1, 0, 0, 0, "a")])
    predictions = neighbours.classify_by_neighbours(
        test, table(SCHEMA, []), "id", AXES, "label", ["a"], 3
    )
    assert_same_rows(predictions, [(1, 0.0, 0.0, 0.0, "a", None, 0, 0, None)])


def test_search_returns_no_rows_when_either_input_is_empty(table):
    points_df = table(SCHEMA, make_point_cloud(20, 7, 0))
    empty_df = table(SCHEMA, [])
    assert neighbours.nearest_neighbours(points_df, empty_df, "id", AXES, 3).isEmpty()
    assert neighbours.nearest_neighbours(empty_df, points_df, "id", AXES, 3).isEmpty()


def test_neighbour_list_voting_respects_max_candidates_per_task(table, monkeypatch):
    original_meet = neighbour_search._PartitionedPoints.meet
    slice_sizes = []

    def spy_meet(self, routed_queries, slice_size, *args):
        slice_sizes.append(slice_size)
        return original_meet(self, routed_queries, slice_size, *args)

    monkeypatch.setattr(neighbour_search._PartitionedPoints, "meet", spy_meet)
    train = table(SCHEMA, make_point_cloud(300, 9, 0))
    test = table(SCHEMA, make_point_cloud(20, 10, 5000))
    neighbours.classify_by_neighbours(
        test, train, "id", AXES, "label", ["B", "a", "b"], 100
    )
    assert slice_sizes[-1] * 100 <= neighbour_search.MAX_CANDIDATES_PER_TASK


def test_classification_uses_one_python_worker_per_task(table, monkeypatch, capsys):
    monkeypatch.setattr(neighbour_search, "MAX_POINTS_PER_TASK", 1_000)
    original_materialize = neighbour_search.materialize
    plans = []

    def spy_materialize(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_materialize(df)

    monkeypatch.setattr(neighbour_search, "materialize", spy_materialize)
    train = table(SCHEMA, make_point_cloud(300, 9, 0))
    test = table(SCHEMA, make_point_cloud(20, 10, 5000))
    neighbours.classify_by_neighbours(
        test, train, "id", AXES, "label", ["B", "a", "b"], 20
    )
    assert {plan.split("Exchange")[0].count("InArrow") for plan in plans} == {1}


@pytest.mark.parametrize(
    ("polled_points", "most_searched"),
    [(1_000, 40), (1e-9, 150)],
    ids=["sampled", "empty sample"],
)
def test_winner_only_limits_full_search_to_close_votes(
    table, monkeypatch, polled_points, most_searched
):
    monkeypatch.setattr(neighbour_search, "MAX_LISTED_VOTERS", 10)
    monkeypatch.setattr(neighbour_search, "MAX_POLLED_POINTS", polled_points)
    original_homes = neighbour_search._PartitionedPoints.homes
    query_counts = []

    def spy_homes(self, queries, k):
        query_counts.append(queries.count())
        return original_homes(self, queries, k)

    monkeypatch.setattr(neighbour_search._PartitionedPoints, "homes", spy_homes)
    # Most labels are determined by x, and the duplicate points lie on the decision boundary.
    train = [
        (*row[:4], "ab"[row[1] > 0.25] if row[0] % 5 and row[1] != 0.25 else row[4])
        for row in make_point_cloud(1500, 11, 0)
    ]
    test = make_point_cloud(150, 12, 5000)
    expected = []
    for row, nearest in brute_force_neighbours(test, train, 80):
        votes = Counter(neighbour[4] for neighbour, _, _ in nearest)
        expected.append((*row, max(sorted(votes), key=votes.get)))
    actual = neighbours.classify_by_neighbours(
        table(SCHEMA, test),
        table(SCHEMA, train),
        "id",
        AXES,
        "label",
        "Bab",
        80,
        winner_only=True,
    )
    assert_same_rows(actual, expected)
    assert 0 < query_counts[0] <= most_searched
