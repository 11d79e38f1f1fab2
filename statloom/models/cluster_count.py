"""Select the number of clusters using the elbow method, silhouette score or gap statistic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import replace
from statistics import fmean, stdev

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.hashing import random_uniform
from statloom.models.geometry import find_nearest_centres, squared_distances
from statloom.models.kmeans import (
    Clustering,
    PointTables,
    fit_kmeans_per_table,
    group_sums,
)
from statloom.models.passes import NumericTable, as_matrix
from statloom.runtime import num_tasks_for_rows
from statloom.sources.tables import literal_table

LANDMARKS = 400
_BLOCK_ROWS = 256


def centre_table(points: PointTables, fits: Iterable[Clustering]) -> DataFrame:
    """Return the centre, size ``n``, ``cluster_wss`` and total ``wss`` per ``k`` and cluster."""
    rows = [
        (
            len(fit.sizes),
            i + 1,
            *centre,
            int(fit.sizes[i]),
            float(fit.errors[i]),
            fit.wss,
        )
        for fit in fits
        for i, centre in enumerate(fit.centres.tolist())
    ]
    centre_fields = ", ".join(f"`{name}` double" for name in points.columns)
    schema = (
        f"k int, cluster int, {centre_fields}, n bigint, cluster_wss double, wss double"
    )
    return literal_table(points.rows.sparkSession, rows, schema)


def silhouette_table(
    points: PointTables, fits: Mapping[int, Clustering], seed: int = 1
) -> DataFrame:
    """Return the centres and mean ``silhouette`` for each ``k`` > 1, flagging the ``best`` k."""
    multi_cluster_fits = {k: fit for k, fit in fits.items() if k > 1}
    scores = mean_silhouettes(points, multi_cluster_fits, seed)
    score_map = F.map_from_arrays(F.lit(list(scores)), F.lit(list(scores.values())))
    best_k = max(scores, key=scores.get, default=None)
    return (
        centre_table(points, multi_cluster_fits.values())
        .drop("cluster_wss", "wss")
        .withColumn("silhouette", score_map.cast("map<int,double>")[F.col("k")])
        .withColumn("best", F.col("k") == best_k)
    )


def mean_silhouettes(
    points: PointTables,
    fits: Mapping[int, Clustering],
    seed: int = 1,
    max_error: float = 0.01,
) -> dict[int, float]:
    """Estimate each clustering's mean silhouette width (Rousseeuw 1987) to within ``max_error``.

    The exact value requires all pairwise (non-squared) Euclidean distances. Instead, one scan
    aggregates each cluster into micro-clusters around a few hundred landmarks, and a second
    computes the distance from every point to each micro-cluster. The mean distance to a
    micro-cluster's points lies between the distance to their mean and their root mean square
    distance, which bounds the error. The landmark count grows until that bound meets ``max_error``.
    """
    scores: dict[int, float] = {}
    num_landmarks = LANDMARKS
    while pending_fits := {k: fit for k, fit in fits.items() if k not in scores}:
        estimates = _estimate_silhouette_bounds(
            points, pending_fits, num_landmarks, seed
        )
        for k, (score, lower, upper) in zip(pending_fits, estimates):
            if max(score - lower, upper - score) <= max_error:
                scores[k] = float(score)
        num_landmarks *= 4
    return {k: scores[k] for k in fits}


def _estimate_silhouette_bounds(
    points: PointTables, fits: Mapping[int, Clustering], num_landmarks: int, seed: int
) -> list[np.ndarray]:
    """Return (estimate, lower bound, upper bound) per fit, sampling about ``num_landmarks``."""
    sample_df = points.sample(num_landmarks, seed).select(*points.columns)
    landmarks = np.unique(as_matrix(sample_df.toArrow()), axis=0)
    centres = [fit.centres for fit in fits.values()]
    anchors = [np.tile(landmarks, (len(c), 1)) for c in centres]

    def sum_micro_clusters(block: np.ndarray) -> np.ndarray:
        weights, x = block[:, 1], block[:, 2:]
        landmark_ids = find_nearest_centres(landmarks, x)
        groups = (
            find_nearest_centres(c, x) * len(landmarks) + landmark_ids for c in centres
        )
        return np.vstack(
            [group_sums(x, weights, *pair) for pair in zip(anchors, groups)]
        )

    split_indices = np.cumsum([len(a) for a in anchors])
    sums = np.split(
        points.numbers.total(sum_micro_clusters, 8 * _BLOCK_ROWS), split_indices
    )
    micro_clusters = [
        _MicroClusters(part, a, len(landmarks)) for part, a in zip(sums, anchors)
    ]

    def sum_silhouettes(block: np.ndarray) -> np.ndarray:
        weights, x = block[:, 1], block[:, 2:]
        labels = (find_nearest_centres(c, x) for c in centres)
        return np.array(
            [mc.widths(x, ids) @ weights for mc, ids in zip(micro_clusters, labels)]
        )

    totals = points.numbers.total(sum_silhouettes, _BLOCK_ROWS)
    return [total / fit.sizes.sum() for fit, total in zip(fits.values(), totals)]


class _MicroClusters:
    """Means, variances and per-cluster weights of one clustering's non-empty micro-clusters."""

    def __init__(self, sums: np.ndarray, anchors: np.ndarray, num_landmarks: int):
        non_empty = np.flatnonzero(sums[:, 0])
        weights = sums[non_empty, 0]
        offsets = sums[non_empty, 2:] / weights[:, None]
        self._means = np.asfortranarray(anchors[non_empty] + offsets)
        self._variances = np.maximum(
            sums[non_empty, 1] / weights - (offsets**2).sum(axis=1), 0
        )
        self._weights = np.zeros((len(non_empty), len(sums) // num_landmarks))
        self._weights[np.arange(len(non_empty)), non_empty // num_landmarks] = weights

    def widths(self, x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each point's silhouette width, lower bound and upper bound (0 for singletons)."""
        sizes = self._weights.sum(axis=0)
        assigned_idx = (np.arange(len(x)), labels)
        sq_dists = squared_distances(x, self._means)

        def compute_intra_inter_distances(
            distances: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            totals = distances @ self._weights
            intra = totals[assigned_idx] / np.maximum(sizes[labels] - 1, 1)
            totals[assigned_idx] = np.inf
            return intra, (totals / sizes).min(axis=1)

        intra_lower, inter_lower = compute_intra_inter_distances(np.sqrt(sq_dists))
        intra_upper, inter_upper = compute_intra_inter_distances(
            np.sqrt(sq_dists + self._variances)
        )
        intra = np.stack([intra_upper, intra_upper, intra_lower])
        inter = np.stack([inter_upper, inter_lower, inter_upper])
        return np.where(
            sizes[labels] > 1, (inter - intra) / np.maximum(intra, inter), 0.0
        )


def gap_table(
    points: PointTables, fits: Mapping[int, Clustering], draws: int = 10, seed: int = 1
) -> DataFrame:
    """Compute the gap statistic (Tibshirani, Walther and Hastie 2001) for each ``k`` in ``fits``.

    ``gap`` is the mean log within-cluster sum of squares of ``draws`` uniform reference tables of
    the same size and range, minus the observed value. ``chosen`` flags the smallest k whose gap is
    at least the next k's gap minus one standard error. Any k that fits the points exactly is
    omitted because its gap is undefined.
    """
    spark = points.rows.sparkSession
    schema = (
        "k int, draws int, log_w double, expected_log_w double, gap double, std_error double, "
        "chosen boolean"
    )
    num_distinct = points.rows.count()
    ks = [k for k in fits if k < num_distinct]
    if not ks:
        return literal_table(spark, [], schema)
    ref_fits = fit_kmeans_per_table(
        uniform_reference_tables(points, draws, seed), ks, starts=3, seed=seed
    )
    ref_log_wss = {
        k: [math.log(table_fits[k].wss) for table_fits in ref_fits.values()] for k in ks
    }
    gap = {k: fmean(ref_log_wss[k]) - math.log(fits[k].wss) for k in ks}
    std_error = {k: stdev(ref_log_wss[k]) * math.sqrt(1 + 1 / draws) for k in ks}
    candidate_ks = (
        k for k, next_k in zip(ks, ks[1:]) if gap[k] >= gap[next_k] - std_error[next_k]
    )
    best_k = next(candidate_ks, ks[-1])
    rows = [
        (
            k,
            draws,
            math.log(fits[k].wss),
            fmean(ref_log_wss[k]),
            gap[k],
            std_error[k],
            k == best_k,
        )
        for k in ks
    ]
    return literal_table(spark, rows, schema)


def uniform_reference_tables(points: PointTables, draws: int, seed: int) -> PointTables:
    """Generate reference tables the size of ``points``, uniform over each column's range.

    Values are hashed from row IDs, so each scan regenerates them and nothing is persisted.
    """
    spark = points.rows.sparkSession
    range_exprs = (F.array(F.min(name), F.max(name)) for name in points.columns)
    size, *ranges = points.rows.agg(F.sum("weight"), *range_exprs).first()
    coordinates = [
        (
            min_value
            + (max_value - min_value) * random_uniform(seed, "id", F.lit(name))
        ).alias(name)
        for name, (min_value, max_value) in zip(points.columns, ranges)
    ]
    table_col = F.expr(f"int(id div {size})").alias("table")
    ids_df = spark.range(
        size * draws, numPartitions=num_tasks_for_rows(spark, size * draws)
    )
    reference_df = ids_df.select(table_col, F.lit(1).alias("weight"), *coordinates)
    return replace(points, rows=reference_df, numbers=NumericTable(reference_df))
