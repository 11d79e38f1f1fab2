"""Batched k-means over multiple cluster counts, initializations and tables.

Selecting the number of clusters takes hundreds of fits. A small weighted sample is used only to
initialize the centres. Every run is then refined and ranked on the full dataset, with all runs
sharing each scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.hashing import random_uniform
from statloom.functions.sql import quoted, sql_double
from statloom.models.geometry import find_nearest_centres, squared_distances
from statloom.models.passes import NumericTable, as_matrix
from statloom.operators.joins import join_aggregates
from statloom.operators.reshape import summarize
from statloom.runtime import materialize, num_tasks_for_rows

SAMPLE_POINTS = 3_000
MAX_ITERATIONS = 300
BLOCK_ROWS = 8_192


@dataclass(frozen=True)
class PointTables:
    """One or more tables of distinct points, as rows of ``table``, ``weight`` and ``columns``.

    ``numbers`` exposes the same rows for numeric scans. Clusters are numbered in ascending order of
    their centre's ``order_by`` coordinate.
    """

    rows: DataFrame
    numbers: NumericTable
    columns: tuple[str, ...]
    order_by: str

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], order_by: str) -> PointTables:
        """Build table 0 from the null-free points in ``df``, deduplicated and weighted by count."""
        counts_df = df.groupBy(
            *(F.col(name).cast("double").alias(name) for name in columns)
        ).count()
        weighted_df = counts_df.select(
            F.lit(0).alias("table"), F.col("count").alias("weight"), *columns
        )
        points_df = materialize(
            weighted_df.repartition(
                num_tasks_for_rows(df.sparkSession, df.count()), *columns
            )
        )
        return cls(
            points_df,
            NumericTable(points_df, many_scans=True),
            tuple(columns),
            order_by,
        )

    def sample(self, size: int, seed: int) -> DataFrame:
        """Importance-sample about ``size`` points per table, reweighted to represent the table.

        High-weight and outlying points are more likely to be sampled because they most influence
        the centres (Bachem, Lucic and Krause 2018). Small tables are returned in full.
        """
        columns = [quoted(name) for name in self.columns]
        stats_df = summarize(
            self.rows,
            ["table"],
            _points="count(*)",
            _weight="sum(weight)",
            _mean=f"array({', '.join(f'avg({x})' for x in columns)})",
            _variance=" + ".join(f"var_pop({x})" for x in columns),
        )
        sq_dist = " + ".join(f"pow({x} - _mean[{i}], 2)" for i, x in enumerate(columns))
        scaled_dist = f"coalesce(try_divide({sq_dist}, _variance), 0)"
        prob_sql = f"least({size} * (1 / _points + weight / _weight) * (1 + {scaled_dist}) / 4, 1)"
        prob_df = join_aggregates(self.rows, stats_df, ["table"]).withColumn(
            "_chance", F.expr(prob_sql)
        )
        sample_df = prob_df.filter(
            random_uniform(seed, *self.columns) < F.col("_chance")
        )
        return sample_df.selectExpr("`table`", "weight / _chance AS weight", *columns)


@dataclass(frozen=True)
class Clustering:
    """Cluster centres with per-cluster ``sizes``, ``means`` and sums of squared ``errors``."""

    columns: tuple[str, ...]
    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    errors: np.ndarray

    @classmethod
    def of_nothing(cls, columns: Sequence[str]) -> Clustering:
        """Return an empty clustering for a table with no points."""
        empty_points = np.empty((0, len(columns)))
        empty_stats = np.empty(0)
        return cls(tuple(columns), empty_points, empty_stats, empty_points, empty_stats)

    @property
    def wss(self) -> float:
        """The within-cluster sum of squares."""
        return float(self.errors.sum())

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's 1-based ``cluster`` and its ``distance`` from that cluster's mean."""
        centre_sq_dists, mean_sq_dists = map(
            self._squared_distances, (self.centres, self.means)
        )
        cluster_id = F.array_position(
            centre_sq_dists, F.array_min(centre_sq_dists)
        ).cast("int")
        assigned_df = df.withColumn("cluster", cluster_id)
        return assigned_df.withColumn(
            "distance", F.sqrt(F.element_at(mean_sq_dists, F.col("cluster")))
        )

    def _squared_distances(self, points: np.ndarray) -> Column:
        def build_sq_dist_sql(point: np.ndarray) -> str:
            offsets = (
                f"{quoted(x)} - {sql_double(val)}"
                for x, val in zip(self.columns, point)
            )
            return " + ".join(f"pow({offset}, 2)" for offset in offsets)

        return F.expr(
            f"CAST(array({', '.join(map(build_sq_dist_sql, points))}) AS array<double>)"
        )


def fit_kmeans(
    points: PointTables, ks: Sequence[int], **kwargs
) -> dict[int, Clustering]:
    """Return the best clustering per k for a single table; see :func:`fit_kmeans_per_table`."""
    return fit_kmeans_per_table(points, ks, **kwargs).get(0, {})


def fit_kmeans_per_table(
    points: PointTables,
    ks: Sequence[int],
    starts: int = 10,
    tolerance: float = 1e-3,
    seed: int = 1,
    sample_points: int = SAMPLE_POINTS,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, dict[int, Clustering]]:
    """Return the best clustering per table and k, for each k up to its distinct point count.

    Each of the ``starts`` runs is initialized on about ``sample_points`` points and refined on all
    points until the relative decrease in its sum of squares would fall below ``tolerance``. An
    empty cluster is reseeded at the point farthest from its nearest centre. Raises ``RuntimeError``
    if any run fails to converge within ``max_iterations``.
    """
    sort_index = points.columns.index(points.order_by)
    initial_runs = _seed_centres(points, ks, starts, sample_points, seed)
    active_runs = dict(enumerate(initial_runs))
    fits: dict[int, Clustering] = {}
    for iteration in range(max_iterations):
        if not active_runs:
            break
        sums = points.numbers.total(
            partial(_stack_cluster_sums, list(active_runs.values())), BLOCK_ROWS
        )
        ends = np.cumsum([len(centres) for _, centres in active_runs.values()])
        for (run_id, (table, centres)), run_sums in zip(
            list(active_runs.items()), np.split(sums, ends)
        ):
            sizes, errors = run_sums[:, 0], run_sums[:, 1]
            if not sizes.all():
                active_runs[run_id] = table, _sort_centres(
                    _reseed_empty_cluster(points, table, centres, sizes), sort_index
                )
                continue
            means = centres + run_sums[:, 2:] / sizes[:, None]
            fits[run_id] = Clustering(points.columns, centres, sizes, means, errors)
            improvement = sizes @ ((means - centres) ** 2).sum(axis=1)
            if improvement > (tolerance * errors.sum() if iteration else 0):
                active_runs[run_id] = table, _sort_centres(means, sort_index)
            else:
                del active_runs[run_id]
    if active_runs:
        raise RuntimeError(f"k-means did not converge in {max_iterations} iterations")

    best_fits: dict[int, dict[int, Clustering]] = {}
    for run_id, fit in sorted(
        fits.items(), key=lambda item: (len(item[1].sizes), item[1].wss)
    ):
        best_fits.setdefault(initial_runs[run_id][0], {}).setdefault(
            len(fit.sizes), fit
        )
    return best_fits


def _reseed_empty_cluster(
    points: PointTables, table: int, centres: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Replace one empty cluster's centre with the point farthest from its nearest centre."""
    clustering = Clustering(points.columns, centres, sizes, centres, sizes)
    assigned_df = clustering.assign(points.rows.filter(F.col("table") == table))
    sorted_df = assigned_df.orderBy(F.desc("distance"), *points.columns)
    farthest = sorted_df.select(*points.columns).first()
    return np.vstack([np.delete(centres, sizes.argmin(), axis=0), farthest])


def _seed_centres(
    points: PointTables, ks: Sequence[int], starts: int, sample_points: int, seed: int
) -> list[tuple[int, np.ndarray]]:
    """Return distinct (table, initial centres) pairs. One task clusters each (table, k) sample."""
    sort_index = points.columns.index(points.order_by)
    columns = list(points.columns)

    def init_centres(key: tuple, sample: pa.Table) -> pa.Table:
        table, k = (part.as_py() for part in key)
        sample = sample.sort_by([(name, "ascending") for name in columns])
        x = as_matrix(sample.select(columns))
        weights = sample["weight"].to_numpy()
        rng = np.random.default_rng([seed, table, k])
        centres_by_wss = dict(
            _cluster_sample(x, weights, k, rng) for _ in range(starts * (k <= len(x)))
        )
        candidates = [
            _sort_centres(centres_by_wss[wss], sort_index).tolist()
            for wss in sorted(centres_by_wss)
        ]
        centres = pa.array(candidates, pa.list_(pa.list_(pa.float64())))
        return pa.table(
            {
                "table": pa.array([table] * len(candidates), pa.int32()),
                "centres": centres,
            }
        )

    centres_df = (
        points.sample(sample_points, seed)
        .withColumn("k", F.explode(F.lit(list(ks))))
        .repartition(
            num_tasks_for_rows(points.rows.sparkSession, sample_points), "table", "k"
        )
        .groupBy("table", "k")
        .applyInArrow(init_centres, "table int, centres array<array<double>>")
    )
    return [
        (table, np.array(centres)) for table, centres in sorted(centres_df.collect())
    ]


def _cluster_sample(
    x: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ (Arthur and Vassilvitskii 2007) and return the converged WSS and centres."""
    centres = x[[rng.choice(len(x), p=weights / weights.sum())]]
    while len(centres) < k:
        costs = weights * squared_distances(centres, x).min(axis=0)
        centres = np.vstack([centres, x[rng.choice(len(x), p=costs / costs.sum())]])
    best = np.inf, centres
    for _ in range(MAX_ITERATIONS):
        sums = _cluster_sums(x, weights, centres)
        sizes, wss = sums[:, 0], sums[:, 1].sum()
        if not sizes.all() or wss >= best[0] * (1 - 1e-4):
            break
        best = wss, centres
        centres = centres + sums[:, 2:] / sizes[:, None]
    return best


def _stack_cluster_sums(
    fits: Sequence[tuple[int, np.ndarray]], block: np.ndarray
) -> np.ndarray:
    """Compute :func:`_cluster_sums` on a block of rows for every fit and stack the results."""
    tables = {
        table: np.asfortranarray(block[block[:, 0] == table]) for table in dict(fits)
    }
    return np.vstack(
        [
            _cluster_sums(tables[t][:, 2:], tables[t][:, 1], centres)
            for t, centres in fits
        ]
    )


def _cluster_sums(
    x: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Assign each point to its nearest centre and return the :func:`group_sums` per cluster."""
    return group_sums(x, weights, centres, find_nearest_centres(centres, x))


def group_sums(
    x: np.ndarray, weights: np.ndarray, anchors: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Sum each group's weights, and its weighted squared distances and offsets from its anchor."""
    offsets = [column - anchor[groups] for column, anchor in zip(x.T, anchors.T)]
    terms = [1.0, sum(offset * offset for offset in offsets), *offsets]
    return np.column_stack(
        [np.bincount(groups, weights * term, len(anchors)) for term in terms]
    )


def _sort_centres(centres: np.ndarray, sort_index: int) -> np.ndarray:
    return centres[np.argsort(centres[:, sort_index], kind="stable")]
