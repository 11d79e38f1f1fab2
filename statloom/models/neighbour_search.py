"""An exact k-nearest-neighbour join that uses spatial partitioning to compare only nearby points.

1. Partition the space into cells with roughly equal numbers of training points.
2. Probe one nearby cell per query. The k-th distance there is an upper bound on the true one.
3. For classification with a large k, count the points within the bound in concentric shells around
   the query, then tighten the bound to the shell that contains the k-th neighbour.
4. Collect candidates from every cell whose bounding box is within the query's bound.
5. Keep the k nearest candidates per query, including ties, with a window function.

Each round of probes is a shuffle by cell. The driver tracks a bounded number of cells, so if they
would grow too large, Spark splits each into a grid of subcells (the ``room`` column), and a query
probes only the subcells within its bound. To handle skew, an oversized subcell is split into parts
and a hot one is replicated across slices of its queries, which bounds both the points and the
queries per task. All bounds are on squared distances. Fast estimates resolve the points that are
clearly inside or outside a bound, and exact distances are computed for the rest.

If only the winning class of a large vote is needed, most queries skip steps 2 to 5. A sample gives
an estimated radius and a candidate class, and a single count of all points within that radius
verifies that the class has a majority. Unverified queries fall back to the full search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.hashing import random_bucket, random_uniform
from statloom.functions.sql import quoted
from statloom.models.geometry import (
    ESTIMATE_ERROR,
    BoundingBoxes,
    KdPartitioner,
    PointIndex,
    paired_distances,
)
from statloom.models.passes import as_matrix
from statloom.operators.joins import join_aggregates, make_lookup_join
from statloom.operators.reshape import summarize
from statloom.runtime import materialize, get_parallelism
from statloom.sources.tables import literal_table

MIN_CELL_POINTS = 1_024
MAX_DEPTH = 15
MAX_POINTS_PER_TASK = 1_000_000
MAX_CANDIDATES_PER_TASK = 2_000_000

# When more than MAX_LISTED_VOTERS neighbours vote, per-shell counts tighten the bounds first.
MAX_LISTED_VOTERS = 256
SHELLS = 32
# The large cells used in that case are searched in chunks of about this many points.
POINTS_PER_CHUNK = 512

# Target neighbours per query, and total size limit, of the sample that picks the candidate class.
SAMPLED_NEIGHBOURS = 48
MAX_POLLED_POINTS = 250_000
# The majority check uses this many shells, between radii estimated to hold these multiples of k.
PROOF_SHELLS = 16
PROOF_RANGE = (0.7, 1.45)

_SUBCELL_KEYS = ["cell", "room"]
_CANDIDATE_SCHEMA = (
    "query bigint, found array<struct<tag bigint, weight bigint, squared double>>"
)


def find_nearest_points(
    queries: DataFrame,
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    reach: float = 1.0,
    pool_tags: int = 0,
    winner_only: bool = False,
) -> DataFrame:
    """Return, for each query, the points that have fewer than ``k`` training rows strictly nearer.

    ``queries`` has a unique integer ``query`` and the ``axes`` columns. ``points`` has an integer
    ``tag``, the ``axes``, and a ``weight`` counting the duplicate training rows at each point; it
    is scanned several times. The result has ``query``, ``tag``, ``weight``, ``distance`` and
    ``nearer``, the total weight of all nearer points.

    If the tags are class indices below ``pool_tags``, points guaranteed to be nearer than the k-th
    may be aggregated into one row per class, so the shuffle size does not grow with ``k``.
    With ``winner_only``, a query with a guaranteed majority class may get a single row for that
    class, with a weight of 1 and a null distance.

    A ``reach`` below 1 makes the search approximate: cells other than the initial one are skipped
    beyond that fraction of the search radius, so no returned distance exceeds ``1 / reach`` times
    the true one.
    """
    partitioned = _PartitionedPoints(
        points, list(axes), cell_points=max(MIN_CELL_POINTS, 4 * k)
    )
    search = _CellSearch(
        partitioned.axes,
        k,
        partitioned.cell_points,
        partitioned.boxes,
        reach,
        pool_tags,
    )
    slice_size = max(MAX_CANDIDATES_PER_TASK // max(pool_tags or k, 2 * SHELLS), 1)
    query_points = queries.select("query", *axes)
    probe_schema = (
        f"{query_points.schema.toNullable().toDDL()}, certain double, bound double"
    )

    majorities = None
    if winner_only and pool_tags and k > MAX_LISTED_VOTERS:
        sample = _PointSample(points, search)
        majority_probes = materialize(
            query_points.mapInArrow(sample.plan, f"{probe_schema}, cell long, tag long")
        )
        majorities = materialize(
            _find_guaranteed_majorities(
                partitioned, search, majority_probes, slice_size
            )
        )
        query_points = query_points.join(majorities, "query", "left_anti")

    initial_probes = materialize(partitioned.homes(query_points, k))
    bounds = partitioned.meet(
        initial_probes, slice_size, search.bound_at_home, f"{probe_schema}, cell bigint"
    )
    if partitioned.may_have_parts:
        max_bounds = summarize(
            bounds,
            [name for name in bounds.columns if name != "bound"],
            bound="max(bound)",
        )
        bounds = max_bounds.select(bounds.columns)
    # Materialize between the Python steps: in a single task, each would hold its own worker process.
    probes = materialize(
        materialize(bounds).mapInArrow(search.plan_visits, bounds.schema)
    )
    unresolved_count = k if pool_tags else 0
    while unresolved_count > MAX_LISTED_VOTERS:
        counts = partitioned.meet(
            probes, slice_size, search.count_shells, f"{probe_schema}, n array<bigint>"
        )
        sums_sql = ", ".join(f"sum(n[{shell}])" for shell in range(SHELLS))
        totals = summarize(counts, counts.columns[:-1], n=f"array({sums_sql})")
        probes = materialize(totals.mapInArrow(search.narrow_visits, probes.schema))
        unresolved_count //= SHELLS
    if k <= MAX_LISTED_VOTERS:
        slice_size = min(slice_size, max(MAX_CANDIDATES_PER_TASK // k, 1))
    candidates = partitioned.meet(
        probes, slice_size, search.find_candidates, _CANDIDATE_SCHEMA
    )

    # Shuffle the candidates as arrays per probe, and explode them into rows only afterwards.
    window_spec = "PARTITION BY query ORDER BY squared"
    preceding_weight = (
        f"sum(weight) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - weight AS before"
    )
    nearest = (
        candidates.repartition(get_parallelism(queries.sparkSession), "query")
        .selectExpr("query", "inline(found)")
        .selectExpr("*", preceding_weight)
        .selectExpr(
            "*", f"min(before) OVER ({window_spec} RANGE CURRENT ROW) AS nearer"
        )
        .filter(f"nearer < {k}")
        .selectExpr("query", "tag", "weight", "sqrt(squared) AS distance", "nearer")
    )
    return (
        nearest
        if majorities is None
        else nearest.unionByName(majorities, allowMissingColumns=True)
    )


def _find_guaranteed_majorities(
    partitioned: _PartitionedPoints,
    search: _CellSearch,
    probes: DataFrame,
    slice_size: int,
) -> DataFrame:
    """Return the queries whose candidate class ``tag`` is guaranteed more than half of the votes.

    A radius that contains k rows contains every voting neighbour, so it suffices that fewer than
    k / 2 of those rows belong to other classes. These are counted one shell further out to allow
    for error in the distance estimates.
    """
    schema = "query long, tag long, everyone array<long>, rivals array<long>"
    counts = partitioned.meet(probes, slice_size, search.count_rivals, schema)
    majority_condition = " OR ".join(
        f"sum(everyone[{shell}]) >= {search.k} AND 2 * sum(rivals[{shell + 1}]) < {search.k}"
        for shell in range(PROOF_SHELLS - 1)
    )
    majorities = summarize(counts, ["query", "tag"], proven=majority_condition).filter(
        "proven"
    )
    return majorities.selectExpr("query", "tag", "1L AS weight")


class _PartitionedPoints:
    """Training points, spatially partitioned into cells for cogrouping with queries."""

    def __init__(self, points: DataFrame, axes: list[str], cell_points: int):
        self.axes, self.cell_points = axes, cell_points
        num_points = points.count()
        depth = min(KdPartitioner.depth_for(num_points, cell_points), MAX_DEPTH)
        is_sampled = random_uniform(1, "tag", *axes) < KdPartitioner.sample_size(
            depth
        ) / max(num_points, 1)
        sample = as_matrix(points.filter(is_sampled).select(*axes).toArrow())
        self._cells = KdPartitioner.divide(np.unique(sample, axis=0), depth)
        assigned_points = materialize(self.place(points))

        aggregates = [F.count("*"), *map(F.min, axes), *map(F.max, axes)]
        cell_stats = as_matrix(
            assigned_points.groupBy("cell").agg(*aggregates).toArrow()
        )
        nonempty_cells = cell_stats[:, 0].astype(int)
        self._sizes = np.bincount(nonempty_cells, cell_stats[:, 1], self._cells.count)
        self.boxes = self._cells.boxes(
            np.vstack(np.hsplit(cell_stats[:, 2:], 2)), np.tile(nonempty_cells, 2)
        )
        self.may_have_parts = self._sizes.max() > MAX_POINTS_PER_TASK

        grid_depth = KdPartitioner.depth_for(num_points, cell_points) - depth
        self._grid = (
            _SubcellGrid(assigned_points, axes, grid_depth) if grid_depth else None
        )
        if self._grid:
            self._placed = materialize(self._grid.rooms_within(assigned_points, "0"))
            self._rooms = materialize(
                summarize(self._placed, _SUBCELL_KEYS, points="count(*)")
            )
        else:
            self._placed = assigned_points.withColumn("room", F.lit(0).cast("long"))
            subcell_sizes = [
                (int(cell), 0, int(self._sizes[cell])) for cell in nonempty_cells
            ]
            self._rooms = literal_table(
                points.sparkSession, subcell_sizes, "cell long, room long, points long"
            )

    def homes(self, queries: DataFrame, k: int) -> DataFrame:
        """Assign each query a nearby ``cell`` and ``room``, with at least ``k`` points if possible."""
        if not self._grid:
            return self.place(queries, min_points=k).withColumn(
                "room", F.lit(0).cast("long")
            )
        assigned = self._grid.rooms_within(
            self.place(queries, k * self._grid.rooms), "0"
        )
        largest_subcells = summarize(
            self._rooms, ["cell"], fullest="max_by(room, (points, room))"
        )
        joined = join_aggregates(
            join_aggregates(assigned, self._rooms, _SUBCELL_KEYS, "left"),
            largest_subcells,
            ["cell"],
        )
        subcell = F.expr(f"if(points >= {k}, room, fullest)")
        return joined.withColumn("room", subcell).select(assigned.columns)

    def place(self, df: DataFrame, min_points: int = 0) -> DataFrame:
        """Add the ``cell`` of each row, or a nearby one if that has fewer than ``min_points``."""
        partitioner, axes = self._cells, self.axes
        is_eligible = (
            self._sizes >= min(min_points, self._sizes.max()) if min_points else None
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell_ids = partitioner.locate(
                    as_matrix(batch.select(axes)), is_eligible
                )
                yield batch.append_column("cell", pa.array(cell_ids))

        return df.mapInArrow(assign_cells, f"{df.schema.toDDL()}, cell bigint")

    def meet(
        self,
        probes: DataFrame,
        slice_size: int,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup by subcell and apply ``func`` to each slice of probes with each part of its points."""
        if "room" not in probes.columns:
            whole_cell_probes = probes.withColumn("room", F.lit(0).cast("long"))
            probes = (
                self._grid.rooms_within(probes, "sqrt(bound)")
                if self._grid
                else whole_cell_probes
            )
        slice_counts = summarize(
            probes, _SUBCELL_KEYS, slices=f"int(ceil(count(*) / {slice_size}))"
        )
        num_parts = F.ceil(F.col("points") / MAX_POINTS_PER_TASK).cast("int")
        join_layout = make_lookup_join(
            slice_counts.join(self._rooms, _SUBCELL_KEYS).withColumn(
                "parts", num_parts
            ),
            _SUBCELL_KEYS,
        )
        salted_probes = join_layout(probes).select(
            *probes.columns,
            "points",
            random_bucket(F.col("slices"), 2, "query").alias("slice"),
            F.expr("explode(sequence(0, parts - 1)) AS part"),
        )
        salted_points = join_layout(self._placed).select(
            *self._placed.columns,
            random_bucket(F.col("parts"), 3, "tag", *self.axes).alias("part"),
            F.expr("explode(sequence(0, slices - 1)) AS slice"),
        )
        keys = [*_SUBCELL_KEYS, "slice", "part"]
        num_partitions = get_parallelism(probes.sparkSession)
        left, right = (
            side.repartition(num_partitions, *keys).groupBy(*keys)
            for side in (salted_probes, salted_points)
        )
        return left.cogroup(right).applyInArrow(
            lambda probe_group, point_group: func(probe_group, point_group), schema
        )


class _SubcellGrid:
    """A grid that splits each cell at its own per-axis quantiles. The boundaries stay in Spark."""

    def __init__(self, assigned_points: DataFrame, axes: list[str], depth: int):
        self.rooms = 2**depth
        self._slabs = {
            axis: 2 ** len(range(i, depth, len(axes)))
            for i, axis in enumerate(axes[:depth])
        }
        boundaries = []
        for i, (axis, num_bins) in enumerate(self._slabs.items()):
            quantiles = F.percentile_approx(
                axis, [j / num_bins for j in range(1, num_bins)], 1_000
            )
            boundaries.append(F.array_distinct(quantiles).alias(f"_cuts{i}"))
        self._with_cuts = make_lookup_join(
            assigned_points.groupBy("cell").agg(*boundaries), ["cell"]
        )

    def rooms_within(self, df: DataFrame, radius: str) -> DataFrame:
        """Explode each row into one per subcell (``room``) of its cell within ``radius`` on every axis."""
        exploded = self._with_cuts(df).withColumn("room", F.lit(0).cast("long"))
        for i, (axis, num_bins) in enumerate(self._slabs.items()):
            # The tolerance is much larger than the rounding error of a distance.
            first_bin, last_bin = (
                f"size(filter(_cuts{i}, cut -> {quoted(axis)} - cut > {sign}{radius} * (1 + 1e-9)))"
                for sign in "+-"
            )
            exploded = exploded.withColumn(
                "_slab", F.expr(f"explode(sequence({first_bin}, {last_bin}))")
            )
            exploded = exploded.withColumn(
                "room", F.col("room") * num_bins + F.col("_slab")
            )
        return exploded.select(*df.columns, "room")


@dataclass(frozen=True)
class _CellSearch:
    """Executor-side search operations on the probes and points of one cell.

    A query's squared k-th distance is at most ``bound`` and greater than the lower bound
    ``certain``, which is initially negative.
    """

    axes: list[str]
    k: int
    cell_points: int
    boxes: BoundingBoxes
    reach: float
    pool_tags: int

    def bound_at_home(self, probes: pa.Table, points: pa.Table) -> pa.Table:
        """Compute an initial bound per query that covers this part's share of the subcell's k points.

        The shares of all parts add up to k, so the maximum over the parts is a valid upper bound.
        """
        query_coords = self._at(probes)
        bound = np.zeros(len(query_coords))
        if len(points) and len(probes):
            local_k = -(-self.k * len(points) // probes["points"][0].as_py())
            bound = PointIndex(self._at(points), local_k, self.cell_points).bounds(
                query_coords
            )
        lower_bound = np.full(len(query_coords), -np.finfo(float).tiny)
        bound = np.minimum(bound, self.boxes.farthest(query_coords))
        return self._visits(
            probes,
            lower_bound,
            bound,
            np.arange(len(query_coords)),
            probes["cell"].to_numpy(),
        )

    def plan_visits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a probe for each cell that a query must search, given its bound."""
        for queries in batches:
            lower_bound, bound, initial_cells = (
                queries[name].to_numpy() for name in ("certain", "bound", "cell")
            )
            make_probes = partial(self._visits, pa.table(queries), lower_bound, bound)
            yield from make_probes(
                np.arange(len(initial_cells)), initial_cells
            ).to_batches()
            for rows, cells in self.boxes.within(
                self._at(queries), bound * self.reach**2
            ):
                is_other_cell = cells != initial_cells[rows]
                yield from make_probes(
                    rows[is_other_cell], cells[is_other_cell]
                ).to_batches()

    def count_shells(self, probes: pa.Table, points: pa.Table) -> pa.Table:
        """Sum point weights per probe and shell. The first shell includes those within the lower bound."""
        lower_bound = probes["certain"].to_numpy()
        bound = probes["bound"].to_numpy()
        query_coords = self._at(probes)
        weights = points["weight"].to_numpy()
        counts = self._index(points).weigh_shells(
            query_coords, lower_bound, bound, SHELLS, weights
        )
        query_bounds = probes.select(["query", *self.axes, "certain", "bound"])
        return query_bounds.append_column("n", _counts_to_list_array(counts))

    def count_rivals(self, probes: pa.Table, points: pa.Table) -> pa.Table:
        """Return each probe's cumulative weight per shell, for all points and for other classes."""
        lower_bound, bound, candidate_tags = (
            probes[name].to_numpy() for name in ("certain", "bound", "tag")
        )
        tags = points["tag"].to_numpy()
        weights = points["weight"].to_numpy().astype(float)
        counts = np.zeros((len(probes), PROOF_SHELLS, 2))
        blocks = self._index(points).shells(
            self._at(probes), lower_bound, bound, PROOF_SHELLS
        )
        for rows, row_offsets, point_indices, buckets in blocks:
            buckets = 2 * buckets + (
                tags.take(point_indices) != candidate_tags[rows].take(row_offsets)
            )
            sums = np.bincount(
                buckets, weights.take(point_indices), len(rows) * PROOF_SHELLS * 2
            )
            counts[rows] += sums.reshape(-1, PROOF_SHELLS, 2)
        counts = counts.cumsum(axis=1)
        return (
            probes.select(["query", "tag"])
            .append_column("everyone", _counts_to_list_array(counts.sum(axis=2)))
            .append_column("rivals", _counts_to_list_array(counts[:, :, 1]))
        )

    def narrow_visits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Tighten each query's bounds to the shell of its k-th neighbour and yield new probes."""
        for totals in batches:
            lower_bound = totals["certain"].to_numpy()
            bound = totals["bound"].to_numpy()
            counts = totals["n"].flatten().to_numpy().reshape(-1, SHELLS)
            kth_shell = (
                counts.cumsum(axis=1) < np.minimum(counts.sum(axis=1), self.k)[:, None]
            ).sum(1)
            # The tolerance is much larger than the error of the estimate used to assign shells.
            width = (bound - lower_bound) / SHELLS
            tolerance = 10 * ESTIMATE_ERROR * bound
            lower_bound, bound = (
                np.maximum(lower_bound + kth_shell * width - tolerance, lower_bound),
                np.minimum(lower_bound + (kth_shell + 1) * width + tolerance, bound),
            )
            for rows, cells in self.boxes.within(self._at(totals), bound):
                yield from self._visits(
                    pa.table(totals), lower_bound, bound, rows, cells
                ).to_batches()

    def find_candidates(self, probes: pa.Table, points: pa.Table) -> pa.Table:
        """Return the points within each probe's bound, aggregating those within the lower bound by tag."""
        lower_bound = probes["certain"].to_numpy()
        bound = probes["bound"].to_numpy()
        tags = points["tag"].to_numpy()
        weights = points["weight"].to_numpy()
        class_totals = np.zeros((len(probes), self.pool_tags), dtype=np.int64)
        query_coords = self._at(probes)
        point_coords = self._at(points)
        tolerance = ESTIMATE_ERROR * bound
        inner_limit = np.where(lower_bound > 0, lower_bound - tolerance, -np.inf)
        batches = []
        query_ids = probes["query"].to_numpy()
        for block, chunk_indices, estimates in self._index(points).search(
            query_coords, bound
        ):
            outer_limit = bound[block] + tolerance[block]
            needs_exact = estimates <= outer_limit[:, None]
            if (lower_bound[block] > 0).any():
                is_inside = estimates < inner_limit[block, None]
                votes = (
                    tags[chunk_indices, None] == np.arange(self.pool_tags)
                ) * weights[chunk_indices, None]
                class_totals[block] += (
                    is_inside.astype(float) @ votes.astype(float)
                ).astype(np.int64)
                needs_exact &= ~is_inside
            if len(chunk_indices) > self.k:
                rows_to_prune = np.flatnonzero(
                    np.count_nonzero(needs_exact, axis=1) > self.k
                )
                kth_estimate = np.partition(
                    estimates[rows_to_prune], self.k - 1, axis=1
                )[:, self.k - 1]
                cutoff = kth_estimate + 2 * tolerance[block[rows_to_prune]]
                needs_exact[rows_to_prune] &= (
                    estimates[rows_to_prune] <= cutoff[:, None]
                )

            row_offsets, point_offsets = np.divmod(
                np.flatnonzero(needs_exact), len(chunk_indices)
            )
            rows = block[row_offsets]
            point_indices = chunk_indices[point_offsets]
            sq_distances = paired_distances(
                query_coords[rows], point_coords[point_indices]
            )
            is_guaranteed = sq_distances <= lower_bound[rows]
            flat_indices = (
                rows[is_guaranteed] * self.pool_tags
                + tags[point_indices[is_guaranteed]]
            )
            np.add.at(
                class_totals.ravel(),
                flat_indices,
                weights[point_indices[is_guaranteed]],
            )
            if (is_candidate := ~is_guaranteed & (sq_distances <= bound[rows])).any():
                matched_ids = query_ids[rows[is_candidate]]
                point_indices = point_indices[is_candidate]
                batches.append(
                    _group_candidates_by_query(
                        matched_ids,
                        tags[point_indices],
                        weights[point_indices],
                        sq_distances[is_candidate],
                    )
                )
        rows, classes = np.nonzero(class_totals)
        batches.append(
            _group_candidates_by_query(
                query_ids[rows], classes, class_totals[rows, classes], lower_bound[rows]
            )
        )
        return pa.Table.from_batches(batches)

    def _at(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return as_matrix(rows.select(self.axes))

    def _index(self, points: pa.Table) -> PointIndex:
        uses_shells = self.pool_tags and self.k > MAX_LISTED_VOTERS
        chunk_size = (
            min(self.cell_points, POINTS_PER_CHUNK) if uses_shells else self.cell_points
        )
        return PointIndex(self._at(points), self.k, chunk_size)

    def _visits(
        self,
        queries: pa.Table,
        certain: np.ndarray,
        bound: np.ndarray,
        rows: np.ndarray,
        cells,
    ) -> pa.Table:
        probes = queries.select(["query", *self.axes]).take(rows)
        for name, values in (
            ("certain", certain[rows]),
            ("bound", bound[rows]),
            ("cell", cells),
        ):
            probes = probes.append_column(name, [values])
        return probes


class _PointSample:
    """A bounded sample of the points. Its estimates affect performance, but never the result."""

    def __init__(self, points: DataFrame, search: _CellSearch):
        (total_weight,) = points.agg(F.sum("weight")).first()
        fraction = min(
            SAMPLED_NEIGHBOURS / search.k, MAX_POLLED_POINTS / (total_weight or 1), 1.0
        )
        is_sampled = random_uniform(4, "tag", *search.axes) < F.col("weight") * fraction
        sample = as_matrix(
            points.filter(is_sampled).select("tag", "weight", *search.axes).toArrow()
        )
        sample_k = math.ceil(PROOF_RANGE[1] * search.k * fraction)
        self._search = search
        self._tags = sample[:, 0].astype(int)
        self._weights = np.maximum(sample[:, 1], 1 / fraction)
        self._index = PointIndex(sample[:, 2:], sample_k, 4 * SAMPLED_NEIGHBOURS)

    def plan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield probes within each query's estimated bound, with its candidate class as ``tag``."""
        search, num_shells = self._search, 2 * SHELLS
        for queries in batches:
            query_coords = search._at(queries)
            outer_limit = np.minimum(
                self._index.bounds(query_coords), search.boxes.farthest(query_coords)
            )
            inner_limit = np.full(len(query_coords), -np.finfo(float).tiny)
            cum_weights = self._index.weigh_shells(
                query_coords, inner_limit, outer_limit, num_shells, self._weights
            ).cumsum(1)
            first_shell, last_shell, kth_shell = (
                (cum_weights < n * search.k).sum(axis=1) for n in (*PROOF_RANGE, 1)
            )
            lower_bound = inner_limit + first_shell * outer_limit / num_shells
            bound = (last_shell + 1) * outer_limit / num_shells
            candidate_tags = self._favourites(
                query_coords, (kth_shell + 1) * outer_limit / num_shells
            )
            for rows, cells in search.boxes.within(query_coords, bound):
                probes = search._visits(
                    pa.table(queries), lower_bound, bound, rows, cells
                )
                yield from probes.append_column(
                    "tag", [candidate_tags[rows]]
                ).to_batches()

    def _favourites(self, query_coords: np.ndarray, bound: np.ndarray) -> np.ndarray:
        classes = np.arange(self._search.pool_tags)
        votes = np.zeros((len(query_coords), len(classes)))
        for rows, chunk_indices, sq_distances in self._index.search(
            query_coords, bound
        ):
            weighted_one_hot = (
                self._tags[chunk_indices, None] == classes
            ) * self._weights[chunk_indices, None]
            votes[rows] += (sq_distances <= bound[rows, None]).astype(
                float
            ) @ weighted_one_hot
        return votes.argmax(axis=1)


def _counts_to_list_array(counts: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(counts) + 1) * counts.shape[1]
    return pa.ListArray.from_arrays(offsets, counts.astype(np.int64).ravel())


def _group_candidates_by_query(
    query_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Group consecutive candidates with the same query ID into one row."""
    starts = np.flatnonzero(
        np.append(True, query_ids[1:] != query_ids[:-1])[: len(query_ids)]
    )
    candidates = pa.StructArray.from_arrays(columns, ["tag", "weight", "squared"])
    candidate_lists = pa.ListArray.from_arrays(
        np.append(starts, len(query_ids)), candidates
    )
    return pa.record_batch({"query": query_ids[starts], "found": candidate_lists})
