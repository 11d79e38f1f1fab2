"""Distances and a division of space into cells, for use on the arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# An estimated squared distance is off by less than this share of the limit it is compared with.
ESTIMATE_ERROR = 1e-9

_SAMPLES_PER_CELL = 32
_DISTANCES_PER_BATCH = 65_536
_BOXES_PER_BATCH = 16_384


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared Euclidean distance from each point of ``a`` to each point of ``b``.

    Differences are squared directly. The faster expansion into dot products loses digits, and
    equal distances would no longer compare equal.
    """
    total = np.zeros((len(a), len(b)))
    for left, right in zip(a.T, b.T):
        offsets = np.subtract.outer(left, right)
        total += np.multiply(offsets, offsets, out=offsets)
    return total


def paired_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The :func:`squared_distances` of the points on the same line of ``a`` and ``b``."""
    return sum(offset * offset for offset in (a - b).T)


def find_nearest_centres(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The index of each point's nearest centre, the lowest on a tie."""
    return squared_distances(centres, points).argmin(axis=0)


@dataclass(frozen=True)
class KdPartitioner:
    """Space halved ``depth`` times so that the cells hold about equally many points.

    The cuts form a binary tree in which node 1 is all of space and node i has the halves 2i and
    2i + 1. Node i is cut along ``axes[i]``, and values up to ``cuts[i]`` fall in its first half.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def depth_for(points: int, cell_points: int) -> int:
        """How often a number of points can be halved while each cell keeps ``cell_points``."""
        return max(points // cell_points, 1).bit_length() - 1

    @staticmethod
    def sample_size(depth: int) -> int:
        """The number of points that is enough to choose even cuts."""
        return _SAMPLES_PER_CELL * 2**depth

    @classmethod
    def divide(cls, points: np.ndarray, depth: int) -> KdPartitioner:
        """Choose the cuts from a sample of the points."""
        axes = np.zeros(2**depth, dtype=int)
        cuts = np.full(2**depth, np.inf)
        inside = {1: points}
        for node in range(1, 2**depth):
            own = inside.pop(node)
            if len(own) > 1:
                axes[node], cuts[node] = _find_balanced_split(own)
            beyond = own[:, axes[node]] > cuts[node]
            inside[2 * node], inside[2 * node + 1] = own[~beyond], own[beyond]
        return cls(depth, axes, cuts)

    @property
    def count(self) -> int:
        return 2**self.depth

    def locate(
        self, points: np.ndarray, usable: np.ndarray | None = None
    ) -> np.ndarray:
        """The cell of each point, or with ``usable`` given, a nearby one of the cells it marks."""
        is_open = None if usable is None else self._per_node(usable, np.logical_or)
        nodes = np.ones(len(points), dtype=int)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
            if is_open is not None:
                nodes = np.where(is_open[nodes], nodes, nodes ^ 1)
        return nodes - self.count

    def boxes(self, points: np.ndarray, located: np.ndarray) -> BoundingBoxes:
        """The box around the points of every node, given the cell that each point is in."""
        lowest = np.full((self.count, points.shape[1]), np.inf)
        highest = -lowest
        np.minimum.at(lowest, located, points)
        np.maximum.at(highest, located, points)
        corners = self._per_node(lowest, np.minimum), self._per_node(
            highest, np.maximum
        )
        return BoundingBoxes(self.depth, *corners)

    def _per_node(self, per_cell: np.ndarray, merge: np.ufunc) -> np.ndarray:
        levels = [per_cell]
        for _ in range(self.depth):
            levels.append(merge(levels[-1][::2], levels[-1][1::2]))
        return np.concatenate([levels[-1], *reversed(levels)])


@dataclass(frozen=True)
class BoundingBoxes:
    """The ``lowest`` and ``highest`` corner of the points in each node of some :class:`Cells`."""

    depth: int
    lowest: np.ndarray
    highest: np.ndarray

    def within(self, points: np.ndarray, limits: np.ndarray) -> Iterator[tuple]:
        """The pairs of a point and a cell whose box is within that point's squared distance.

        A point may reach any number of cells, so the pairs come in portions of bounded size. Within
        a portion, those of a cell follow each other.
        """
        pending = [(0, np.arange(len(points)), np.ones(len(points), dtype=int))]
        while pending:
            depth, rows, nodes = pending.pop()
            if len(rows) > _BOXES_PER_BATCH:
                pending += zip(
                    (depth, depth), np.array_split(rows, 2), np.array_split(nodes, 2)
                )
            elif depth < self.depth:
                rows = np.tile(rows, 2)
                nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
                squared = np.zeros(len(rows))
                for axis, lowest, highest in zip(
                    points.T, self.lowest.T, self.highest.T
                ):
                    at = axis[rows]
                    gaps = np.maximum(
                        np.maximum(lowest[nodes] - at, at - highest[nodes]), 0
                    )
                    squared += gaps * gaps
                reached = np.flatnonzero(squared <= limits[rows])
                pending.append((depth + 1, rows[reached], nodes[reached]))
            elif len(rows):
                yield rows, nodes - 2**self.depth

    def farthest(self, points: np.ndarray) -> np.ndarray:
        """For each point, a squared distance within which all the boxes lie."""
        gaps = np.maximum(points - self.lowest[1], self.highest[1] - points)
        return sum(gap * gap for gap in gaps.T)


class PointIndex:
    """The points of one task, searched for the ``k`` nearest. Many are divided into cells again."""

    def __init__(self, points: np.ndarray, k: int, cell_points: int):
        depth = KdPartitioner.depth_for(len(points), cell_points)
        self._cells = KdPartitioner.divide(
            points[:: max(len(points) // KdPartitioner.sample_size(depth), 1)], depth
        )
        located = self._cells.locate(points)
        self._k, self._points = k, points
        self._members = self._per_cell(np.arange(len(points)), located)
        self._boxes = self._cells.boxes(points, located)

    def bounds(self, at: np.ndarray) -> np.ndarray:
        """For each query, a squared distance that holds at least k points, or infinity."""
        sizes = np.array([len(members) for members in self._members])
        home = self._cells.locate(at, usable=sizes >= min(self._k, sizes.max()))
        bounds = np.full(len(at), np.inf)
        for visitors, members in zip(
            self._per_cell(np.arange(len(at)), home), self._members
        ):
            if len(members) >= self._k:
                for rows, squared, error in self._estimate(at, visitors, members):
                    squared.partition(self._k - 1, axis=1)
                    kth = squared[:, self._k - 1] * (1 + ESTIMATE_ERROR)
                    if (vague := error > ESTIMATE_ERROR * kth).any():
                        exact = squared_distances(
                            at[rows[vague]], self._points[members]
                        )
                        kth[vague] = np.partition(exact, self._k - 1, axis=1)[
                            :, self._k - 1
                        ]
                    bounds[rows] = kth
        return bounds

    def search(self, at: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Blocks of queries, the points of a cell within their bounds, and the distances between.

        The squared distances are estimates, true to ``ESTIMATE_ERROR`` of each query's bound.
        """
        for visitors, cells in self._boxes.within(at, bounds):
            starts = np.flatnonzero(np.diff(cells, prepend=-1))
            for cell, own in zip(cells[starts], np.split(visitors, starts[1:])):
                members = self._members[cell]
                for rows, squared, error in self._estimate(at, own, members):
                    if (vague := error > ESTIMATE_ERROR * bounds[rows]).any():
                        squared[vague] = squared_distances(
                            at[rows[vague]], self._points[members]
                        )
                    yield rows, members, squared

    def shells(
        self, at: np.ndarray, inner: np.ndarray, bounds: np.ndarray, count: int
    ) -> Iterator[tuple]:
        """Blocks of queries, and for each point within a bound: its query's line, itself, its slot.

        Each line has ``count`` slots, for even shells from ``inner`` to its bound. The first also
        takes all nearer points.
        """
        outer = bounds * (1 + ESTIMATE_ERROR)
        width = bounds - inner
        for rows, members, squared in self.search(at, bounds):
            near = np.flatnonzero(squared <= outer[rows, None])
            lines = near // len(members)
            share = (squared.take(near) - inner[rows].take(lines)) / width[rows].take(
                lines
            )
            slots = lines * count + (share * count).clip(0, count - 1).astype(int)
            yield rows, lines, members.take(near - lines * len(members)), slots

    def weigh_shells(
        self,
        at: np.ndarray,
        inner: np.ndarray,
        bounds: np.ndarray,
        count: int,
        weights: np.ndarray,
    ) -> np.ndarray:
        """For each query, the sum of the points' ``weights`` in each of its :meth:`shells`."""
        totals = np.zeros((len(at), count))
        for rows, _, found, slots in self.shells(at, inner, bounds, count):
            sums = np.bincount(slots, weights.take(found), len(rows) * count)
            totals[rows] += sums.reshape(-1, count)
        return totals

    def _estimate(
        self, at: np.ndarray, rows: np.ndarray, members: np.ndarray
    ) -> Iterator[tuple]:
        """Blocks of queries, their squared distances from one matrix product, and each one's error.

        The product loses digits in proportion to a query's squared distance from the origin, so
        that is moved to one of the points. The error stated is twice the worst case.
        """
        if not len(members):
            return
        origin = self._points[members[len(members) // 2]]
        queries = at[rows] - origin
        hosts = self._points[members] - origin
        query_norms, host_norms = (
            np.einsum("ij,ij->i", x, x) for x in (queries, hosts)
        )
        left = np.column_stack([queries, query_norms, np.ones(len(rows))])
        right = np.vstack([-2 * hosts.T, np.ones(len(hosts)), host_norms])
        error = 16 * (len(origin) + 6) * np.finfo(float).eps * query_norms
        step = max(_DISTANCES_PER_BATCH // len(members), 1)
        for start in range(0, len(rows), step):
            block = slice(start, start + step)
            yield rows[block], left[block] @ right, error[block]

    def _per_cell(self, rows: np.ndarray, cells: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum(np.bincount(cells, minlength=self._cells.count))
        return np.split(rows[np.argsort(cells, kind="stable")], ends[:-1])


def _find_balanced_split(points: np.ndarray) -> tuple[int, float]:
    """A cut near the median of a wide axis, avoiding axes whose repeated values make it uneven."""
    ordered = np.sort(points, axis=0)
    below = np.arange(1, len(points))[:, None]
    evenness = np.minimum(below, len(points) - below) * (ordered[1:] > ordered[:-1])
    axis = int(np.argmax(evenness.max(axis=0) ** 2.0 * points.std(axis=0)))
    return axis, ordered[evenness[:, axis].argmax(), axis]
