"""Distributed summation of a NumPy computation over all rows of a table.

Used by model searches that fit dozens of small models to the same rows. Fitted separately, each
model would scan the table once per iteration; here they all share a single scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.runtime import materialize

# Tree aggregation fan-in: each task, and the driver, merges at most about this many partial sums.
FAN_IN = 64

_ARRAY_SCHEMA = "shape array<bigint>, content binary"

Batches = Iterator[pa.RecordBatch]


class NumericTable:
    """A table of numeric columns with no nulls.

    With ``many_scans``, rows are packed into matrices and checkpointed up front to avoid row-by-row
    conversion on every scan.
    """

    def __init__(self, df: DataFrame, many_scans: bool = False):
        df = df.toDF(*(f"x{i}" for i in range(len(df.columns))))
        if many_scans:
            df = materialize(
                df.mapInArrow(
                    lambda batches: map(_pack, _iter_matrices(batches)), _ARRAY_SCHEMA
                )
            )
        self._df = df
        self._read = _unpack_all if many_scans else _iter_matrices
        self._tasks = df.rdd.getNumPartitions()

    def total(
        self, aggregate: Callable[[np.ndarray], np.ndarray], block_rows: int
    ) -> np.ndarray:
        """Return the sum of ``aggregate(block)`` over blocks of at most ``block_rows`` rows."""
        read_matrices = self._read

        def aggregate_partition(batches: Batches) -> Batches:
            return _pack_sum(
                aggregate(matrix[start : start + block_rows])
                for matrix in read_matrices(batches)
                for start in range(0, len(matrix), block_rows)
            )

        def merge_partials(batches: Batches) -> Batches:
            return _pack_sum(_unpack_all(batches))

        partials, num_partitions = (
            self._df.mapInArrow(aggregate_partition, _ARRAY_SCHEMA),
            self._tasks,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            partials = partials.repartition(num_partitions).mapInArrow(
                merge_partials, _ARRAY_SCHEMA
            )
        return sum(_unpack(*row) for row in partials.collect())


def as_matrix(columns: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix of shape (rows, columns)."""
    return np.array([column.to_numpy() for column in columns.columns], dtype=float).T


def _iter_matrices(batches: Batches) -> Iterator[np.ndarray]:
    return map(as_matrix, batches)


def _pack(array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"shape": [list(array.shape)], "content": [array.tobytes(order="F")]}
    )


def _pack_sum(arrays: Iterable[np.ndarray]) -> Batches:
    total = None
    for array in arrays:
        total = array.astype(float) if total is None else total + array
    if total is not None:
        yield _pack(total)


def _unpack(shape: list[int], content: bytes) -> np.ndarray:
    return np.frombuffer(content).reshape(shape, order="F")


def _unpack_all(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for shape, content in zip(*batch.columns):
            yield _unpack(shape.as_py(), content.as_py())
