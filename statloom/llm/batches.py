"""NumPy helpers for processing text on executors in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from statloom.llm.frames import text_bytes

SLICE_BYTES = 2 * 1024 * 1024


class RaggedArray(NamedTuple):
    """Variable-length sequences concatenated into one flat array."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each sequence."""
        return np.cumsum(self.lengths) - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + max_size
        stop = max(int(np.searchsorted(ends, max_end, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply :func:`slice_by_size` to the byte lengths of an Arrow array of texts."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts_to_struct(
    batch_fn: Callable[[list[bytes]], Sequence], schema_ddl: str
) -> Column:
    """Build a struct column with ``batch_fn``, which maps UTF-8 texts to one sequence per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for batch_slice in slice_texts(texts):
            columns = zip(
                batch_fn(texts[batch_slice].to_pylist()), arrow_type, strict=True
            )
            arrays = [pa.array(values, field.type) for values, field in columns]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(process_texts, schema)(text_bytes())


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(strings: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes in an Arrow binary array."""
    if not len(strings):
        return RaggedArray(np.empty(0, np.uint8), np.empty(0, np.int64))
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
    )


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64)


def hash_words(texts: Iterable[bytes]) -> RaggedArray:
    """Split each text on ASCII whitespace and hash its words."""
    words = [text.split() for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return RaggedArray(hash_strings(chain.from_iterable(words)), lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    # An odd constant: 2^64 divided by the golden ratio.
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows]
    for offset in range(1, window_size):
        window_hashes = mix64(window_hashes) + hashes[offset : offset + num_windows]
    return window_hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    lengths = lengths.astype(np.int64)
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first item of each run of equal values in the sorted ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each item's run, given the mask from :func:`run_starts`."""
    lengths = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    return np.repeat(lengths, lengths)
