"""Shuffle records by key when each text produces hundreds of them.

Per-row overhead would dominate if such small records were Spark rows. Instead, each task packs its
records for a shard into one row, and Spark shuffles and groups the packed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.llm.batches import (
    to_binary_array,
    from_binary_array,
    run_lengths,
    run_starts,
    mix64,
    slice_texts,
)
from statloom.llm.frames import DIGEST_BYTES, text_bytes, text_digest

SHARD_BYTES = 16 * 1024 * 1024
PACK_BYTES = 16 * 1024 * 1024
HOT_KEY_THRESHOLD = 3

# Fields common to all record types.
BASE_FIELDS = [("key", "u8"), ("digest", f"S{DIGEST_BYTES}"), ("crowded", "?")]


def scatter_gather_by_key(
    docs: DataFrame,
    scatter: Callable[[list[bytes], np.ndarray], np.ndarray],
    gather: Callable[[np.ndarray], pa.Table],
    record_dtype: np.dtype,
    expected_records: float,
    schema: str,
) -> DataFrame:
    """Map texts and digests to records with ``scatter``, then apply ``gather`` to each shard.

    Records with the same key go to the same shard, unless at least ``HOT_KEY_THRESHOLD`` of them
    occur in one packed batch. Those are marked ``crowded``, and all but one are rerouted with a
    per-batch salt. This spreads a hot key, such as one in a third of all texts, across all shards,
    while ``gather`` can still tell whether each record's key occurs elsewhere. Identical texts are
    deduplicated within each task.
    """
    n_shards = int(expected_records * record_dtype.itemsize // SHARD_BYTES) + 1
    n_shards = max(n_shards, docs.sparkSession.sparkContext.defaultParallelism)

    def scatter_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts, digests in _iter_distinct_texts(batches):
            buffer.append(scatter(texts, digests))
            if sum(part.nbytes for part in buffer) >= PACK_BYTES:
                yield _pack_by_shard(np.concatenate(buffer), n_shards)
                buffer = []
        if sum(map(len, buffer)):
            yield _pack_by_shard(np.concatenate(buffer), n_shards)

    def unpack_and_gather(packed: pa.Table) -> pa.Table:
        fields = [
            from_binary_array(packed[name].combine_chunks()).values
            for name in record_dtype.names
        ]
        records = np.empty(len(fields[0]) // record_dtype[0].itemsize, record_dtype)
        for name, data in zip(record_dtype.names, fields):
            records[name] = data.view(record_dtype[name])
        return gather(records)

    # Sorting makes routing deterministic, so a recomputed task sends each record to the same shard.
    texts = docs.select(text_digest().alias("digest"), text_bytes().alias("text"))
    packed_schema = ", ".join(
        ["shard long", *(f"{name} binary" for name in record_dtype.names)]
    )
    return (
        texts.sortWithinPartitions("digest")
        .mapInArrow(scatter_and_pack, packed_schema)
        .groupBy("shard")
        .applyInArrow(unpack_and_gather, schema)
    )


def digest_column(digests: np.ndarray) -> pa.Array:
    """Convert the ``digest`` field of a record array to an Arrow binary array."""
    return to_binary_array(
        digests.tobytes(), np.arange(len(digests) + 1) * DIGEST_BYTES
    )


def _iter_distinct_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    previous_digest = None
    for batch in batches:
        for rows in slice_texts(batch["text"]):
            digests = from_binary_array(batch["digest"][rows]).values.view(
                f"S{DIGEST_BYTES}"
            )
            is_new = run_starts(digests)
            is_new[0], previous_digest = digests[0] != previous_digest, digests[-1]
            if is_new.any():
                yield batch["text"][rows].filter(is_new).to_pylist(), digests[is_new]


def _pack_by_shard(records: np.ndarray, n_shards: int) -> pa.RecordBatch:
    shard_keys = records["key"].copy()
    key_order = np.argsort(shard_keys, kind="stable")
    is_first = run_starts(shard_keys[key_order])
    is_hot_key = run_lengths(is_first) >= HOT_KEY_THRESHOLD
    records["crowded"][key_order] = is_hot_key
    shard_keys[key_order[is_hot_key & ~is_first]] += shard_keys.sum()
    shard_ids = (mix64(shard_keys) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )

    shard_order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_starts(shard_ids[shard_order]))
    bounds = np.append(starts, len(records))
    columns = {"shard": pa.array(shard_ids[shard_order[starts]], pa.int64())}
    for name in records.dtype.names:
        field = records[name][shard_order]
        columns[name] = to_binary_array(field.tobytes(), bounds * field.itemsize)
    return pa.record_batch(columns)
