"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

All occurrences of a substring are adjacent in a suffix array. Suffixes are sorted only for the
candidate regions that may contain a duplicate:

1. Each trigger is assigned the positions since the previous trigger. Its fragment is the union of
   the substrings starting at those positions, and its core is their overlap, which starts with a
   phrase. Equal substrings have equal cores, so core and fragment hashes are shuffled by core.
2. A unique core rules out a duplicate, and a fragment that occurs twice is duplicated in full.
3. The remaining fragments are extracted and partitioned by core. Each task combines the suffix
   arrays of its dictionary and its parse, and compares adjacent suffixes byte by byte.

A skewed core with too many fragments for one task is salted into several splits. Each split is
sorted separately, and its distinct substrings are then matched to the other splits by hash.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.hashing import random_bucket
from statloom.llm.batches import hash_strings, run_lengths, run_starts
from statloom.llm.frames import SizedFrame, text_bytes, text_digest, select_with_results
from statloom.llm.prefix_free import PrefixFreeParser, sliding_byte_view
from statloom.llm.shards import BASE_FIELDS, digest_column, scatter_gather_by_key
from statloom.runtime import materialize

FRAGMENTS_PER_TASK = 2_500

_FRAGMENT_DTYPE = np.dtype(
    [
        *BASE_FIELDS,
        ("content", "u8"),
        ("start", "i4"),
        ("owned", "u1"),
        ("strings", "u1"),
    ]
)
_FRAGMENT_STATUS_SCHEMA = (
    "digest binary, start long, stop long, owned long, repeated boolean, wanted boolean"
)
_SUFFIX_MATCH_SCHEMA = (
    "digest binary, core long, start long, low long, high long, unmatched array<long>"
)
_LOW_BITS_MASK = 2**32 - 1


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, fragments_per_task: int = FRAGMENTS_PER_TASK
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Adds ``removed_spans`` (maximal spans as UTF-8 byte offsets, ``stop`` exclusive),
    ``kept_bytes``, and ``kept_text``, which also drops partial characters left at span
    boundaries.

    All occurrences are removed, including the first and those that overlap within a text.
    Substrings never cross documents. Identical texts and duplicate rows count as repeats. Texts
    shorter than ``min_bytes`` are unchanged, and nulls are treated as empty. Only the ``text``
    column is read.
    """
    spans = _find_repeated_spans(docs, PrefixFreeParser(min_bytes), fragments_per_task)
    joined_df, doc_spans = spans.look_up(docs, text_digest(), sparse=True)
    starts, stops = (
        F.coalesce(doc_spans[name], F.array()) for name in ("starts", "stops")
    )

    def concat_kept_segments(postprocess) -> Column:
        def extract_segments(data: Column) -> Column:
            return F.zip_with(
                F.array_prepend(stops, F.lit(0).cast("long")),
                F.array_append(starts, F.length(data).cast("long")),
                lambda start, stop: postprocess(
                    data.substr(start + 1, stop - start).cast("string")
                ),
            )

        # Bind the bytes to a lambda variable so they are copied once rather than once per span.
        return F.array_join(F.transform(F.array(text_bytes()), extract_segments)[0], "")

    valid_utf8_text = concat_kept_segments(
        lambda segment: F.btrim(F.make_valid_utf8(segment), F.lit("\ufffd"))
    )
    return select_with_results(
        docs,
        joined_df,
        removed_spans=F.arrays_zip(starts, stops).cast(
            "array<struct<start: long, stop: long>>"
        ),
        kept_bytes=concat_kept_segments(lambda segment: segment).cast("binary"),
        kept_text=F.when(doc_spans.isNull(), text_bytes().cast("string")).otherwise(
            valid_utf8_text
        ),
    )


def _find_repeated_spans(
    docs: DataFrame, parsing: PrefixFreeParser, fragments_per_task: int
) -> SizedFrame:
    """Return ``starts`` and ``stops`` of maximal repeated spans for each ``digest`` that has any."""
    n_bytes = F.length(text_bytes()).alias("n_bytes")
    eligible_df = docs.select("text").filter(n_bytes >= parsing.length)
    text_counts_df = materialize(
        eligible_df.groupBy(text_digest().alias("digest"), n_bytes).count()
    )
    estimated_records = (
        2 * (text_counts_df.agg(F.sum("n_bytes")).first()[0] or 0) / parsing.gap
    )
    scatter = partial(_build_fragment_records, parsing)
    gather = partial(_classify_fragments, parsing)
    status_df = materialize(
        scatter_gather_by_key(
            eligible_df,
            scatter,
            gather,
            _FRAGMENT_DTYPE,
            estimated_records,
            _FRAGMENT_STATUS_SCHEMA,
        )
    )

    fragments = _extract_fragments(eligible_df, status_df.filter("wanted"), parsing)
    intervals_df = (
        status_df.filter("repeated")
        .select("digest", "start", "stop")
        .union(text_counts_df.filter("count > 1").selectExpr("digest", "0L", "n_bytes"))
        .union(_find_fragment_repeats(fragments, parsing, fragments_per_task))
    )
    return SizedFrame.of(_merge_intervals(intervals_df))


def _build_fragment_records(
    parsing: PrefixFreeParser, texts: list[bytes], digests: np.ndarray
) -> np.ndarray:
    text_idx, trigger = parsing.triggers(texts)
    start = np.where(run_starts(text_idx), 0, np.roll(trigger, 1) + 1)
    last = np.minimum(
        trigger, np.array([len(text) for text in texts])[text_idx] - parsing.length
    )
    text_idx, trigger, start, last = (
        field[start <= last] for field in (text_idx, trigger, start, last)
    )

    def hash_slices(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return hash_strings(
            texts[t][a:b]
            for t, a, b in zip(text_idx.tolist(), starts.tolist(), stops.tolist())
        )

    records = np.zeros(len(text_idx), _FRAGMENT_DTYPE)
    records["key"] = hash_slices(trigger, trigger + parsing.core)
    records["content"] = hash_slices(start, last + parsing.length)
    records["digest"], records["start"] = digests[text_idx], start
    records["owned"], records["strings"] = trigger - start + 1, last - start + 1
    return records


def _classify_fragments(parsing: PrefixFreeParser, records: np.ndarray) -> pa.Table:
    """Flag full duplicates as ``repeated`` and one sort candidate per content hash as ``wanted``."""
    order = np.argsort(records["key"])
    has_shared_core = (run_lengths(run_starts(records["key"][order])) > 1) | records[
        "crowded"
    ][order]
    records = records[order[has_shared_core]]
    dedup_keys = ("key", "content", "digest", "start")
    records = records[
        np.lexsort(
            [~records["crowded"], *(records[name] for name in reversed(dedup_keys))]
        )
    ]
    records = records[run_starts(*(records[name] for name in dedup_keys))]

    is_new_core = run_starts(records["key"])
    is_new_content = run_starts(records["key"], records["content"])
    is_repeated = run_lengths(is_new_content) > 1
    is_unresolved = records["crowded"] | (~is_repeated & (run_lengths(is_new_core) > 1))
    is_candidate = is_new_content & np.isin(
        records["key"], records["key"][is_unresolved]
    )
    start = records["start"].astype(np.int64)
    return pa.table(
        {
            "digest": digest_column(records["digest"]),
            "start": start,
            "stop": start + records["strings"] - 1 + parsing.length,
            "owned": records["owned"].astype(np.int64),
            "repeated": is_repeated,
            "wanted": is_candidate,
        }
    ).filter(pa.array(is_repeated | is_candidate))


def _extract_fragments(
    docs: DataFrame, candidates_df: DataFrame, parsing: PrefixFreeParser
) -> SizedFrame:
    """Extract the bytes of the candidate fragments, once per distinct text."""
    requests = SizedFrame.of(
        candidates_df.groupBy("digest").agg(
            F.expr("collect_set(start * 256 + owned) AS requests")
        )
    )
    texts_df = docs.select(text_digest().alias("digest"), text_bytes().alias("text"))
    return SizedFrame.of(
        requests.picked_from(texts_df, "digest")
        .selectExpr("digest", "text", "explode(requests) AS request")
        .selectExpr(
            "digest", "text", "request div 256 AS start", "request % 256 AS owned"
        )
        .selectExpr(
            "digest",
            f"xxhash64(substr(text, start + owned, {parsing.core})) AS core",
            "start",
            f"substr(text, start + 1, owned + {parsing.length - 1}) AS fragment",
        )
        .distinct()
    )


def _find_fragment_repeats(
    fragments: SizedFrame, parsing: PrefixFreeParser, fragments_per_task: int
) -> DataFrame:
    """Return the ``digest``, start and stop of byte ranges that repeat among the fragments."""
    split_counts_df = fragments.df.groupBy("core").agg(
        F.ceil(F.count("*") / fragments_per_task).alias("pieces")
    )
    skewed_cores = SizedFrame.of(split_counts_df.filter("pieces > 1"))
    salt = random_bucket(F.col("pieces"), 1, "digest", "start")

    def sort_shard(shard: pa.Table) -> pa.Table:
        return _compare_adjacent_suffixes(parsing, shard)

    matches_df = materialize(
        skewed_cores.joined_to(fragments.df, ["core"], "left")
        .withColumn(
            "shard",
            random_bucket(fragments.rows // fragments_per_task + 1, 0, "core", salt),
        )
        .groupBy("shard")
        .applyInArrow(sort_shard, _SUFFIX_MATCH_SCHEMA)
    )
    repeats_df = matches_df.filter("low <= high").selectExpr(
        "digest", "start + low", f"start + high + {parsing.length}"
    )
    if not skewed_cores.rows:
        return repeats_df
    hashes_df = matches_df.selectExpr(
        "digest", "core", "start", "posexplode(unmatched) AS (offset, hash)"
    )
    hashes_df = hashes_df.filter("hash IS NOT NULL")
    duplicate_hashes = SizedFrame.of(
        hashes_df.groupBy("core", "hash").count().filter("count > 1")
    )
    cross_split_df = duplicate_hashes.joined_to(hashes_df, ["core", "hash"])
    return repeats_df.union(
        cross_split_df.selectExpr(
            "digest", "start + offset", f"start + offset + {parsing.length}"
        )
    )


def _compare_adjacent_suffixes(parsing: PrefixFreeParser, shard: pa.Table) -> pa.Table:
    """Find the offsets ``low`` and ``high`` of each fragment's first and last repeated substring.

    The two substrings overlap, so all bytes between the offsets are covered. For a salted core,
    ``unmatched`` holds the hash of each substring that differs from its predecessor in sort order,
    indexed by offset.
    """
    fragments = shard["fragment"].to_pylist()
    lengths = np.array([len(fragment) for fragment in fragments])
    fragment_idx, offset = parsing.sort_opening_suffixes(fragments)
    in_bounds = offset + parsing.length <= lengths[fragment_idx]
    fragment_idx, offset = fragment_idx[in_bounds], offset[in_bounds]
    substrings = sliding_byte_view(b"".join(fragments), f"S{parsing.length}")
    is_new = run_starts(
        substrings[(np.cumsum(lengths) - lengths)[fragment_idx] + offset]
    )

    is_repeated = run_lengths(is_new) > 1
    low = lengths.copy()
    high = np.full(len(fragments), -1)
    np.minimum.at(low, fragment_idx[is_repeated], offset[is_repeated])
    np.maximum.at(high, fragment_idx[is_repeated], offset[is_repeated])

    is_salted = shard["pieces"].is_valid().to_numpy()
    bounds = np.append(0, np.cumsum(is_salted * parsing.gap))
    fragment_idx, offset = (
        fragment_idx[is_new & is_salted[fragment_idx]],
        offset[is_new & is_salted[fragment_idx]],
    )
    hashes = np.ma.masked_all(bounds[-1], np.int64)
    distinct_substrings = (
        fragments[i][a : a + parsing.length]
        for i, a in zip(fragment_idx.tolist(), offset.tolist())
    )
    hashes[bounds[fragment_idx] + offset] = hash_strings(distinct_substrings).view(
        np.int64
    )
    unmatched = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes))
    match_columns = {"low": low, "high": high, "unmatched": unmatched}
    return pa.table(
        {name: shard[name] for name in ("digest", "core", "start")} | match_columns
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte ranges within each text."""
    window_spec = "PARTITION BY digest ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals_df.groupBy("digest")
        .agg(F.expr("collect_set(shiftleft(start, 32) + stop) AS ranges"))
        .selectExpr("digest", "explode(ranges) AS range")
        .selectExpr(
            "digest",
            "shiftright(range, 32) AS start",
            f"range & {_LOW_BITS_MASK} AS stop",
        )
        .withColumn("opens", F.expr(f"ifnull(start > {prev_max_stop}, true)"))
        .withColumn("run", F.expr(f"count_if(opens) OVER ({window_spec})"))
        .groupBy("digest", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("digest")
        .agg(
            *(
                F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
                for bound in ("start", "stop")
            )
        )
    )
