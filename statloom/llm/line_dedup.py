"""Line-level deduplication: remove blocks found in an earlier document, using pairwise alignment.

A seed is a minimal run of lines that is long enough to remove. Each text is paired with the
earliest text containing each of its seeds. Every removable block is covered by its seeds, so these
pairs capture all overlap with earlier texts, with at most three pairs per line however many texts
share it. Pairs are aligned by patience diff on line hashes, which avoids shuffling the text. Common
blocks are removed from the later text, along with shared seeds that the alignment missed because
they were moved or repeated.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import hash_strings
from statloom.llm.frames import (
    SizedFrame,
    min_doc_id,
    text_digest,
    text_or_empty,
    select_with_results,
)
from statloom.llm.patience import find_common_blocks, find_moved_runs
from statloom.runtime import materialize

_WHITESPACE = " \t\x0b\x0c\r"


@dataclass(frozen=True)
class OverlapConfig:
    """Common blocks of at least ``block_characters`` are removed, regardless of frequency."""

    block_characters: int = 40


def deduplicate_lines(
    docs: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``kept_text``, ``n_lines``, ``n_removed_lines`` and ``earlier_ids``.

    ``earlier_ids`` lists the earlier documents that the removed lines were matched to. Lines are
    split on line feeds and trimmed before comparison. Blank lines are not counted and are removed
    only inside a removed block. Documents are ordered by ``doc_id`` (nulls last), then by text
    digest. A later exact duplicate counts as one common block regardless of length. Rows with the
    same id and text tie in this order and get the same result. Null and empty texts are returned
    unchanged, and a text with all its lines removed becomes an empty string.
    """
    working_df, results = _build_dedup_columns(docs, overlap)
    return select_with_results(docs, working_df, **results)


def drop_repeated_lines(
    docs: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Replace ``text`` with the :func:`deduplicate_lines` result and update ``n_chars`` if present.

    Documents with all their lines removed are dropped.
    """
    working_df, results = _build_dedup_columns(docs, overlap)
    is_changed = results["n_removed_lines"] > 0
    updates = {"text": results["kept_text"]}
    if dtype := dict(docs.dtypes).get("n_chars"):
        length = F.length(updates["text"]).cast(dtype)
        updates["n_chars"] = F.when(is_changed, length).otherwise(F.col("n_chars"))
    remaining = working_df.filter(
        ~is_changed | (results["n_removed_lines"] < results["n_lines"])
    )
    return select_with_results(docs, remaining.withColumns(updates))


def _build_dedup_columns(
    docs: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, dict[str, Column]]:
    working_df, removal = _cuts(docs, overlap).look_up(docs, text_digest(), sparse=True)
    is_duplicate = removal.isNotNull() & ~removal.first_id.eqNullSafe(F.col("doc_id"))
    n_removed = F.zeroifnull(
        F.when(is_duplicate, removal.n_lines).otherwise(removal.n_removed)
    )
    # Bind the lines to a lambda variable so the text is split once, not once per retained line.
    remaining_text = F.transform(
        F.array(_split_lines()),
        lambda lines: F.array_join(
            F.transform(removal.kept, lambda idx: lines[idx]), "\n"
        ),
    )[0]
    deduped_text = F.when(n_removed == removal.n_lines, "").otherwise(remaining_text)
    n_nonblank = F.size(F.array_remove(_trimmed_lines(), ""))
    return working_df, {
        "kept_text": F.when(n_removed == 0, F.col("text")).otherwise(deduped_text),
        "n_lines": F.coalesce(removal.n_lines, n_nonblank).cast("long"),
        "n_removed_lines": n_removed.cast("long"),
        "earlier_ids": F.coalesce(
            F.when(is_duplicate, F.array(removal.first_id)),
            removal.earlier_ids,
            F.array(),
        ),
    }


def _cuts(docs: DataFrame, overlap: OverlapConfig) -> SizedFrame:
    """Return one row per distinct text that has exact duplicates or lines to remove."""
    texts = SizedFrame.of(
        docs.select(
            "doc_id", text_digest().alias("digest"), _trimmed_lines().alias("lines")
        )
        .groupBy(
            "digest",
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", lambda line: F.length(line)).alias("lengths"),
        )
        .agg(min_doc_id().alias("first_id"), F.count("*").alias("n_rows"))
    )
    pairs = texts.view("digest", "hashes", "lengths").joined_to(
        _find_overlapping_pairs(texts.df, overlap), ["digest"]
    )
    earlier_texts = texts.view(
        "digest AS earlier", "hashes AS earlier_hashes", "first_id AS earlier_id"
    )

    def find_duplicate_lines(
        earlier_hashes: pa.Array, later_hashes: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        rows = (
            [field.as_py() for field in row]
            for row in zip(earlier_hashes, later_hashes, lengths)
        )
        return pa.array(
            [_aligned_lines(*row, overlap) for row in rows], pa.list_(pa.int32())
        )

    nonblank_hashes = F.array_remove("earlier_hashes", F.xxhash64(F.lit("")))
    duplicate_lines = F.arrow_udf(find_duplicate_lines, "array<int>")(
        nonblank_hashes, "hashes", "lengths"
    )
    removals = (
        earlier_texts.joined_to(pairs, ["earlier"])
        .select("digest", "earlier_id", F.explode(duplicate_lines).alias("line"))
        .groupBy("digest")
        .agg(
            F.collect_set("line").alias("removed"),
            F.sort_array(F.collect_set("earlier_id")).alias("earlier_ids"),
        )
    )
    return SizedFrame.of(
        texts.df.join(removals, "digest", "left")
        .filter("(n_rows > 1 OR removed IS NOT NULL) AND array_max(lengths) > 0")
        .selectExpr(
            "digest",
            "first_id",
            "earlier_ids",
            "size(array_remove(lengths, 0)) AS n_lines",
            "array_size(filter(removed, at -> lengths[at] > 0)) AS n_removed",
            "array_except(sequence(0, size(lengths) - 1), removed) AS kept",
        )
    )


def _find_overlapping_pairs(texts: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Pair each ``digest`` with that of the first ``earlier`` text containing each of its seeds."""

    def hash_seeds(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = ([field.as_py() for field in row] for row in zip(hashes, lengths))
        return pa.array(
            [_seed_hashes(*row, overlap) for row in rows], pa.list_(pa.int64())
        )

    seed_hashes = F.arrow_udf(hash_seeds, "array<long>")("hashes", "lengths")
    seeds = texts.select("digest", "first_id", F.explode(seed_hashes).alias("seed"))
    sort_key = F.struct(
        F.col("first_id").isNull().alias("missing"), "first_id", "digest"
    )
    seed_stats = seeds.groupBy("seed").agg(
        F.count("*").alias("texts"), F.min(sort_key)["digest"].alias("earlier")
    )
    return materialize(
        SizedFrame.of(seed_stats.filter("texts > 1").drop("texts"))
        .picked_from(seeds, "seed")
        .filter("digest != earlier")
        .select("digest", "earlier")
        .distinct()
    )


def _seed_ranges(lengths: list[int], overlap: OverlapConfig) -> set[range]:
    """Return the minimal removable runs that start or end at each line or span two adjacent lines.

    ``lengths`` covers non-blank lines only. Within a removable block, the seeds cover every line
    and every boundary between two lines, regardless of the block's position.
    """
    offsets = [0, *accumulate(lengths)]
    min_chars = max(overlap.block_characters, 1)
    seeds = set()
    for idx in range(len(lengths)):
        stop = bisect_left(offsets, offsets[idx] + min_chars)
        start = bisect_right(offsets, offsets[idx + 1] - min_chars) - 1
        seeds.update(
            (range(idx, stop), range(idx, max(stop, idx + 2)), range(start, idx + 1))
        )
    return {seed for seed in seeds if seed.start >= 0 and seed.stop <= len(lengths)}


def _seed_hashes(
    hashes: list[int], lengths: list[int], overlap: OverlapConfig
) -> list[int]:
    """Return a 64-bit hash of each distinct seed in a text."""
    nonblank_hashes = array(
        "q", (line_hash for line_hash, length in zip(hashes, lengths) if length)
    )
    seeds = _seed_ranges([length for length in lengths if length], overlap)
    seed_bytes = {nonblank_hashes[seed.start : seed.stop].tobytes() for seed in seeds}
    return hash_strings(seed_bytes).view("int64").tolist()


def _aligned_lines(
    earlier_hashes: list[int],
    later_hashes: list[int],
    lengths: list[int],
    overlap: OverlapConfig,
) -> list[int]:
    """Return the later text's line indices that fall in common blocks long enough to remove."""
    nonblank_idx = [idx for idx, length in enumerate(lengths) if length]
    nonblank_hashes = [later_hashes[idx] for idx in nonblank_idx]
    seeds = _seed_ranges([lengths[idx] for idx in nonblank_idx], overlap)
    blocks = find_common_blocks(earlier_hashes, nonblank_hashes)
    blocks += find_moved_runs(earlier_hashes, nonblank_hashes, blocks, seeds)
    spans = (
        range(nonblank_idx[block[0]], nonblank_idx[block[-1]] + 1) for block in blocks
    )
    removable_spans = (
        span
        for span in spans
        if sum(lengths[span.start : span.stop]) >= overlap.block_characters
    )
    return sorted({idx for span in removable_spans for idx in span})


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _trimmed_lines() -> Column:
    return F.transform(_split_lines(), lambda line: F.btrim(line, F.lit(_WHITESPACE)))
