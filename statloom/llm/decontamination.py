"""Detect benchmark contamination in training documents using spaced seeds in plain Spark SQL.

A document overlaps a benchmark item if some window of 13 aligned words has at most 2 mismatches. A
seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The masks are
chosen so that, wherever the mismatches fall in a window, at least one mask placement avoids them.
An equi-join on seeds therefore has no false negatives, and each candidate match is then verified
against its surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.frames import (
    SizedFrame,
    text_digest,
    text_or_empty,
    select_with_results,
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria, with seed masks that are validated to detect every such overlap."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        if any(mask.strip("0") != mask or set(mask) - set("01") for mask in self.masks):
            raise ValueError(
                "a mask is a string of 0 and 1 that begins and ends with 1"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, which is the minimum word count for a seed."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, ``n_overlap_words`` and the smallest overlapping ``item_id``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters and digits,
    compared case-insensitively. An item too short to fill a window must match in full, and one
    shorter than every mask is insufficient evidence and never matches. Null and empty texts on
    either side never match. Duplicate items count once, and items with a null ``item_id`` still
    count as contamination.
    """
    joined_df, overlap = _find_overlaps(docs, benchmark, seeds).look_up(
        docs, text_digest()
    )
    return select_with_results(
        docs,
        joined_df,
        contaminated=overlap.isNotNull(),
        n_overlap_words=F.zeroifnull(overlap.n_overlap_words),
        item_id=overlap.item_id,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the columns unchanged."""
    joined_df, overlap = _find_overlaps(docs, benchmark, seeds).look_up(
        docs, text_digest(), sparse=True
    )
    return select_with_results(docs, joined_df.filter(overlap.isNull()))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> SizedFrame:
    """Return one row per distinct text with a verified overlap."""
    # Deduplicate passages shared by several items so a common template does not fan out the join.
    seed_index = SizedFrame.of(
        _explode_seeds(benchmark, F.col("item_id"), seeds)
        .filter(F.col("n_words") >= seeds.shortest)
        .groupBy(
            "seed",
            F.col("context").alias("item_context"),
            F.least("n_words", F.lit(seeds.window - seeds.substitutions)).alias(
                "needed"
            ),
        )
        .agg(F.min("owner").alias("item_id"))
    )
    candidates_df = seed_index.picked_from(
        _explode_seeds(docs, text_digest(), seeds), "seed"
    )

    offsets = f"sequence(0, {seeds.lead + seeds.window - 1})"
    matching_offsets = f"filter({offsets}, i -> get(context, i) = get(item_context, i))"
    # A window is verified if it starts on a matching word and contains at least `needed` matches.
    last_match = "get(agreeing, j + needed - 1)"
    window_starts = (
        f"filter(agreeing, (first, j) -> {last_match} - first < {seeds.window})"
    )
    verified_range = f"array_min(firsts) AND array_max(firsts) + {seeds.window - 1}"
    overlap_offsets = f"filter(agreeing, place -> place BETWEEN {verified_range})"
    return SizedFrame.of(
        candidates_df.withColumn("agreeing", F.expr(matching_offsets))
        .withColumn("firsts", F.expr(window_starts))
        .selectExpr(
            "owner AS digest",
            "item_id",
            "position",
            f"explode({overlap_offsets}) AS place",
        )
        .groupBy("digest")
        .agg(
            F.size(F.collect_set(F.expr("position + place")))
            .cast("long")
            .alias("n_overlap_words"),
            F.min("item_id").alias("item_id"),
        )
    )


def _explode_seeds(df: DataFrame, id_col: Column, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per word position and mask, with the seed hash and its context words.

    Spark's generated code only slices the context for rows that pass a broadcast join or filter.
    """
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)
    padding = F.array_repeat(F.lit(None).cast("long"), seeds.lead)
    padded_hashes = F.concat(padding, F.transform(words, lambda word: F.xxhash64(word)))

    def hash_seed(mask: str) -> Column:
        seed_words = (
            F.get("words", F.col("position") + (seeds.lead + offset))
            for offset in _mask_offsets(mask)
        )
        return F.xxhash64(F.lit(seeds.masks.index(mask)), *seed_words)

    n_words = F.size("words") - seeds.lead
    positions = F.sequence(F.lit(0), F.greatest(n_words - seeds.shortest, F.lit(0)))
    return (
        df.select(id_col.alias("owner"), padded_hashes.alias("words"))
        .withColumn("position", F.explode(positions))
        .withColumn("seed", F.explode(F.array(*map(hash_seed, seeds.masks))))
        .select(
            "owner",
            "position",
            "seed",
            n_words.alias("n_words"),
            F.slice("words", F.col("position") + 1, seeds.lead + seeds.window).alias(
                "context"
            ),
        )
    )
