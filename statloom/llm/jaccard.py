"""Near-duplicate detection using an exact Jaccard join on word shingles with adaptive prefixes.

With shingles sorted by ascending document frequency, two sufficiently similar sets must share a
shingle in their prefixes. If both prefixes are extended by m - 1, they must share m (Wang, Li and
Feng 2012). Each document chooses m by estimated cost, and only pairs with that many matches are
verified. There are no false negatives, and four optimizations keep the cost near linear:

* Exact duplicates are collapsed into one shingle set.
* A prefilter drops texts with too many unique shingles to reach the similarity threshold.
* Texts are first compared with a hub, and pairs that are already connected are never generated
  again, so a large cluster of near duplicates costs about one comparison per member.
* A text just below the threshold for such a cluster does not extend its prefix into the cluster's
  shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.hashing import random_bucket
from statloom.functions.sql import quoted
from statloom.llm.batches import (
    map_texts_to_struct,
    run_lengths,
    run_starts,
    mix64,
    rolling_hashes,
    hash_words,
)
from statloom.llm.components import connected_components
from statloom.llm.frames import (
    WORD_PATTERN,
    SizedFrame,
    min_doc_id,
    text_digest,
    text_or_empty,
    with_temp_column,
    select_with_results,
)
from statloom.llm.shards import BASE_FIELDS, digest_column, scatter_gather_by_key
from statloom.operators.joins import salted_join
from statloom.runtime import materialize

# Shingles below this document frequency are treated as equally rare. Like the constants below,
# this affects performance only.
COMMON_SHINGLE_THRESHOLD = 8
MAX_MATCHES = 16
# Cost of verifying one shingle of a candidate, relative to the cost of one prefix match.
VERIFY_COST = 0.01
# Run more hub rounds while the average number of pairs per prefix entry exceeds this.
PAIRS_PER_ENTRY = 1_000
# Approximate maximum bucket size when the texts containing a shingle are assigned to hubs.
TEXTS_PER_HUB = 4_096
# Minimum number of texts with the same set size and prefix shingle that form a size bucket
# ("crowd"). The cost of joining a size bucket is estimated before the join.
CROWD_FROM = 16

_PROBE_DTYPE = np.dtype([*BASE_FIELDS, ("needed", "i4")])
_BYTES_PER_WORD = 6
_ENTRY_COLUMNS = ("node", "root", "size", "matches", "place")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard index of their ``width``-word shingles reaches ``percent``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words becomes a single shingle, and a text with no words never matches.
    """

    percent: int = 75
    width: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError("percent must be from 1 to 100 and width at least 1")

    def shingles(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = hash_words(text.lower() for text in texts)
        window_hashes = mix64(rolling_hashes(words.values, self.width)).view(np.int64)
        shingle_sets = []
        for start, length in zip(words.starts.tolist(), words.lengths.tolist()):
            if length >= self.width:
                hashes = np.sort(window_hashes[start : start + length - self.width + 1])
                shingle_sets.append(hashes[run_starts(hashes)])
            else:
                text_hash = rolling_hashes(
                    words.values[start : start + length], max(length, 1)
                )
                shingle_sets.append(mix64(text_hash).view(np.int64))
        return shingle_sets

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap between a set of ``size`` shingles and any similar set."""
        return -(-self.percent * size // 100)

    def overlap_of(self, size: str, other: str) -> str:
        """Return SQL for the minimum overlap at which sets of the two sizes are similar."""
        scale = 100 + self.percent
        return f"(({self.percent}L * (bigint({size}) + {other}) + {scale - 1}) div {scale})"


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` (a row count).

    The component id is the smallest ``doc_id`` in the document's connected component. Null ids are
    ignored, so it is null only if all ids are. A null or empty text has no shingles and forms a
    singleton. Repeated rows count as exact duplicates, and the similarity threshold is inclusive.
    """

    def count_shingles(texts: list[bytes]) -> list:
        return [list(map(len, similarity.shingles(texts)))]

    sized_docs, size = with_temp_column(
        docs, "size", map_texts_to_struct(count_shingles, "size long")["size"]
    )
    working_df, group = _find_duplicate_groups(docs, similarity).look_up(
        sized_docs, text_digest()
    )
    return select_with_results(
        docs,
        working_df,
        n_shingles=size,
        component_id=F.coalesce(group.first_id, F.col("doc_id").cast("long")),
        component_size=F.coalesce(group.n_rows, F.lit(1)),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with columns unchanged.

    Ties, such as between repeated rows or null ids, are broken by a hash of the row. Texts with no
    words are always kept.
    """
    working_df, group = _find_duplicate_groups(docs, similarity).look_up(
        docs, text_digest(), sparse=True
    )
    row_hash = F.sha2(F.struct(*map(quoted, docs.columns)).cast("string"), 256)
    ranked, row_number = with_temp_column(
        working_df.filter(
            group.isNotNull() & group.first_id.eqNullSafe(F.col("doc_id"))
        ),
        "place",
        F.row_number().over(Window.partitionBy(group.label).orderBy(row_hash)),
    )
    singletons = working_df.filter(group.isNull())
    representatives = ranked.filter(row_number == 1)
    return select_with_results(docs, singletons).union(
        select_with_results(docs, representatives)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every similar pair of distinct texts.

    Exact duplicates are represented by their smallest id, or null if they have none. A large
    cluster yields quadratically many pairs, so prefer :func:`group_near_duplicates` if only the
    groups are needed.
    """
    texts = _distinct_texts(docs)
    shingle_sets = _candidate_shingle_sets(docs, texts, similarity)
    entries = _cross_component_entries(
        materialize(_build_prefix_index(shingle_sets, similarity)), similarity
    )
    pairs = edges = materialize(
        _verify_candidate_pairs(
            _meet_all(entries, similarity), shingle_sets, similarity
        )
    )
    for side in "ab":
        ids = texts.selectExpr(f"node AS {side}", f"first_id AS id_{side}")
        pairs = salted_join(pairs, ids, [side], keys_like=edges)
    ids = F.array_sort(F.array("id_a", "id_b"))
    return pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct text that contains at least one word."""
    return materialize(
        docs.filter(text_or_empty().rlike(WORD_PATTERN))
        .groupBy(
            text_digest().alias("digest"),
            F.octet_length(text_or_empty()).alias("n_bytes"),
        )
        .agg(min_doc_id().alias("first_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> SizedFrame:
    """Return the component label, smallest id and row count per ``digest``, omitting singletons."""
    texts = _distinct_texts(docs)
    shingle_sets = _candidate_shingle_sets(docs, texts, similarity)
    roots = _cluster_similar_sets(shingle_sets, similarity)
    members = materialize(
        roots.joined_to(texts, ["node"], "left").selectExpr(
            "digest", "ifnull(root, node) AS label", "first_id", "n_rows"
        )
    )
    totals = members.groupBy("label").agg(
        F.min("first_id").alias("first_id"), F.sum("n_rows").alias("n_rows")
    )
    components = SizedFrame.of(totals.filter("n_rows > 1"))
    return SizedFrame.of(
        components.joined_to(members.select("digest", "label"), ["label"])
    )


def _candidate_shingle_sets(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``node`` and ``shingles`` of each distinct text that may have a near duplicate.

    A set with a near duplicate has at most ``size - least_overlap`` shingles unique to it. Sampling
    a fixed hash range is usually enough to prove that a set exceeds this bound. Texts that cannot
    be ruled out are kept, so the range affects the cost but never the result.
    """
    sample_fraction = min(1.5 * (100 - similarity.percent) / 100 + 0.01, 1.0)

    def build_probes(batch: list[bytes], digests: np.ndarray) -> np.ndarray:
        shingle_sets = similarity.shingles(batch)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        keys = np.concatenate(shingle_sets).view(np.uint64)
        text_idx = np.repeat(np.arange(len(shingle_sets)), sizes)
        is_sampled = keys >> np.uint64(48) < int(sample_fraction * 2**16)
        keys = keys[is_sampled]
        text_idx = text_idx[is_sampled]
        probe_counts = np.bincount(text_idx, minlength=len(shingle_sets))
        min_shared = probe_counts - (sizes - similarity.least_overlap(sizes))
        # If a text has no sampled shingle, emit one from outside the range so it is still reported.
        unsampled = np.flatnonzero((probe_counts == 0) & (sizes > 0))
        text_idx = np.concatenate([text_idx, unsampled])
        records = np.zeros(len(text_idx), _PROBE_DTYPE)
        records["key"] = np.concatenate(
            [keys, *(shingle_sets[i][:1].view(np.uint64) for i in unsampled)]
        )
        records["digest"], records["needed"] = digests[text_idx], min_shared[text_idx]
        return records

    expected_probes = (
        sample_fraction
        * (texts.agg(F.sum("n_bytes")).first()[0] or 0)
        / _BYTES_PER_WORD
    )
    shard_counts = scatter_gather_by_key(
        docs,
        build_probes,
        _count_shared_probes,
        _PROBE_DTYPE,
        expected_probes,
        "digest binary, needed int, shared long",
    )
    totals = shard_counts.groupBy("digest", "needed").agg(
        F.sum("shared").alias("shared")
    )
    candidate_nodes = SizedFrame.of(
        texts.join(totals.filter("shared >= needed"), "digest", "left_semi").select(
            "digest", "node"
        )
    )
    doc_texts = docs.select(
        text_digest().alias("digest"), text_or_empty().alias("text")
    )
    shingles = map_texts_to_struct(
        lambda batch: [similarity.shingles(batch)], "shingles array<long>"
    )
    candidate_texts = (
        candidate_nodes.picked_from(doc_texts, "digest")
        .select("node", "text")
        .distinct()
    )
    return materialize(
        candidate_texts.select("node", shingles["shingles"].alias("shingles"))
    )


def _count_shared_probes(probes: np.ndarray) -> pa.Table:
    """Return a per-text upper bound on the probes in this shard that also occur in another text."""
    order = np.argsort(probes["key"])
    key_starts = run_starts(probes["key"][order])
    is_relevant = (run_lengths(key_starts) > 1) | (
        probes["crowded"] | (probes["needed"] <= 0)
    )[order]
    probes = probes[order[is_relevant]]
    digests, first_idx, text_idx = np.unique(
        probes["digest"], return_index=True, return_inverse=True
    )

    order = np.lexsort((~probes["crowded"], text_idx, probes["key"]))
    distinct_idx = order[run_starts(probes["key"][order], text_idx[order])]
    is_shared = (run_lengths(run_starts(probes["key"][distinct_idx])) > 1) | probes[
        "crowded"
    ][distinct_idx]
    counts = np.bincount(text_idx[distinct_idx[is_shared]], minlength=len(digests))
    min_shared = probes["needed"][first_idx]
    emit_mask = (counts > 0) | (min_shared <= 0)
    return pa.table(
        {
            "digest": digest_column(digests[emit_mask]),
            "needed": min_shared[emit_mask],
            "shared": counts[emit_mask],
        }
    )


def _cluster_similar_sets(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> SizedFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node."""
    entries = _build_prefix_index(shingle_sets, similarity)
    roots, prev_n_pairs = None, float("inf")
    for iteration in count():
        with_hubs = _pair_with_hubs(entries, iteration)
        roots = _merge_components(
            roots, _verify_candidate_pairs(with_hubs, shingle_sets, similarity)
        )
        labelled = roots.joined_to(with_hubs.drop("root"), ["node"], "left")
        entries = _cross_component_entries(
            labelled.withColumn("root", F.coalesce("root", "node")), similarity
        )
        n_entries, n_pairs = entries.selectExpr(
            "count(*)", "sum(if(root = largest, 0, holders))"
        ).first()
        if not n_entries:
            return roots
        if n_pairs <= PAIRS_PER_ENTRY * n_entries or n_pairs > 0.75 * prev_n_pairs:
            return _merge_components(
                roots,
                _verify_candidate_pairs(
                    _meet_all(entries, similarity), shingle_sets, similarity
                ),
            )
        entries = entries.withColumn("rank", F.hash("node", F.lit(iteration)))
        prev_n_pairs = n_pairs


def _merge_components(roots: SizedFrame | None, similar_pairs: DataFrame) -> SizedFrame:
    edges = similar_pairs.select("a", "b")
    return connected_components(edges if roots is None else edges.union(roots.df))


def _build_prefix_index(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per text and prefix shingle. ``rank`` rises with the rare-shingle fraction."""
    postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    common_shingles = SizedFrame.of(
        postings.groupBy("shingle")
        .count()
        .filter(F.col("count") >= COMMON_SHINGLE_THRESHOLD)
    )
    with_frequencies = (
        common_shingles.joined_to(postings, ["shingle"], "left")
        .groupBy("node")
        .agg(
            F.expr("collect_list(if(count IS NULL, shingle, NULL)) AS rare"),
            F.expr("collect_list(if(count IS NULL, NULL, (count, shingle))) AS common"),
        )
        .selectExpr(
            "node", "rare", "common.shingle AS common", "common.count AS counts"
        )
    )

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _choose_prefixes(batch, similarity) for batch in batches if batch.num_rows
        )

    schema = "node long, size int, matches int, rank int, prefix array<long>, holders array<long>"
    return (
        with_frequencies.mapInArrow(compute_prefixes, schema)
        .selectExpr("*", "node AS root", "posexplode(prefix) AS (place, shingle)")
        .selectExpr("shingle", "holders[place] AS holders", "rank", *_ENTRY_COLUMNS)
    )


def _choose_prefixes(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    rows = []
    for fields in zip(batch["rare"], batch["common"], batch["counts"]):
        rare, common, counts = (field.values.to_numpy() for field in fields)
        order = np.lexsort((common, counts))
        shingles = np.concatenate([np.sort(rare), common[order]])
        doc_freqs = np.concatenate([np.full(len(rare), 2), counts[order]])
        max_unmatched = len(shingles) - similarity.least_overlap(len(shingles))
        required_matches = choose_required_matches(doc_freqs - 1, max_unmatched)
        rank = 1_000 * len(rare) // len(shingles)
        prefix = slice(max_unmatched + required_matches)
        rows.append(
            (len(shingles), required_matches, rank, shingles[prefix], doc_freqs[prefix])
        )
    column_types = dict.fromkeys(("size", "matches", "rank"), pa.int32())
    column_types |= dict.fromkeys(("prefix", "holders"), pa.list_(pa.int64()))
    columns = map(pa.array, zip(*rows), column_types.values())
    return pa.record_batch([batch["node"], *columns], names=["node", *column_types])


def choose_required_matches(other_doc_counts: np.ndarray, spare: int) -> int:
    """Return the m that minimizes the estimated cost of a prefix of ``spare + m`` shingles.

    ``other_doc_counts`` gives the number of other texts containing each shingle, in order. Its sum
    over a prefix is the number of prefix matches. At most 1/m as many candidates can have m
    matches, and each costs one verification.
    """
    prefix_matches = np.cumsum(other_doc_counts)[spare : spare + MAX_MATCHES]
    m_values = np.arange(1, len(prefix_matches) + 1)
    return int(
        m_values[
            np.argmin(
                prefix_matches * (1 + VERIFY_COST * len(other_doc_counts) / m_values)
            )
        ]
    )


def _pair_with_hubs(entries: DataFrame, seed: int) -> DataFrame:
    """Pair each entry whose shingle may be shared with its hub, the lowest-ranked, as ``other``.

    Very frequent shingles are split into buckets, each with its own hub. The bucket count is a
    power of two, so a text usually gets the same hub for all its shingles.
    """
    n_buckets = F.expr(
        f"shiftleft(1L, int(ceil(log2(greatest(holders / {TEXTS_PER_HUB}, 1)))))"
    )
    window = Window.partitionBy("shingle", random_bucket(n_buckets, seed, "node"))
    hub = F.min(F.struct("rank", *_ENTRY_COLUMNS)).over(window)
    bucket_size = F.count("*").over(window)
    return materialize(
        entries.withColumns({"other": hub, "met": bucket_size})
        .filter((F.col("met") > 1) | (n_buckets > 1))
        .select("shingle", *_ENTRY_COLUMNS, "other")
    )


def _cross_component_entries(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the prefix entries that could still merge two components, with per-shingle statistics.

    ``lead`` is the position of a text's first such entry. No earlier shingle can be shared with
    another component, which prunes most texts that only have a template in common.
    """
    component_stats = entries.groupBy("shingle", "root").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("sides"),
        F.sum("n").alias("holders"),
        F.max_by("root", "n").alias("largest"),
        F.min("size").alias("smallest"),
    )
    shared_shingles = materialize(shingle_stats.filter("sides > 1").drop("sides"))
    max_unmatched = f"size - {similarity.overlap_of('size', 'smallest')}"
    return materialize(
        salted_join(
            entries.select("shingle", *_ENTRY_COLUMNS), shared_shingles, ["shingle"]
        )
        .filter(f"place < {max_unmatched} + matches")
        .withColumn("lead", F.min("place").over(Window.partitionBy("node")))
        .filter(f"lead <= {max_unmatched}")
        .drop("smallest")
    )


def _meet_all(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Join cross-component entries to every viable ``other`` entry, emitting each pair once.

    Entries in a shingle's largest component never probe, so they are not paired with each other.
    Each size bucket has its own join key, assigned only to probes whose prefix can match that size.
    """
    size_buckets = SizedFrame.of(
        entries.filter(F.col("holders") >= CROWD_FROM)
        .groupBy("shingle", F.col("size").alias("crowd"))
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") >= CROWD_FROM)
    )
    entries = _shorten_prefixes(
        entries, _probe_size_buckets(entries, size_buckets, similarity)
    )
    other = F.struct(*_ENTRY_COLUMNS, "lead").alias("other")
    bucket_probes = _probe_size_buckets(entries, size_buckets, similarity).select(
        "shingle", other, "crowd"
    )
    unbucketed_probes = entries.filter("root != largest").select("shingle", other)
    probes = bucket_probes.unionByName(unbucketed_probes, allowMissingColumns=True)
    bucket_lookup = size_buckets.view("shingle", "crowd AS size", "crowd")
    indexed_entries = bucket_lookup.joined_to(entries, ["shingle", "size"], "left")
    min_overlap = similarity.overlap_of("size", "other.size")
    return (
        salted_join(indexed_entries, probes, ["shingle", "crowd"])
        .filter("root = largest OR other.node < node")
        .filter(f"least(size - lead, other.size - other.lead) >= {min_overlap}")
    )


def _probe_size_buckets(
    entries: DataFrame, size_buckets: SizedFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each probing entry to the size buckets its prefix can match. ``crowd`` is the set size.

    ``beyond`` is the entry's offset past the minimum prefix required to match a set of that size.
    """
    offset_expr = f"int({similarity.overlap_of('size', 'crowd')} - (size - place))"
    return (
        size_buckets.joined_to(entries.filter("root != largest"), ["shingle"])
        .withColumn("beyond", F.expr(offset_expr))
        .filter("beyond < matches")
    )


def _shorten_prefixes(entries: DataFrame, bucket_probes: DataFrame) -> DataFrame:
    """Reduce ``matches`` where size buckets make an extended prefix cost more than it can save.

    At best, an extended prefix avoids verifying every text matched by the minimum prefix.
    """
    cumulative_matches = "sum(members) OVER (PARTITION BY node ORDER BY beyond)"
    baseline_matches = "sum(if(beyond > 0, 0, members)) OVER (PARTITION BY node)"
    limits = SizedFrame.of(
        bucket_probes.withColumn(
            "wasteful",
            F.expr(
                f"{cumulative_matches} > {baseline_matches} * (1 + {VERIFY_COST}D * size)"
            ),
        )
        .filter("wasteful")
        .groupBy("node")
        .agg(F.min("beyond").alias("affordable"))
    )
    with_limits = limits.joined_to(entries, ["node"], "left")
    return with_limits.withColumn("matches", F.least("matches", "affordable")).drop(
        "affordable"
    )


def _verify_candidate_pairs(
    prefix_matches: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component pairs with enough prefix matches that meet the Jaccard threshold."""
    candidates = materialize(
        prefix_matches.filter("root != other.root")
        .withColumn("overlap", F.expr(similarity.overlap_of("size", "other.size")))
        .withColumn("required", F.least("matches", "other.matches"))
        .filter("least(size - place, other.size - other.place) + required > overlap")
        .selectExpr(
            "least(node, other.node) a",
            "greatest(node, other.node) b",
            "overlap",
            "required",
        )
        .groupBy("a", "b", "overlap", "required")
        .count()
        .filter("count >= required")
        .select("a", "b", "overlap")
    )
    candidate_nodes = SizedFrame.of(
        candidates.selectExpr("explode(array(a, b)) AS node").distinct()
    )
    candidate_sets = candidate_nodes.joined_to(shingle_sets, ["node"])
    pairs = candidates
    for side in "ab":
        pairs = salted_join(
            pairs, candidate_sets.toDF(side, f"of_{side}"), [side], keys_like=candidates
        )
    return (
        pairs.withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
        .filter("shared >= overlap")
        .selectExpr("a", "b", "shared / (size(of_a) + size(of_b) - shared) AS jaccard")
    )
