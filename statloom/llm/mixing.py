"""Mix sources to target weights using hash thresholds, without sorting the documents.

A source's target is met by full epochs over it, plus the documents whose hash is below a threshold.
To find that threshold, word counts are aggregated by source and hash bucket, and only the bucket in
which the budget runs out is subdivided. All budgets use the same hash order, so the mix for a
smaller budget is a subset of the mix for any larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.frames import (
    WORD_PATTERN,
    SizedFrame,
    text_or_empty,
    with_temp_column,
    select_with_results,
)
from statloom.operators.joins import join_groups
from statloom.operators.ordering import number_rows
from statloom.runtime import materialize

HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """The word ``target``, full ``epochs`` and hash ``threshold`` per ``source`` and ``share``."""

    cuts: SizedFrame
    shares: tuple[float, ...]
    seed: int

    def assign(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Add ``size``, ``source_size``, ``target``, ``taken`` and the number of ``copies``.

        Documents with no words, including null or empty texts, get 0 copies. Rows with the same id
        and text have the same hash and are sampled together.
        """
        working_df, word_count, allocation, copies = self._apply(docs, share)
        return select_with_results(
            docs,
            working_df,
            size=word_count,
            source_size=allocation.source_size,
            target=allocation.target,
            taken=copies * word_count,
            copies=copies,
        )

    def resample(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and a zero-based ``epoch``."""
        working_df, _, _, copies = self._apply(docs, share)
        epochs = F.when(copies > 0, F.sequence(F.lit(0), (copies - 1).cast("int")))
        return select_with_results(docs, working_df, epoch=F.explode(epochs))

    def _apply(
        self, docs: DataFrame, share: float
    ) -> tuple[DataFrame, Column, Column, Column]:
        if share not in self.shares:
            raise ValueError(f"this mix was planned for the shares {self.shares}")
        allocations = self.cuts._replace(
            df=self.cuts.df.filter(F.col("share") == share)
        )
        working_df, word_count = with_temp_column(docs, "size", _word_count())
        has_words = text_or_empty().rlike(WORD_PATTERN)
        working_df, doc_hash = with_temp_column(
            working_df, "draw", F.when(has_words, _draw(self.seed))
        )
        working_df, allocation = allocations.look_up(working_df, F.col("source"))
        return (
            working_df,
            word_count,
            allocation,
            F.zeroifnull(
                allocation.epochs + (doc_hash < allocation.threshold).cast("long")
            ),
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select("source").distinct())
    sort_keys = [F.col("source").isNull().alias("missing"), F.col("source")]
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        F.expr(f"int((place - 1) % {len(cycle)})"),
    )
    return number_rows(sources, sort_keys, "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Compute the hash thresholds at which each source meets its target for each budget.

    ``docs`` has ``doc_id``, ``text`` and ``source``; null is treated as a source of its own.
    ``weights`` has ``source`` and ``weight``; missing sources get weight 0. Each share defines a
    budget as a fraction of the total word count. Targets are capped at ``max_epochs`` times the
    source size, and any excess is redistributed to the other sources by weight. A source's sampled
    word count differs from its target by at most half the size of the document at the threshold,
    including its duplicate rows.
    """
    hashed_docs = materialize(
        docs.select("source", _word_count().alias("size"), _draw(seed).alias("draw"))
    )
    source_sizes = hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_groups(source_sizes, source_weights, ["source"], "left").withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "cap": F.col("source_size") * max_epochs,
            }
        )
    )
    shares = tuple(dict.fromkeys(map(float, shares)))
    allocation_rates = [
        F.struct(
            F.lit(s).alias("share"),
            F.lit(_solve_words_per_weight(sources, s)).alias("level"),
        )
        for s in shares
    ]
    targets = (
        sources.select("*", F.inline(F.array(*allocation_rates)))
        .withColumn("target", F.expr("least(level * weight, double(cap))"))
        .withColumn("wanted", F.expr("bigint(round(target))"))
        .withColumn("epochs", F.expr("wanted div greatest(source_size, 1)"))
    )
    remainders = targets.selectExpr(
        "source", "share", "wanted - epochs * source_size AS remaining"
    )
    thresholds = _compute_hash_thresholds(hashed_docs.filter("size > 0"), remainders)
    allocations = join_groups(targets, thresholds, ["source", "share"], "left")
    columns = ("source", "share", "source_size", "target", "epochs", "threshold")
    return MixPlan(SizedFrame.of(allocations.select(*columns)), shares, seed)


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the budget."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > F.col("cap")
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_hash_thresholds(
    hashed_docs: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the hash threshold that selects about ``remaining`` words for each source and share.

    Each window partition is a single source's histogram, which has at most 2^BUCKET_BITS rows.
    """
    active_buckets = SizedFrame.of(
        remainders.withColumn("bucket", F.lit(0).cast("long"))
    )
    resolved = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket_docs = active_buckets.joined_to(hashed_docs, ["source"]).filter(
            F.shiftright("draw", shift + BUCKET_BITS) == F.col("bucket")
        )
        histogram = bucket_docs.groupBy(
            "source", "share", "remaining", F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        preceding_words = (
            "sum(words) OVER (PARTITION BY source, share ORDER BY bucket) - words"
        )
        boundary_buckets = SizedFrame.of(
            histogram.withColumn(
                "remaining", F.col("remaining") - F.expr(preceding_words)
            ).filter("remaining >= 0 AND remaining < words")
        )
        # Include a single-hash bucket unless excluding it gets closer to the target.
        threshold_expr = "low + int(2 * remaining >= words) AS threshold"
        resolved.append(
            boundary_buckets.df.filter("low = high").selectExpr(
                "source", "share", threshold_expr
            )
        )
        unresolved = boundary_buckets.df.filter("low < high").select(
            "source", "share", "remaining", "bucket"
        )
        if unresolved.count() == 0:
            break
        active_buckets = boundary_buckets._replace(df=unresolved)
    return reduce(DataFrame.unionByName, resolved)


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def _draw(seed: int) -> Column:
    doc_hash = F.xxhash64(F.lit(seed), F.col("doc_id"), text_or_empty())
    return F.shiftrightunsigned(doc_hash, 64 - HASH_BITS)
