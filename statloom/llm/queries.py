"""Report queries that run each corpus operator on a data directory's full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.decontamination import flag_contamination
from statloom.llm.frames import text_bytes
from statloom.llm.jaccard import group_near_duplicates
from statloom.llm.learning import assign_fold
from statloom.llm.line_dedup import deduplicate_lines
from statloom.llm.mixing import cyclic_weights, plan_mix
from statloom.llm.pii import CORE_RULES, detect_pii
from statloom.llm.quality_model import fit_quality_model
from statloom.llm.quality_rules import judge_documents
from statloom.llm.substring_dedup import remove_repeated_substrings
from statloom.llm.tokens import count_tokens
from statloom.llm.toxicity import (
    fit_toxicity_model,
    flag_toxic,
    tune_language_thresholds,
)
from statloom.runtime import materialize
from statloom.sources.tables import read_table

CONTEXT_TOKENS = 1_024


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a passage from the ``benchmark`` table, with the matching item."""
    flagged = flag_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_overlap_words", "item_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and filter result, using its source as host."""
    return judge_documents(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "host_failure_rate",
        "host_rejected",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def filter_spans(*rule_names: str) -> Column:
        return F.filter("pii_spans", lambda span: span.rule.isin(*rule_names))

    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(rule.name)).cast("long").alias(f"n_{rule.kind}")
            for rule in CORE_RULES
        ),
        F.sha2(
            format_spans(filter_spans(*(rule.name for rule in CORE_RULES))), 256
        ).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold.

    A fifth of the labels is held out from both model training and threshold tuning.
    """
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = materialize(
        fit_toxicity_model(docs, labels).score(docs).select("doc_id", "lang", "score")
    )
    flagged = flag_toxic(scored, tune_language_thresholds(scored, labels))
    return flagged.select(*_prediction_columns(held_out), "threshold", "flagged")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words sampled per document, splitting the corpus total across sources 1:2:3:1:..."""
    docs = _read_documents(spark, data_dir)
    assigned = plan_mix(docs, cyclic_weights(docs)).assign(docs)
    return assigned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity over five-word shingles."""
    grouped = group_near_duplicates(_read_documents(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


def aligned_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in an earlier document."""
    deduplicated = deduplicate_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed_lines", "earlier_ids", "kept_text"
    )


def repeated_byte_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    n_bytes = F.length(text_bytes()).cast("long")
    n_removed_sql = (
        "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        F.expr(n_removed_sql).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents over a 1,024-token context window."""
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(_read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(3) == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return (
        fit_quality_model(docs, labels)
        .score(docs)
        .select(*_prediction_columns(held_out))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _prediction_columns(held_out: Column) -> list[Column]:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return [F.col("doc_id"), held_out.alias("held_out"), F.col("score"), predicted]
