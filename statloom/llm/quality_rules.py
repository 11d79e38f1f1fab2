"""Rule-based quality filtering of documents and their source hosts.

The observed failure rate is unreliable for hosts with few documents. Host rates are therefore
modelled as draws from a shared beta prior, fitted by the method of moments, and each rate is shrunk
towards that prior before it is compared with the rejection threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import (
    RaggedArray,
    map_texts_to_struct,
    concat_ranges,
    run_lengths,
    run_starts,
    mix64,
    rolling_hashes,
    hash_words,
)
from statloom.llm.frames import SizedFrame, with_temp_column, select_with_results
from statloom.runtime import materialize

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
REPEAT_WINDOW = 5

# Characters that are typical of markup, tables and spam.
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes. Any other byte starts a character in a word.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Document-level and host-level quality thresholds.

    ``prior_documents`` bounds the prior strength, in documents. The lower bound stops one bad page
    from getting a host rejected, and the upper bound lets a large host's data outweigh the prior.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    prior_documents: tuple[float, float] = (2.0, 1_000.0)

    def failures(self, metrics: Column) -> dict[str, Column]:
        """Return each rule's failure condition for a struct of ``METRIC_COLUMNS``."""
        n_words = metrics.n_words
        n_lines = metrics.n_lines
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * metrics.n_repeat_words
            > self.max_repeat_percent * n_words,
            "symbols": 100 * metrics.n_symbols > self.max_symbol_percent * n_words,
            "duplicate_lines": 100 * metrics.n_dup_lines
            > self.max_duplicate_line_percent * n_lines,
        }

    def failed(self, metrics: Column) -> Column:
        """Return a boolean column that is true if any rule fails."""
        return reduce(or_, self.failures(metrics).values())


def extract_domain(url: str | Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_hosts(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's document count, failures by rule, smoothed rate and rejection flag.

    Documents with a null host are unrelated to each other, so they are excluded.
    """
    metrics = F.col("counts")
    failure_counts = [
        F.count_if(failed).alias(rule)
        for rule, failed in rules.failures(metrics).items()
    ]
    host_stats = materialize(
        docs.select(
            _to_column(host).alias("host"), _text_metrics_column().alias("counts")
        )
        .filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(rules.failed(metrics)).alias("n_failed"),
            *failure_counts,
        )
    )
    alpha, beta = fit_beta_prior(host_stats, *rules.prior_documents)
    smoothed_rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return host_stats.withColumns(
        {
            "failure_rate": smoothed_rate,
            "rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def fit_beta_prior(
    host_stats: DataFrame, min_strength: float, max_strength: float
) -> tuple[float, float]:
    """Fit alpha and beta to per-host ``n_failed`` and ``n_docs`` (Kleinman's moment estimator).

    Overdispersion relative to binomial variance gives the within-host correlation, which equals
    ``1 / (alpha + beta + 1)``.
    """
    n_hosts, n_docs, n_failed, squared_docs, weighted_squares = host_stats.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_docs, 2))",
        "sum(pow(n_failed, 2) / n_docs)",
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    strength = max_strength
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        chi_squared = (weighted_squares - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / (
            n_docs - squared_docs / n_docs - (n_hosts - 1)
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def judge_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``METRIC_COLUMNS``, the failed rules, the host's rate and rejection flag, and ``kept``.

    A document is kept if it passes every rule and its host is not rejected. ``base_failed`` covers
    only the length and repetition rules. A value exactly at a threshold passes. A null or empty
    text has all metrics 0 and is too short; a document with a null host skips the host check.
    Duplicate rows each count towards their host.
    """
    host_results = evaluate_hosts(docs, host, rules).select(
        "host", "failure_rate", "rejected"
    )
    with_metrics, metrics = with_temp_column(docs, "counts", _text_metrics_column())
    joined, host_result = SizedFrame.of(host_results).look_up(
        with_metrics, _to_column(host)
    )
    failures = rules.failures(metrics)
    rejected = F.coalesce(host_result.rejected, F.lit(False))
    failed_rules = F.array(*(F.when(failed, rule) for rule, failed in failures.items()))
    return select_with_results(
        docs,
        joined,
        **{name: metrics[name] for name in METRIC_COLUMNS},
        base_failed=failures["too_short"] | failures["repetitive"],
        kept=~rules.failed(metrics) & ~rejected,
        failed_rules=F.array_join(failed_rules, ","),
        host_failure_rate=host_result.failure_rate,
        host_rejected=rejected,
    )


def drop_low_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`judge_documents` marks ``kept``, with their columns unchanged.

    The texts are scanned twice, to evaluate hosts and to filter, which is cheaper than shuffling
    them for a join with stored metrics. Only the rejected hosts are joined back.
    """
    rejected_hosts = SizedFrame.of(
        evaluate_hosts(docs, host, rules).filter("rejected").select("host")
    )
    joined, rejected_match = rejected_hosts.look_up(docs, _to_column(host), sparse=True)
    with_metrics, metrics = with_temp_column(
        joined.filter(rejected_match.isNull()), "counts", _text_metrics_column()
    )
    return select_with_results(docs, with_metrics.filter(~rules.failed(metrics)))


def _to_column(host: str | Column) -> Column:
    return F.col(host) if isinstance(host, str) else host


def _text_metrics_column() -> Column:
    return map_texts_to_struct(
        _compute_text_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )


def _compute_text_metrics(texts: list[bytes]) -> tuple:
    words = hash_words(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return (
        words.lengths,
        [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
        [len(lines) for lines in lines_per_text],
    )


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_ids = words.owners
    starts = concat_ranges(
        words.starts, np.maximum(words.lengths - REPEAT_WINDOW + 1, 0)
    )
    ngram_hashes = rolling_hashes(words.values, REPEAT_WINDOW)[starts]
    ngram_hashes += mix64(text_ids[starts].astype(np.uint64))
    order = np.argsort(ngram_hashes)
    repeat_starts = starts[order[run_lengths(run_starts(ngram_hashes[order])) > 1]]
    covered = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return np.bincount(text_ids[covered], minlength=len(words.lengths))
