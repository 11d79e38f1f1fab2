"""A CNN toxicity classifier (Kim 2014) with per-language decision thresholds.

Words are hashed to embeddings, convolved with filters of several widths and max-pooled over the
whole text. A logistic output layer then produces the score. Because of max pooling, a toxic phrase
contributes the same amount regardless of text length.

Each word and its candidate stems are hashed, and the word uses the embedding of the most predictive
bucket. Inflections of a toxic word can therefore share an embedding, even if unseen in training.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import (
    RaggedArray,
    hash_strings,
    map_texts_to_struct,
    run_starts,
    mix64,
)
from statloom.llm.frames import SizedFrame, with_struct_fields, select_with_results
from statloom.llm.learning import (
    Adam,
    LabelledSample,
    minibatches,
    sigmoid,
    collect_training_sample,
    clean_labels,
)

BUCKET_BITS = 26
SCORE_BINS = 1_000
# Lengths in bytes (at most 8) of the word prefixes used as candidate stems.
STEM_BYTES = (4, 5, 6, 7, 8)
# Number of standard errors subtracted from a word's log odds ratio.
UNCERTAINTY_PENALTY = 2.0

_WORDS_PER_BATCH = 8_192
_TEXTS_PER_BATCH = 500
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CNN toxicity classifier.

    Only hash buckets seen in training have a row in ``embedding``, ordered from least to most
    predictive. The last row is zero and is used for unknown buckets and padding. All filters are
    zero-padded to the maximum filter width.
    """

    buckets: pd.Index
    weights: dict[str, np.ndarray]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1 that depends only on the text.

        Null and empty texts score the same as a text with no known words. No shuffle is required.
        """
        return with_struct_fields(
            docs,
            map_texts_to_struct(
                lambda texts: [self.probabilities(texts)], "score double"
            ),
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the toxicity probability of each UTF-8 text."""
        pooled = self._pool(self._lay_out(_hash_word_features(texts)))
        return sigmoid(self._logits(self._features(pooled)).astype(np.float64))

    @property
    def _width(self) -> int:
        return self.weights["filters"].shape[1]

    def _lay_out(self, words: RaggedArray) -> RaggedArray:
        """Encode words as embedding indices, padding each text so no filter spans two texts."""
        embedding_ids = np.full(
            len(words.values) + self._width * len(words.lengths), -1, np.int32
        )
        positions = np.arange(len(words.values)) + self._width * words.owners
        embedding_ids[positions] = np.max(
            [self.buckets.get_indexer(hashes) for hashes in words.values.T], axis=0
        )
        return RaggedArray(embedding_ids, words.lengths + self._width)

    def _responses(self, sequences: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and filter activations for each batch of positions."""
        filters = self.weights["filters"]
        embedding_ids = np.append(sequences.values, np.full(self._width - 1, -1))
        windows = np.lib.stride_tricks.sliding_window_view(embedding_ids, self._width)
        is_padding = np.zeros(len(windows), bool)
        is_padding[
            np.cumsum(sequences.lengths)[:, None] - np.arange(1, self._width + 1)
        ] = True
        for start in range(0, len(windows), _WORDS_PER_BATCH):
            batch = slice(start, start + _WORDS_PER_BATCH)
            inputs = self.weights["embedding"].take(windows[batch], axis=0)
            inputs[is_padding[batch]] = 0
            yield start, filters.reshape(len(filters), -1) @ inputs.reshape(
                len(inputs), -1
            ).T

    def _pool(self, sequences: RaggedArray) -> np.ndarray:
        pooled = np.zeros(
            (len(sequences.lengths), len(self.weights["filters"])), np.float32
        )
        sequence_ids = sequences.owners
        for start, activations in self._responses(sequences):
            batch_seq_ids = sequence_ids[start : start + activations.shape[1]]
            seq_starts = np.flatnonzero(run_starts(batch_seq_ids))
            batch_max = np.maximum.reduceat(activations, seq_starts, axis=1).T
            pooled[batch_seq_ids[seq_starts]] = np.maximum(
                pooled[batch_seq_ids[seq_starts]], batch_max
            )
        return pooled

    def _peaks(self, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max activation and its input window for one padded sequence."""
        num_filters = len(self.weights["filters"])
        pooled = np.zeros(num_filters, np.float32)
        windows = np.full((num_filters, self._width), -1)
        for start, activations in self._responses(
            RaggedArray(sequence, np.array([len(sequence)]))
        ):
            max_idx = activations.argmax(axis=1)
            batch_max = activations[np.arange(num_filters), max_idx]
            is_new_max = batch_max > pooled
            pooled[is_new_max] = batch_max[is_new_max]
            windows[is_new_max] = sequence[
                start + max_idx[is_new_max, None] + np.arange(self._width)
            ]
        return pooled, windows

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.weights["filter_bias"], 0)

    def _logits(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights["output"]).sum(axis=1) + self.weights[
            "output_bias"
        ]

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return mean log loss gradients for padded sequences, and the affected embedding indices."""
        weights = self.weights
        pooled, windows = map(np.stack, zip(*map(self._peaks, sequences)))
        features = self._features(pooled)
        logit_grad = (sigmoid(self._logits(features)) - labels) / len(labels)
        pooled_grad = logit_grad[:, None] * weights["output"] * (features > 0)

        is_known = windows >= 0
        embedding_ids, inverse = np.unique(windows[is_known], return_inverse=True)
        embedding_grad = np.zeros(
            (len(embedding_ids), weights["embedding"].shape[1]), np.float32
        )
        np.add.at(
            embedding_grad,
            inverse,
            (pooled_grad[:, :, None, None] * weights["filters"])[is_known],
        )
        return {
            "embedding": embedding_grad,
            "filters": np.einsum(
                "tf,tfwd->fwd", pooled_grad, weights["embedding"][windows]
            ),
            "filter_bias": pooled_grad.sum(axis=0),
            "output": logit_grad @ features,
            "output_bias": logit_grad.sum(keepdims=True),
        }, embedding_ids


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 12_000,
    max_bytes: int = 48 * 1024 * 1024,
) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents with at most ``max_bytes`` of text.

    ``labels`` has a ``doc_id`` and a 0 or 1 in the ``label`` column; other rows are ignored. If
    either class is missing, every text scores the smoothed positive rate (0.5 with no labels).
    """
    return train_word_network(
        collect_training_sample(docs, labels, label, max_rows, max_bytes)
    )


def train_word_network(
    sample: LabelledSample,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 8,
    embedding_dim: int = 8,
    steps: int = 600,
    dropout: float = 0.3,
    seed: int = 0,
) -> ToxicityModel:
    """Jointly train the embeddings, filters and output layer.

    Max pooling only backpropagates to the words with the highest activation, so with random
    initialization a rare toxic word is learned slowly, if at all. The first embedding dimension is
    therefore initialized to the word's naive Bayes log odds ratio, and one filter of each width is
    initialized to average that dimension (Li et al. 2017).
    """
    rng = np.random.default_rng(seed)
    buckets, log_odds = _estimate_bucket_log_odds(sample)

    embedding = rng.normal(0, 0.02, (len(buckets) + 1, embedding_dim))
    embedding[:-1, 0], embedding[-1] = log_odds, 0
    filter_widths = np.repeat(widths, filters_per_width)
    filter_mask = (np.arange(max(widths)) < filter_widths[:, None])[:, :, None]
    filters = rng.normal(0, 0.1, (len(filter_widths), max(widths), embedding_dim))
    filters[::filters_per_width, :, 0] = 1 / filter_widths[::filters_per_width, None]
    weights = {
        "embedding": embedding,
        "filters": filters * filter_mask,
        "filter_bias": np.zeros(len(filter_widths)),
        "output": np.zeros(len(filter_widths)),
        "output_bias": np.array([sample.prior_logit]),
    }
    model = ToxicityModel(
        pd.Index(buckets), {k: v.astype(np.float32) for k, v in weights.items()}
    )
    if not sample.has_both_labels:
        return model

    sequences = [
        model._lay_out(_hash_word_features([text])).values for text in sample.texts
    ]
    optimizer = Adam(model.weights, rate=0.01, steps=steps)
    for batch in minibatches(rng, len(sequences), 32, steps):
        # Word dropout makes the model learn each toxic word instead of relying on the strongest.
        inputs = [
            np.where(rng.random(len(sequences[row])) < dropout, -1, sequences[row])
            for row in batch
        ]
        gradients, embedding_ids = model.gradients(inputs, sample.labels[batch])
        gradients["filters"] *= filter_mask
        optimizer.step(gradients, embedding=embedding_ids)
    return model


def tune_language_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    min_per_label: int = 10,
) -> DataFrame:
    """Find the ``threshold`` on ``score`` that maximizes ``f1`` over all labelled rows per ``lang``.

    Thresholds are multiples of 1 / SCORE_BINS, with ties broken by proximity to 0.5. Languages with
    fewer than ``min_per_label`` documents in either class are omitted. Null is its own language.
    """
    histogram_df = (
        scored_df.select("doc_id", "lang", "score")
        .join(clean_labels(labels, label), "doc_id")
        .groupBy("lang", F.expr(f"floor(score * {SCORE_BINS}) AS bin"))
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    )
    lang_window = "PARTITION BY lang"
    desc_bin_window = "PARTITION BY lang ORDER BY bin DESC"
    # Any threshold above the next lower non-empty bin flags the same documents.
    lower_bound = f"ifnull(lead(bin) OVER ({desc_bin_window}) + 1, 0)"
    candidates_df = histogram_df.selectExpr(
        "lang",
        f"least(bin, greatest({lower_bound}, {SCORE_BINS // 2})) / {SCORE_BINS} AS threshold",
        f"sum(toxic) OVER ({desc_bin_window}) AS caught",
        f"sum(n) OVER ({desc_bin_window}) AS flagged",
        f"sum(toxic) OVER ({lang_window}) AS all_toxic",
        f"sum(n - toxic) OVER ({lang_window}) AS all_clean",
    )
    ranking_key = "struct(2 * caught / (flagged + all_toxic) AS f1, -abs(threshold - 0.5), threshold)"
    return (
        candidates_df.where(F.least("all_toxic", "all_clean") >= min_per_label)
        .groupBy("lang")
        .agg(F.expr(f"max({ranking_key}) AS best"))
        .select("lang", "best.threshold", "best.f1")
    )


def flag_toxic(scored_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (default 0.5) and a ``flagged`` column."""
    lookup = SizedFrame.of(thresholds.select("lang", "threshold"))
    joined_df, matched = lookup.look_up(scored_df, F.col("lang"))
    threshold = F.coalesce(matched.threshold, F.lit(0.5))
    return select_with_results(
        scored_df, joined_df, threshold=threshold, flagged=F.col("score") >= threshold
    )


def _hash_word_features(texts: list[bytes]) -> RaggedArray:
    """Hash each word and its candidate stems to buckets, ignoring case and punctuation."""
    lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
    words_by_text = [
        text.translate(_PUNCTUATION_TO_SPACE).split() for text in lowercased
    ]
    words = list(chain.from_iterable(words_by_text))
    prefixes = np.array(words, "S8").view("<u8")
    stem_hashes = (mix64(prefixes & np.uint64(256**size - 1)) for size in STEM_BYTES)
    buckets = [
        (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        for hashes in chain([hash_strings(words)], stem_hashes)
    ]
    return RaggedArray(
        np.stack(buckets).T, np.fromiter(map(len, words_by_text), np.int64)
    )


def _estimate_bucket_log_odds(sample: LabelledSample) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in more than two texts, and their log odds ratios for label 1.

    Estimates are penalized by their standard error, so rare words start at or near zero. Buckets
    are sorted by ascending estimate; on ties the rarer, more specific bucket comes last.
    """
    doc_freqs = _bucket_document_frequencies(sample.texts)
    doc_freqs = doc_freqs[doc_freqs > 2]
    toxic_doc_freqs = _bucket_document_frequencies(
        [sample.texts[row] for row in np.flatnonzero(sample.labels)]
    )
    num_docs = doc_freqs.to_numpy()
    num_toxic = toxic_doc_freqs.reindex(doc_freqs.index, fill_value=0).to_numpy()
    prior = (sample.labels.sum() + 1) / (len(sample.labels) + 2)
    smoothed_toxic = num_toxic + 2 * prior
    smoothed_clean = num_docs - num_toxic + 2 * (1 - prior)
    raw_log_odds = np.log(smoothed_toxic / smoothed_clean * (1 - prior) / prior)
    log_odds = np.maximum(
        raw_log_odds
        - UNCERTAINTY_PENALTY * np.sqrt(1 / smoothed_toxic + 1 / smoothed_clean),
        0,
    )
    order = np.lexsort((-num_docs, log_odds))
    return doc_freqs.index.to_numpy(np.int32)[order], log_odds[order]


def _bucket_document_frequencies(texts: list[bytes]) -> pd.Series:
    """Count the texts that contain each hash bucket."""
    doc_freqs = pd.Series([], pd.Index([], np.int32), float)
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        batch = texts[start : start + _TEXTS_PER_BATCH]
        doc_buckets = np.concatenate(
            [pd.unique(_hash_word_features([text]).values.ravel()) for text in batch]
        )
        buckets, batch_freqs = np.unique(doc_buckets, return_counts=True)
        doc_freqs = doc_freqs.add(pd.Series(batch_freqs, buckets), fill_value=0)
    return doc_freqs
