"""A byte-level convolutional classifier of document quality.

Each text is split into overlapping byte chunks. Each chunk passes through a convolution, max
pooling and a hidden layer. The hidden activations are then mean- and max-pooled across chunks to
produce one probability. Byte-level input needs no tokenizer and works for any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from statloom.llm.batches import RaggedArray, map_texts_to_struct, concat_ranges
from statloom.llm.frames import with_struct_fields
from statloom.llm.learning import (
    Adam,
    LabelledSample,
    minibatches,
    sigmoid,
    collect_training_sample,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 120

_CHUNKS_PER_BATCH = 32


@dataclass(frozen=True)
class QualityModel:
    """A trained document quality classifier."""

    weights: dict[str, np.ndarray]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality, which depends only on the text.

        Null and empty texts get the same score as a text of spaces. No shuffle is needed.
        """
        return with_struct_fields(
            docs,
            map_texts_to_struct(
                lambda texts: [self.probabilities(texts)], "score double"
            ),
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of good quality for each UTF-8 text."""
        chunks = chunk_texts(texts)
        pooled = np.concatenate(
            [batch.max(axis=2).T for batch in self._responses(chunks.values)]
        )
        _, _, logits = self._combine(pooled, chunks)
        return sigmoid(logits.astype(np.float64))

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield feature maps of shape (filter, chunk, position) for each batch of chunks."""
        n_filters, kernel_size, _ = self.weights["filters"].shape
        filters = self.weights["filters"].reshape(n_filters, -1)
        windows = sliding_window_view(chunks, kernel_size, axis=1)
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            inputs = self.weights["embedding"].take(
                windows[start : start + _CHUNKS_PER_BATCH], axis=0
            )
            yield (filters @ inputs.reshape(-1, filters.shape[1]).T).reshape(
                n_filters, len(inputs), -1
            )

    def _combine(
        self, pooled: np.ndarray, chunks: RaggedArray
    ) -> tuple[np.ndarray, ...]:
        """Return the hidden activations per chunk, and the pooled features and logit per text."""
        weights = self.weights
        hidden = np.maximum(
            (pooled - weights["centre"]) @ weights["hidden"] + weights["hidden_bias"], 0
        )
        means = np.add.reduceat(hidden, chunks.starts) / chunks.lengths[:, None]
        text_features = np.hstack([means, np.maximum.reduceat(hidden, chunks.starts)])
        return (
            hidden,
            text_features,
            text_features @ weights["output"] + weights["output_bias"],
        )

    def gradients(
        self, texts: list[bytes], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss with respect to the trainable weights."""
        weights = self.weights
        chunks = chunk_texts(texts)
        max_indices = np.concatenate(
            [batch.argmax(axis=2).T for batch in self._responses(chunks.values)]
        )
        windows = sliding_window_view(
            chunks.values, weights["filters"].shape[1], axis=1
        )
        argmax_windows = windows[np.arange(len(max_indices))[:, None], max_indices]
        inputs = weights["embedding"][argmax_windows]
        pooled = np.einsum("cfwd,fwd->cf", inputs, weights["filters"])
        hidden, text_features, logits = self._combine(pooled, chunks)

        grad_logits = (sigmoid(logits) - labels) / len(labels)
        text_ids = chunks.owners
        mean_weights, max_weights = np.split(weights["output"], 2)
        is_maximum = hidden == text_features[text_ids, len(mean_weights) :]
        n_ties = np.add.reduceat(is_maximum, chunks.starts, dtype=np.int64)[text_ids]
        dlogit_dhidden = (
            mean_weights / chunks.lengths[text_ids, None]
            + max_weights * is_maximum / n_ties
        )
        grad_hidden = grad_logits[text_ids, None] * dlogit_dhidden * (hidden > 0)
        grad_pooled = (grad_hidden @ weights["hidden"].T).astype(np.float32)
        grad_inputs = (grad_pooled[:, :, None, None] * weights["filters"]).reshape(
            argmax_windows.size, -1
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(argmax_windows.ravel(), grad, 256)
                    for grad in grad_inputs.T
                ],
                1,
            ),
            "filters": np.einsum("cf,cfwd->fwd", grad_pooled, inputs),
            "hidden": (pooled - weights["centre"]).T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ text_features,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 6_000,
    max_bytes: int = 24 * 1024 * 1024,
) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents with at most ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and a 0 or 1 in ``label_col``; other rows are ignored. Unless both
    classes are present, every text scores the smoothed positive rate (0.5 if there are no labels).
    """
    return train_byte_network(
        collect_training_sample(docs, labels, label_col, max_rows, max_bytes)
    )


def train_byte_network(
    sample: LabelledSample,
    n_filters: int = 32,
    kernel_size: int = 4,
    embedding_dim: int = 8,
    hidden_dim: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Jointly train the byte embeddings, convolution filters, hidden layer and output layer."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 1, (256, embedding_dim)),
        "filters": rng.normal(
            0,
            (kernel_size * embedding_dim) ** -0.5,
            (n_filters, kernel_size, embedding_dim),
        ),
        "centre": np.zeros(n_filters),
        "hidden": rng.normal(0, n_filters**-0.5, (n_filters, hidden_dim)),
        "hidden_bias": np.zeros(hidden_dim),
        "output": np.zeros(2 * hidden_dim),
        "output_bias": np.array([sample.prior_logit]),
    }
    model = QualityModel(
        {name: array.astype(np.float32) for name, array in weights.items()}
    )
    if not sample.has_both_labels:
        return model

    # Max-pooled activations are all far above 0, so mean-centre them to avoid dead ReLUs.
    feature_maps = model._responses(chunk_texts(sample.texts[:32]).values)
    model.weights["centre"][:] = np.hstack(
        [maps.max(axis=2) for maps in feature_maps]
    ).mean(axis=1)
    optimizer = Adam(model.weights, rate=0.01, steps=steps)
    for batch in minibatches(rng, len(sample.texts), 16, steps):
        optimizer.step(
            model.gradients([sample.texts[row] for row in batch], sample.labels[batch])
        )
    return model


def chunk_texts(texts: list[bytes]) -> RaggedArray:
    """Split each text into overlapping chunks of ``CHUNK_BYTES``, aligning the last to its end.

    A shorter text is repeated to fill one chunk, which barely affects its max-pooled activations.
    """
    padded = [
        (
            text
            if len(text) >= CHUNK_BYTES
            else ((text + b" ") * CHUNK_BYTES)[:CHUNK_BYTES]
        )
        for text in texts
    ]
    data = RaggedArray(
        np.frombuffer(b"".join(padded), np.uint8),
        np.array([len(text) for text in padded]),
    )
    last_offsets = data.lengths - CHUNK_BYTES
    counts = -(-last_offsets // CHUNK_STRIDE) + 1
    offsets = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE,
        np.repeat(last_offsets, counts),
    )
    starts = np.repeat(data.starts, counts) + offsets
    return RaggedArray(sliding_window_view(data.values, CHUNK_BYTES)[starts], counts)
