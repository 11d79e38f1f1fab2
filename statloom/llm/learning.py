"""Shared text classifier utilities: bounded training samples and gradient descent."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.runtime import materialize


class LabelledSample(NamedTuple):
    """Untruncated UTF-8 texts and their binary labels (0 or 1)."""

    texts: list[bytes]
    labels: np.ndarray

    @property
    def prior_logit(self) -> float:
        """The log odds of label 1, Laplace-smoothed so that an empty sample gives 0."""
        positives = float(self.labels.sum())
        return float(np.log((positives + 1) / (len(self.labels) - positives + 1)))

    @property
    def has_both_labels(self) -> bool:
        """Whether the sample contains both classes."""
        return len(set(self.labels)) == 2


def assign_fold(n_folds: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, for a portable split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, resolving conflicting labels to 1.

    Rows with a null id or a null or non-binary label are dropped.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Collect up to ``max_rows`` labelled documents totalling at most ``max_bytes`` of text.

    Documents are selected in order of their id hash, so the sample does not depend on partitioning.
    A text that exceeds the remaining byte budget is skipped, never truncated.
    """
    matched_labels = clean_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sample_df = materialize(
        docs.selectExpr("doc_id", "binary(ifnull(text, '')) AS text")
        .join(F.broadcast(materialize(sampled_labels)), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    skipped_hashes, remaining_bytes = [], max_bytes
    for id_hash, n_bytes in sorted(
        sample_df.select("draw", F.octet_length("text")).collect()
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
        else:
            skipped_hashes.append(id_hash)
    if skipped_hashes:
        sample_df = sample_df.filter(
            f"draw NOT IN ({', '.join(map(str, skipped_hashes))})"
        )
    table = sample_df.toArrow().sort_by("draw")
    return LabelledSample(
        table["text"].to_pylist(), table["label"].to_numpy().astype(np.float32)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minibatches(
    rng: np.random.Generator, n_rows: int, batch_size: int, steps: int
) -> Iterator[np.ndarray]:
    """Return row indices for ``steps`` minibatches, reshuffling the rows each epoch."""
    batch_size = min(batch_size, n_rows)
    epochs = -(-steps * batch_size // n_rows)
    order = np.concatenate([rng.permutation(n_rows) for _ in range(epochs)])
    return iter(order[: steps * batch_size].reshape(steps, batch_size))


class Adam:
    """Adam optimizer (Kingma and Ba 2015) with linear learning rate decay to 0 over ``steps``."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._step = 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], **row_indices: np.ndarray) -> None:
        """Update the weights in place. Gradients named in ``row_indices`` cover only those rows."""
        rate = self._rate * (1 - self._step / self._steps)
        self._step += 1
        rate *= (1 - 0.999**self._step) ** 0.5 / (1 - 0.9**self._step)
        for name, gradient in gradients.items():
            idx = row_indices.get(name, ...)
            first_moment = self._means[name][idx] = (
                0.9 * self._means[name][idx] + 0.1 * gradient
            )
            second_moment = self._squares[name][idx] = (
                0.999 * self._squares[name][idx] + 0.001 * gradient**2
            )
            self._weights[name][idx] -= (
                rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
