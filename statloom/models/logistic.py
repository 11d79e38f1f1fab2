"""Multinomial logistic regression with an elastic-net penalty.

A fit minimizes mean log loss plus ``penalty * (s * sum|w| + (1 - s) / 2 * sum(w^2))``, where ``s``
is the ``l1_share`` and ``w`` are the weights of the numeric and one-hot encoded features, with each
feature scaled to unit variance. Intercepts are not penalized.

The ``pyspark.ml`` estimator has the same objective, but cross-validating 15 parameter combinations
with it takes 76 separate fits and thousands of scans. Here each scan computes the gradients of all
fits that have not yet converged, so the whole grid search and refit take about 50 scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.sql import quoted, sql_double, sql_doubles
from statloom.models.descent import OwlqnOptimizer
from statloom.models.passes import NumericTable
from statloom.models.training import TrainingSet, class_index, most_probable_class
from statloom.models.tuning import GridScores
from statloom.operators.encoding import FeatureEncoding
from statloom.runtime import num_tasks_for_rows
from statloom.sources.store import TableStore
from statloom.sources.tables import literal_table

MAX_SCANS = 500

_BLOCK_ROWS = 1_024
_NO_FOLD = -1


@dataclass(frozen=True)
class LogisticModel:
    """A fitted multinomial logistic regression model.

    ``weights`` has one row per class: the intercept followed by the coefficients on the original
    feature scale. A class absent from the training data has an intercept of -inf.
    """

    encoding: FeatureEncoding
    classes: tuple
    weights: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class and per-class ``probability``. Features must be non-null."""
        class_indices = range(len(self.classes))
        exp_scores = [f"exp(_scores[{i}] - array_max(_scores))" for i in class_indices]
        normalizer = " + ".join(f"_odds[{i}]" for i in class_indices)
        column_exprs = {
            "_scores": map(self._linear_score, self.weights),
            "_odds": exp_scores,
            "probability": (f"_odds[{i}] / ({normalizer})" for i in class_indices),
        }
        scored_df = df.withColumns(
            {f"_{name}": self.encoding.code(name) for name in self.encoding.levels}
        )
        for name, exprs in column_exprs.items():
            scored_df = scored_df.withColumn(name, F.expr(f"array({', '.join(exprs)})"))
        predicted = most_probable_class(F.col("probability"), self.classes)
        return scored_df.select(
            *df.columns, predicted.alias("predicted"), "probability"
        )

    def save(self, store: TableStore, name: str) -> None:
        """Save the feature encoding, per-class weights and intercepts to the table ``name``."""
        widths = [count or 1 for count in self.encoding.level_counts]
        intercepts, *feature_weights, _ = np.hsplit(
            self.weights, np.cumsum([1, *widths])
        )
        weights_df = literal_table(
            store.spark,
            [
                (i, weights.tolist(), intercepts.tolist())
                for i, weights in enumerate(feature_weights)
            ],
            "position int, weights array<array<double>>, intercepts array<array<double>>",
        )
        model_df = self.encoding.to_table(store.spark).join(weights_df, "position")
        store.replace(name, model_df.withColumn("classes", F.lit(list(self.classes))))

    @classmethod
    def load(cls, store: TableStore, name: str) -> LogisticModel:
        """Load a model written by :meth:`save`."""
        model_df = store.read(name)
        rows = model_df.orderBy("position").collect()
        weights = np.hstack([rows[0].intercepts, *(row.weights for row in rows)])
        return cls(
            FeatureEncoding.from_table(model_df), tuple(rows[0].classes), weights
        )

    def _linear_score(self, weights: np.ndarray) -> str:
        """Build the SQL expression for one class's logit.

        Categorical weights are looked up by level code. Unseen levels contribute 0.
        """
        weight_iter = iter(weights)
        terms = [sql_double(next(weight_iter))]
        for name in self.encoding.features:
            if name in self.encoding.levels:
                level_weights = sql_doubles(
                    [0.0, *(next(weight_iter) for _ in self.encoding.levels[name])]
                )
                terms.append(f"{level_weights}[{quoted(f'_{name}')} + 1]")
            else:
                terms.append(f"{sql_double(next(weight_iter))} * {quoted(name)}")
        return " + ".join(terms)


def fit_logistic(
    training: TrainingSet,
    classes: Sequence,
    penalty: float,
    l1_share: float,
    max_scans: int = MAX_SCANS,
) -> LogisticModel:
    """Fit a single model on all training rows.

    Raise RuntimeError if it does not converge within ``max_scans`` scans.
    """
    problem = _LogisticProblem(training, classes)
    (weights,) = problem.solve([(penalty, l1_share, _NO_FOLD)], max_scans)
    return problem.model(weights)


def tune_logistic(
    training: TrainingSet,
    classes: Sequence,
    penalties: Sequence[float],
    l1_shares: Sequence[float],
    folds: int = 5,
    seed: int = 1,
    max_scans: int = MAX_SCANS,
) -> tuple[GridScores, LogisticModel]:
    """Cross-validate every ``penalty`` and ``l1_share`` pair, and refit the best on all rows."""
    problem = _LogisticProblem(training, classes, folds, seed)
    param_grid = list(product(penalties, l1_shares))
    fit_configs = [
        (*params, fold) for params in param_grid for fold in (*range(folds), _NO_FOLD)
    ]
    weights = problem.solve(fit_configs, max_scans)
    accuracy = dict(
        zip(
            fit_configs,
            problem.held_out_accuracy(weights, [fold for *_, fold in fit_configs]),
        )
    )
    scores = GridScores(
        "penalty double, l1_share double",
        {
            params: [accuracy[(*params, fold)] for fold in range(folds)]
            for params in param_grid
        },
    )
    return scores, problem.model(weights[fit_configs.index((*scores.best, _NO_FOLD))])


class _LogisticProblem:
    """Encoded training data for fitting multiple models with shared scans."""

    def __init__(
        self, training: TrainingSet, classes: Sequence, folds: int = 1, seed: int = 1
    ):
        train_df = training.rows.filter(F.col(training.target).isin(*classes))
        class_counts = dict(train_df.groupBy(training.target).count().collect())
        self._encoding = training.encoding
        self._classes = tuple(classes)
        self._sizes = {
            label: class_counts[label] for label in classes if label in class_counts
        }
        columns = [
            class_index(training.target, list(self._sizes)),
            training.fold(folds, seed),
            *training.encoding.with_codes(),
        ]
        repartitioned_df = train_df.repartition(
            num_tasks_for_rows(training.spark, training.size), training.key
        )
        self._table = NumericTable(repartitioned_df.select(columns), many_scans=True)
        self._design = _DesignMatrixBuilder.fit(self._table, training.encoding)

    def solve(
        self, fit_configs: Sequence[tuple[float, float, int]], max_scans: int
    ) -> np.ndarray:
        """Fit each (penalty, L1 share, held-out fold) tuple and return the standardized weights."""
        class_priors = np.array(list(self._sizes.values())) / sum(self._sizes.values())
        penalty_mask = np.arange(len(self._design.centre)) > 0
        initial_weights = np.outer(np.log(class_priors), ~penalty_mask)
        optimizers = [
            OwlqnOptimizer(
                initial_weights, p * s * penalty_mask, p * (1 - s) * penalty_mask
            )
            for p, s, _ in fit_configs
        ]
        left_out = np.array([fold for *_, fold in fit_configs])
        for _ in range(max_scans):
            active_indices = [
                i for i, optimizer in enumerate(optimizers) if not optimizer.finished
            ]
            trial_weights = np.array(
                [optimizers[i].trial for i in active_indices], dtype=np.float32
            )
            aggregate_block = partial(
                _loss_sums, self._design, trial_weights, left_out[active_indices]
            )
            for i, sums in zip(
                active_indices, self._table.total(aggregate_block, _BLOCK_ROWS)
            ):
                means = sums / max(sums[0], 1)
                optimizers[i].observe(
                    means[1], means[2:].reshape(trial_weights[0].shape)
                )
            if all(optimizer.finished for optimizer in optimizers):
                return np.array([optimizer.weights for optimizer in optimizers])
        raise RuntimeError(f"logistic fits did not converge in {max_scans} scans")

    def held_out_accuracy(
        self, weights: np.ndarray, folds: Sequence[int]
    ) -> list[float | None]:
        """Return each fit's accuracy on its held-out fold, or None if that fold is empty."""
        aggregate_block = partial(
            _correct_counts, self._design, weights, np.array(folds)
        )
        counts = self._table.total(aggregate_block, _BLOCK_ROWS)
        return [
            num_correct / num_rows if num_rows else None
            for num_correct, num_rows in counts.tolist()
        ]

    def model(self, standardized_weights: np.ndarray) -> LogisticModel:
        """Build a model, converting the standardized weights to the original feature scale."""
        unscaled_weights = standardized_weights * self._design.scale
        unscaled_weights[:, 0] -= unscaled_weights @ self._design.centre
        weights = np.zeros((len(self._classes), unscaled_weights.shape[1]))
        weights[:, 0] = -np.inf
        weights[[label in self._sizes for label in self._classes]] = unscaled_weights
        return LogisticModel(self._encoding, self._classes, weights)


@dataclass(frozen=True)
class _DesignMatrixBuilder:
    """Builds a standardized design matrix, with intercept, from (label, fold, features...) rows."""

    level_counts: tuple[int | None, ...]
    centre: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0

    @classmethod
    def fit(
        cls, table: NumericTable, encoding: FeatureEncoding
    ) -> _DesignMatrixBuilder:
        level_counts = encoding.level_counts
        raw_design = cls(level_counts)
        num_rows, *sums = table.total(
            lambda block: raw_design.matrix(block).sum(axis=0), _BLOCK_ROWS
        )
        centred_design = cls(level_counts, np.array([0.0, *sums]) / num_rows)
        sum_squares = table.total(
            lambda block: (centred_design.matrix(block) ** 2).sum(axis=0), _BLOCK_ROWS
        )
        stddev = np.sqrt(sum_squares / num_rows)
        is_constant = stddev <= 1e-12 * np.abs(centred_design.centre)
        return cls(
            level_counts,
            centred_design.centre,
            1 / np.where(is_constant, np.inf, stddev),
        )

    def matrix(self, block: np.ndarray) -> np.ndarray:
        columns = [
            values if count is None else values == np.arange(count)[:, None]
            for values, count in zip(block.T[2:], self.level_counts)
        ]
        x = np.vstack([np.ones(len(block)), *columns]).T
        x -= self.centre
        x *= self.scale
        return x


def _class_scores(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute logits of shape (fits, classes, rows) with a single matrix multiplication."""
    return (weights.reshape(-1, x.shape[1]) @ x.T).reshape(*weights.shape[:2], len(x))


def _loss_sums(
    design: _DesignMatrixBuilder,
    weights: np.ndarray,
    left_out: np.ndarray,
    block: np.ndarray,
) -> np.ndarray:
    """Return each fit's row count, log loss and gradient, summed over its training rows."""
    x = design.matrix(block).astype(np.float32)
    labels = block[:, 0].astype(int)
    row_indices = np.arange(len(block))
    train_mask = (block[:, 1] != left_out[:, None]).astype(np.float32)
    logits = _class_scores(weights, x)
    logits -= logits.max(axis=1, keepdims=True)
    true_class_logits = logits[:, labels, row_indices]
    # Clip to avoid subnormal floats, which do not affect the result but are very slow to multiply.
    probs = np.exp(np.maximum(logits, -30, out=logits), out=logits)
    normalizers = probs.sum(axis=1)
    loss = ((np.log(normalizers) - true_class_logits) * train_mask).sum(
        axis=1, dtype=float
    )
    probs *= (train_mask / normalizers)[:, None]
    probs[:, labels, row_indices] -= train_mask
    gradient = (probs.reshape(-1, len(x)) @ x).reshape(len(weights), -1)
    return np.column_stack([train_mask.sum(axis=1), loss, gradient])


def _correct_counts(
    design: _DesignMatrixBuilder,
    weights: np.ndarray,
    left_out: np.ndarray,
    block: np.ndarray,
) -> np.ndarray:
    """Count the correct predictions and total rows in each fit's held-out fold."""
    held_out_mask = block[:, 1] == left_out[:, None]
    predicted = _class_scores(weights, design.matrix(block)).argmax(axis=1)
    return np.column_stack(
        [(held_out_mask & (predicted == block[:, 0])).sum(1), held_out_mask.sum(1)]
    )
