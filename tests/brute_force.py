"""Brute-force reference implementations for validating the distributed statistics."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tests.support import student_t_p_value


def digest(key: int) -> str:
    """Return the hash that assigns a row to a data split."""
    return hashlib.md5(f"1:{key}".encode()).hexdigest()


class LeastSquares:
    """Ordinary least squares regression, solved from the full design matrix."""

    def __init__(self, rows: pd.DataFrame, target: str, predictors: Sequence[str]):
        self.rows = rows.dropna(subset=[target, *predictors])
        self.predictors = predictors
        design = self.design(self.rows)
        x = design.to_numpy()
        y = self.rows[target].to_numpy()
        norms = np.linalg.norm(x, axis=0)
        x_pinv = np.linalg.pinv(x / norms) / norms[:, None]
        self.terms = list(design.columns)
        self.n, self.freedom = len(y), len(y) - len(self.terms)
        self.estimates = x_pinv @ y
        self.residuals = y - x @ self.estimates
        self.ss_error, self.ss_total = self.residuals @ self.residuals, y.var() * self.n
        self.std_errors = np.sqrt(
            (x_pinv**2).sum(axis=1) * self.ss_error / self.freedom
        )
        self.adj_r2 = 1 - self.ss_error / self.ss_total * (self.n - 1) / self.freedom

    def design(self, rows: pd.DataFrame) -> pd.DataFrame:
        columns = {"intercept": np.ones(len(rows))}
        for name in self.predictors:
            if self.rows[name].dtype == object:
                for level in sorted(set(self.rows[name]))[1:]:
                    columns[f"{name}={level}"] = rows[name] == level
            else:
                columns[name] = rows[name]
        return pd.DataFrame(columns).astype(float)

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self.design(rows).to_numpy() @ self.estimates

    def inference(self) -> list[tuple]:
        """Return (term, estimate, standard error, t-statistic, rounded p-value) for each term."""
        return [
            (
                term,
                coef,
                se,
                coef / se,
                round(student_t_p_value(coef / se, self.freedom), 4),
            )
            for term, coef, se in zip(self.terms, self.estimates, self.std_errors)
        ]

    def statistics(self) -> tuple:
        """Return the ANOVA statistics, followed by the five-number summary of the residuals."""
        ss_model = self.ss_total - self.ss_error
        mse = self.ss_error / self.freedom
        model_dof = len(self.terms) - 1
        return (
            *(
                self.n,
                model_dof,
                ss_model,
                self.ss_error,
                ss_model / self.ss_total,
                self.adj_r2,
            ),
            *(mse**0.5, ss_model / model_dof / mse),
            *np.percentile(self.residuals, [0, 25, 50, 75, 100]),
        )


def best_split(
    column: pd.Series, targets: np.ndarray, min_rows: int
) -> tuple[float, np.ndarray]:
    """Return the squared-error reduction and left-child mask of the best split on ``column``.

    ``targets`` has one column for regression, or one-hot encoded classes for Gini impurity.
    """
    x = _encode_predictor(column, targets)
    order = np.argsort(x, kind="stable")
    cumsum = np.cumsum((targets - targets.mean(axis=0))[order], axis=0)[:-1]
    n_left = np.arange(1, len(x))
    valid = (np.diff(x[order]) > 0) & (np.minimum(n_left, len(x) - n_left) >= min_rows)
    gains = np.append(
        (cumsum**2).sum(axis=1) * len(x) / n_left / (len(x) - n_left) * valid, 0.0
    )
    return gains.max(), x <= x[order][gains.argmax()]


def gini_importances(
    features: pd.DataFrame, labels: pd.Series, depth: int, min_rows: int
) -> dict:
    """Return normalized Gini importances from a greedy tree that evaluates every threshold."""
    total_gains = dict.fromkeys(features.columns, 0.0)
    stack = [(features, pd.get_dummies(labels).to_numpy(dtype=float), depth)]
    while stack:
        rows, targets, levels_left = stack.pop()
        splits = {name: best_split(rows[name], targets, min_rows) for name in rows}
        best_feature = max(splits, key=lambda name: splits[name][0])
        gain, left = splits[best_feature]
        if gain > 1e-9:
            total_gains[best_feature] += gain
            if levels_left > 1:
                stack += [
                    (rows[mask], targets[mask], levels_left - 1)
                    for mask in (left, ~left)
                ]
    return {
        name: gain / sum(total_gains.values()) for name, gain in total_gains.items()
    }


def logistic_predictions(
    train: pd.DataFrame,
    labels: pd.Series,
    test: pd.DataFrame,
    penalty: float,
    l1_ratio: float,
) -> np.ndarray:
    """Predict classes for ``test`` with elastic-net logistic regression, fitted by FISTA."""
    design = pd.get_dummies(train).astype(float)

    def standardize(rows: pd.DataFrame) -> np.ndarray:
        encoded = (
            pd.get_dummies(rows)
            .reindex(columns=design.columns, fill_value=0)
            .astype(float)
        )
        return np.c_[np.ones(len(rows)), (encoded - design.mean()) / design.std(ddof=0)]

    x = standardize(train)
    targets = pd.get_dummies(labels)
    y = targets.to_numpy(float)
    penalties = penalty * (np.arange(x.shape[1]) > 0)[:, None]
    step = 2 * len(x) / np.linalg.norm(x, 2) ** 2
    weights = lookahead = np.zeros((x.shape[1], y.shape[1]))
    for i in range(600):
        odds = np.exp(x @ lookahead)
        updated = lookahead - step * x.T @ (
            odds / odds.sum(axis=1, keepdims=True) - y
        ) / len(x)
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step * l1_ratio * penalties, 0
        )
        updated /= 1 + step * (1 - l1_ratio) * penalties
        weights, lookahead = updated, updated + i / (i + 3) * (updated - weights)
    return targets.columns[(standardize(test) @ weights).argmax(axis=1)].to_numpy()


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of points."""
    columns = zip(np.asarray(a).T, np.asarray(b).T)
    return np.sqrt(sum(np.subtract.outer(x, y) ** 2 for x, y in columns))


def mean_silhouette(distances: np.ndarray, clusters: np.ndarray) -> float:
    """Return the mean silhouette coefficient from a pairwise distance matrix."""
    membership = np.eye(clusters.max() + 1)[clusters]
    sizes = membership.sum(axis=0)
    distance_sums = distances @ membership
    intra = (distance_sums * membership).sum(axis=1) / np.maximum(
        sizes[clusters] - 1, 1
    )
    inter = np.where(membership == 1, np.inf, distance_sums / sizes).min(axis=1)
    return np.mean((sizes[clusters] > 1) * (inter - intra) / np.maximum(intra, inter))


def optimal_wss_1d(values: np.ndarray, max_k: int) -> list[float]:
    """Return the optimal 1-D k-means cost for k = 1 to ``max_k``, using dynamic programming."""
    x = np.sort(values - values.mean())
    sums = np.append(0, np.cumsum(x))
    sq_sums = np.append(0, np.cumsum(x * x))
    min_wss = np.full((max_k + 1, len(x) + 1), np.inf)
    min_wss[:, 0] = 0
    for end in range(1, len(x) + 1):
        cost = (
            sq_sums[end]
            - sq_sums[:end]
            - (sums[end] - sums[:end]) ** 2 / (end - np.arange(end))
        )
        min_wss[1:, end] = (min_wss[:-1, :end] + cost).min(axis=1)
    return min_wss[1:, -1].tolist()


def _encode_predictor(column: pd.Series, targets: np.ndarray) -> np.ndarray:
    """Convert to floats, encoding categories by their target means' first principal component."""
    if column.dtype != object:
        return column.to_numpy(dtype=float)
    means = (
        pd.DataFrame(targets).groupby(column.to_numpy()).transform("mean").to_numpy()
    )
    component = np.linalg.eigh(np.atleast_2d(np.cov(means.T, bias=True))).eigenvectors[
        :, -1
    ]
    return (means * component).sum(axis=1)
