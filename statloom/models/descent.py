"""OWL-QN optimizer that updates a regularized model's weights between training data scans."""

from __future__ import annotations

from collections import deque

import numpy as np

# Stop when the total relative improvement over the last _PATIENCE steps falls below this value.
TOLERANCE = 3e-4
_PATIENCE = 3

_HISTORY_SIZE = 10
_ROUNDING_TOLERANCE = 1e-7


class OwlqnOptimizer:
    """Orthant-wise quasi-Newton optimizer (Andrew and Gao 2007) with L1 and L2 regularization.

    The caller evaluates the loss at ``trial`` and passes it to :meth:`observe`, so evaluations for
    many optimizers can be batched. ``weights`` holds the best solution so far.
    """

    def __init__(self, start: np.ndarray, l1: np.ndarray, l2: np.ndarray):
        self.weights = self.trial = start
        self.finished = False
        self._l1, self._l2 = l1, l2
        self._gradient = np.zeros_like(start)
        self._objectives: list[float] = []
        self._steps: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)

    def observe(self, loss: float, gradient: np.ndarray) -> None:
        """Compute the next trial point from the unregularized loss and gradient at ``trial``."""
        point = self.trial
        objective = loss + np.sum(self._l1 * np.abs(point) + self._l2 * point**2 / 2)
        if self._objectives and objective >= self._objectives[-1]:
            self.finished = objective - self._objectives[-1] < _ROUNDING_TOLERANCE
            self.trial = self.weights + (point - self.weights) / 4
            return
        gradient = gradient + self._l2 * point
        self._steps.append((point - self.weights, gradient - self._gradient))
        self.weights, self._gradient = point, gradient
        self._objectives.append(objective)
        if len(self._objectives) > _PATIENCE:
            improvement = self._objectives[-1 - _PATIENCE] - objective
            self.finished = improvement < max(
                TOLERANCE * objective, _ROUNDING_TOLERANCE
            )

        # A zero weight changes only if its gradient magnitude exceeds the L1 penalty. The orthant
        # projection prevents L1-penalized weights from changing sign within a step.
        soft_thresholded = np.sign(gradient) * np.maximum(
            np.abs(gradient) - self._l1, 0
        )
        pseudo_grad = np.where(
            point == 0, soft_thresholded, gradient + self._l1 * np.sign(point)
        )
        orthant = np.where(point == 0, -np.sign(pseudo_grad), np.sign(point))
        trial = point - self._newton_step(pseudo_grad)
        self.trial = np.where((self._l1 > 0) & (trial * orthant <= 0), 0.0, trial)

    def _newton_step(self, pseudo_grad: np.ndarray) -> np.ndarray:
        """Apply the L-BFGS inverse Hessian estimate for the active weights to ``pseudo_grad``."""
        active = pseudo_grad != 0
        history = [
            (step * active, grad_diff * active) for step, grad_diff in self._steps
        ]
        history = [
            (s, y, curvature) for s, y in history if (curvature := np.vdot(s, y)) > 0
        ]
        direction, alphas = pseudo_grad.copy(), []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(np.vdot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        if history:
            _, grad_diff, curvature = history[-1]
            direction *= curvature / np.vdot(grad_diff, grad_diff)
        for step, grad_diff, curvature in history:
            direction += (
                alphas.pop() - np.vdot(grad_diff, direction) / curvature
            ) * step
        return direction
