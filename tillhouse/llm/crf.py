"""A binary linear-chain conditional random field (CRF), vectorized over a batch of sequences.

The score of a label sequence is ``features @ weights`` for each item labelled 1, plus ``coupling`` for each adjacent
pair with the same label. With only two labels, each forward and backward message is a single log-odds value.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import RaggedArray, run_start_mask


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    coupling: float

    def marginals(self, sequences: RaggedArray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        unary, forward, backward = self._messages(sequences)
        return _sigmoid(forward + backward - unary)

    def loss(
        self, sequences: RaggedArray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to ``[*weights, coupling]``."""
        unary, forward, backward = self._messages(sequences)
        has_next = ~np.roll(run_start_mask(sequences.row_numbers), -1)
        pair_starts = np.flatnonzero(has_next)
        agreements = np.sum(labels[pair_starts] == labels[pair_starts + 1])
        log_partition = np.logaddexp(forward, self.coupling * has_next).sum()

        left = forward[pair_starts]
        right = backward[pair_starts + 1]
        expected_agreements = _sigmoid(
            self.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        ).sum()
        weight_gradient = (
            _sigmoid(forward + backward - unary) - labels
        ) @ sequences.values
        nll = log_partition - unary @ labels - self.coupling * agreements
        return nll, np.append(weight_gradient, expected_agreements - agreements)

    def _messages(
        self, sequences: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's unary, forward and backward log-odds. Both messages include the item's unary term."""
        unary = sequences.values @ self.weights
        forward, backward = unary.copy(), unary.copy()
        first_indices = sequences.offsets[:-1]
        last_indices = sequences.offsets[1:] - 1
        for step in range(1, sequences.lengths.max(initial=0)):
            is_active = first_indices + step <= last_indices
            first_indices = first_indices[is_active]
            last_indices = last_indices[is_active]
            forward[first_indices + step] += self._passed_on(
                forward[first_indices + step - 1]
            )
            backward[last_indices - step] += self._passed_on(
                backward[last_indices - step + 1]
            )
        return unary, forward, backward

    def _passed_on(self, log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + self.coupling, 0) - np.logaddexp(
            log_odds, self.coupling
        )


def fit_crf(
    sequences: RaggedArray,
    labels: np.ndarray,
    l2_penalty: float = 2.0,
    max_iter: int = 100,
) -> LinearChainCRF:
    """Fit a CRF by minimizing the negative log-likelihood plus ``l2_penalty / 2`` times the squared parameter norm."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = LinearChainCRF(params[:-1], params[-1]).loss(sequences, labels)
        return nll + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    fitted_params = _minimize_lbfgs(
        objective, np.zeros(sequences.values.shape[1] + 1), max_iter
    )
    return LinearChainCRF(fitted_params[:-1], float(fitted_params[-1]))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        direction = -_lbfgs_direction(gradient, history)
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        if value - trial[0] <= 1e-6 * value:
            break
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
