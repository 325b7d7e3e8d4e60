"""A linear-chain conditional random field (CRF) with two labels, good and bad.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Chains are processed in batches:
item features are stacked in one matrix, and ``lengths`` gives the number of rows in each chain.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    A label sequence's score is the weighted feature sum of its good items, plus ``stickiness`` for each pair
    of equal adjacent labels. Each item uses its own features and those of the previous and next items, each
    with a bias term. Neighbour bias terms are zero at chain boundaries, so the model can represent any start,
    end and transition scores.
    """

    weights: tuple[float, ...]
    stickiness: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is good, given its whole chain."""
        weights = np.reshape(self.weights, (3, -1))
        item_scores, prev_scores, next_scores = (
            np.einsum("ij,j->i", features, w[:-1]) + w[-1] for w in weights
        )
        emissions = (
            item_scores + _lag(prev_scores, lengths) + _lead(next_scores, lengths)
        )
        forward, backward = _forward_backward(emissions, lengths, self.stickiness)
        return _sigmoid(forward + backward - emissions)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> ChainCrf:
        """Fit the MAP estimate under a Gaussian prior (L2 penalty). With no training data, every marginal is 0.5."""
        inputs = add_neighbour_features(features, lengths)
        chain_ends = np.cumsum(lengths) - 1
        pair_starts = np.delete(np.arange(len(labels)), chain_ends)
        n_equal = np.count_nonzero(labels[pair_starts] == labels[pair_starts + 1])

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = inputs @ parameters[:-1]
            transition = parameters[-1]
            forward, backward = _forward_backward(emissions, lengths, transition)
            left = forward[pair_starts]
            right = backward[pair_starts + 1]
            log_partition = (
                np.logaddexp(left, transition).sum()
                + np.logaddexp(forward[chain_ends], 0).sum()
            )
            loss = log_partition - emissions[labels].sum() - transition * n_equal
            expected_equal = _sigmoid(
                transition + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
            ).sum()
            gradient = np.append(
                (_sigmoid(forward + backward - emissions) - labels) @ inputs,
                expected_equal - n_equal,
            )
            return (
                loss + penalty * (parameters @ parameters) / 2,
                gradient + penalty * parameters,
            )

        *weights, transition = _minimize_lbfgs(
            loss_and_gradient, np.zeros(inputs.shape[1] + 1)
        ).tolist()
        return cls(tuple(weights), transition)


def add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append a bias term, then the previous and next items' features and bias, zero-padded at chain boundaries."""
    with_bias = np.column_stack([features, np.ones(len(features))])
    return np.hstack([with_bias, _lag(with_bias, lengths), _lead(with_bias, lengths)])


def _lag(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, 1, axis=0)
    shifted[np.cumsum(lengths) - lengths] = 0
    return shifted


def _lead(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return _lag(values[::-1], lengths[::-1])[::-1]


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transition: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward (chain prefix) and backward (chain suffix) log odds of being good.

    The backward pass is a forward pass over the reversed chains. Each step is vectorized across all chains.
    """
    log_odds = np.append(emissions, emissions[::-1])
    lengths = np.append(lengths, lengths[::-1])
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths)]
    n_active_chains = len(lengths) - np.cumsum(np.bincount(lengths))
    for step in range(1, len(n_active_chains) - 1):
        indices = starts[: n_active_chains[step]] + step
        previous = log_odds[indices - 1]
        log_odds[indices] += np.logaddexp(previous + transition, 0) - np.logaddexp(
            previous, transition
        )
    return log_odds[: len(emissions)], log_odds[len(emissions) :][::-1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_lbfgs(
    objective: Callable,
    point: np.ndarray,
    max_steps: int = 150,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a strictly convex objective, which returns (value, gradient), using L-BFGS with backtracking."""
    value, gradient = objective(point)
    history = deque(maxlen=20)
    for _ in range(max_steps):
        if np.linalg.norm(gradient) < tolerance:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        point = point + step
        if value - trial[0] <= tolerance * value:
            break
        history.append((step, trial[1] - gradient))
        value, gradient = trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
