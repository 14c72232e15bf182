"""A binary linear-chain conditional random field (CRF), vectorised across sequences."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from roadlake.errors import ConvergenceError
from roadlake.llm.arrays import lengths_to_offsets

# Stop when the relative loss decrease over ten iterations is below this; fail after MAX_ITERATIONS.
CONVERGENCE_TOLERANCE = 1e-4
MAX_ITERATIONS = 5000
LBFGS_HISTORY_SIZE = 30


class LinearChainCRF(NamedTuple):
    """Parameters of a binary linear-chain CRF.

    Label 1 has emission score ``features @ weights``. Adjacent labels a, b have transition score
    ``transitions[a, b]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position of concatenated sequences."""
        scores = features @ self.weights
        forward, backward = _forward_backward(scores, lengths, self.transitions)
        return _sigmoid(forward + backward - scores)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def _forward_pass(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log odds of label 1 at each position, given the scores up to and including it."""
    (t00, t01), (t10, t11) = transitions
    log_odds = scores.copy()
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=1))
    )
    for step, n_active in enumerate(active_counts, 1):
        positions = starts[:n_active] + step
        previous = log_odds[positions - 1]
        message_1 = _softplus(previous + (t11 - t01))
        message_0 = _softplus(previous + (t10 - t00))
        log_odds[positions] += message_1 - message_0 + (t01 - t00)
    return log_odds


def _forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward log odds. Both include the position's emission score."""
    backward = _forward_pass(scores[::-1], lengths[::-1], transitions.T)[::-1]
    return _forward_pass(scores, lengths, transitions), backward


def log_loss(
    crf: LinearChainCRF, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> tuple[float, LinearChainCRF]:
    """Return the negative log likelihood of the label sequences and its gradient."""
    scores = features @ crf.weights
    transitions = crf.transitions
    forward, backward = _forward_backward(scores, lengths, transitions)
    last_positions = lengths_to_offsets(lengths)[1:][lengths > 0] - 1
    left = np.delete(np.arange(len(scores)), last_positions)
    observed_counts = np.bincount(
        2 * labels[left] + labels[left + 1], minlength=4
    ).reshape(2, 2)

    # Log partition function: accumulate the log weight of ending in label 0 edge by edge, then
    # add the softplus of the final log odds to account for ending in label 1.
    edge_terms = transitions[0, 0] + _softplus(
        forward[left] + (transitions[1, 0] - transitions[0, 0])
    )
    log_partition = edge_terms.sum() + _softplus(forward[last_positions]).sum()
    loss = log_partition - scores @ labels - (observed_counts * transitions).sum()

    marginals = _sigmoid(forward + backward - scores)
    expected_counts = np.empty((2, 2))
    for label, probs in enumerate((1 - marginals[left + 1], marginals[left + 1])):
        count_from_1 = probs @ _sigmoid(
            forward[left] + (transitions[1] - transitions[0])[label]
        )
        expected_counts[:, label] = probs.sum() - count_from_1, count_from_1
    return loss, LinearChainCRF(
        (marginals - labels) @ features, expected_counts - observed_counts
    )


def minimise(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    (loss, gradient), history, losses = objective(params), [], []
    for _ in range(MAX_ITERATIONS):
        losses.append(loss)
        converged = (
            len(losses) > 10 and losses[-11] - loss <= CONVERGENCE_TOLERANCE * loss
        )
        if converged or np.abs(gradient).max() < 1e-8:
            return params
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient, gradient * np.linalg.norm(gradient))
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 0:
            history = [
                *history[1 - LBFGS_HISTORY_SIZE :],
                (direction, trial[1] - gradient),
            ]
        params, (loss, gradient) = params + direction, trial
    raise ConvergenceError(f"the fit did not settle in {MAX_ITERATIONS} steps")


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    l2_penalty: float,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood, with L2 regularisation towards ``prior``."""

    def build_crf(delta: np.ndarray) -> LinearChainCRF:
        weights = delta[:-4]
        transitions = delta[-4:].reshape(2, 2)
        return LinearChainCRF(prior.weights + weights, prior.transitions + transitions)

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(build_crf(delta), features, lengths, labels)
        return (
            loss + l2_penalty * (delta @ delta) / 2,
            np.append(*gradient) + l2_penalty * delta,
        )

    return build_crf(minimise(objective, np.zeros(len(prior.weights) + 4)))
