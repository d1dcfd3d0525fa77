"""A linear-chain conditional random field (CRF) with binary tags, 0 and 1.

Chains are batched by concatenating their items, with ``is_start`` marking where each one begins.
An item's emission score is the sum of its feature weights and scores tag 1 relative to tag 0.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Score clipping bound: large enough to saturate the tag probability, but small enough that
# multiplying a few such odds does not overflow.
_CERTAIN_SCORE = 100.0


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF with one weight per feature and a 2x2 matrix of transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        item_indices: np.ndarray,
        is_start: np.ndarray,
        tags: np.ndarray,
        prior: np.ndarray,
        penalty: float,
        steps: int = 50,
    ) -> "ChainModel":
        """Maximise the regularised likelihood of ``tags`` with up to ``steps`` L-BFGS iterations.

        Item ``item_indices[i]`` has feature ``features[i]``. An L2 ``penalty`` shrinks the weights
        towards ``prior``, so empty training data yields the prior weights.
        """
        if len(tags) == 0:
            return cls(prior, np.zeros((2, 2)))
        tags, same_chain = tags.astype(np.int64), ~is_start[1:]
        observed_transitions = np.bincount(
            (2 * tags[:-1] + tags[1:])[same_chain], minlength=4
        )
        observed = np.concatenate(
            [
                np.bincount(features, tags[item_indices], len(prior)),
                observed_transitions,
            ]
        )
        prior_mean = np.concatenate([prior, np.zeros(4)])
        # Precondition by scaling down frequent features, where the objective has higher curvature.
        frequencies = np.append(
            np.bincount(features, minlength=len(prior)), [len(tags)] * 4
        )
        scale = (1 + frequencies / 100) ** -0.5

        def build_model(params: np.ndarray) -> "ChainModel":
            coefficients = prior_mean + scale * params
            return cls(coefficients[:-4], coefficients[-4:].reshape(2, 2))

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            model, delta = build_model(params), scale * params
            scores = np.bincount(item_indices, model.weights[features], len(tags))
            log_partition, marginals, expected_transitions = model._expectations(
                scores, is_start
            )
            expected = np.append(
                np.bincount(features, marginals[item_indices], len(prior)),
                expected_transitions,
            )
            value = (
                log_partition
                - (observed * (prior_mean + delta)).sum()
                + penalty / 2 * (delta**2).sum()
            )
            return value, scale * (expected - observed + penalty * delta)

        return build_model(minimize(loss, np.zeros(len(prior_mean)), steps))

    def marginals(self, scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compute the probability of tag 1 for each item using the forward-backward algorithm."""
        potentials = np.where(is_start, 1.0, np.exp(self.transitions)[:, :, None])
        potentials[:, 1] *= np.exp(np.clip(scores, -_CERTAIN_SCORE, _CERTAIN_SCORE))
        odds = np.multiply(
            *_forward_backward_messages(potentials, _SUM_PRODUCT_SEMIRING)
        )
        return odds / (1 + odds)

    def viterbi(self, scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Decode the most likely tag sequence for each chain, breaking ties in favour of tag 0."""
        log_potentials = self._steps(scores, is_start)
        forward = _forward_scan(log_potentials, _VITERBI_SEMIRING)
        backpointers = (
            forward[:-1] + log_potentials[1, :, 1:] > log_potentials[0, :, 1:]
        ).T.tolist()
        tags = (forward[-1:] > 0).tolist()
        for previous_tags in reversed(backpointers):
            tags.append(previous_tags[tags[-1]])
        return np.array(tags[::-1], bool)

    def _steps(self, scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return log potentials: ``[i, j, t]`` scores tag ``j`` at item ``t`` after tag ``i``."""
        log_potentials = self.transitions[:, :, None] * ~is_start
        log_potentials[:, 1] += scores
        return log_potentials

    def _expectations(
        self, scores: np.ndarray, is_start: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, the marginals and the expected transition counts."""
        log_potentials = self._steps(scores, is_start)
        forward, backward = _forward_backward_messages(log_potentials, _LOG_SEMIRING)
        marginals = sigmoid(forward + backward)
        from_zero = log_potentials[0, :, 1:]
        from_one = forward[:-1] + log_potentials[1, :, 1:]
        log_partition = _log_add_exp(from_zero[0], from_one[0]).sum() + np.logaddexp(
            0, forward[-1]
        )
        next_tag_probs = np.stack([1 - marginals[1:], marginals[1:]]) * ~is_start[1:]
        counts_from_one = (next_tag_probs * sigmoid(from_one - from_zero)).sum(axis=1)
        return (
            log_partition,
            marginals,
            np.stack([next_tag_probs.sum(axis=1) - counts_from_one, counts_from_one]),
        )


def chain_start_flags(offsets: np.ndarray) -> np.ndarray:
    """Convert chain offsets to a boolean mask marking the first item of each chain."""
    is_start = np.zeros(offsets[-1] + 1, bool)
    is_start[offsets] = True
    return is_start[:-1]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def _log_add_exp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` from vectorised operations, which is several times faster."""
    return np.maximum(left, right) + np.log(
        1 + np.exp(-np.minimum(np.abs(left - right), 50))
    )


class _Semiring(NamedTuple):
    """Operations to combine weights across paths, accumulate them along a path and normalise."""

    add: Callable[[np.ndarray, np.ndarray], np.ndarray]
    times: np.ufunc
    over: np.ufunc


_VITERBI_SEMIRING = _Semiring(np.maximum, np.add, np.subtract)
_LOG_SEMIRING = _Semiring(_log_add_exp, np.add, np.subtract)
_SUM_PRODUCT_SEMIRING = _Semiring(np.add, np.multiply, np.divide)


def _forward_backward_messages(
    steps: np.ndarray, semiring: _Semiring
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward messages for tag 1 relative to tag 0."""
    backward = np.full(steps.shape[2], float(semiring.times.identity))
    backward[:-1] = _forward_scan(steps.transpose(1, 0, 2)[:, :, :0:-1], semiring)[::-1]
    return _forward_scan(steps, semiring), backward


def _forward_scan(steps: np.ndarray, semiring: _Semiring) -> np.ndarray:
    """Compute the forward message for tag 1 relative to tag 0 after each step.

    This prefix scan multiplies adjacent step matrices and recurses on the half-length chain.
    The result is exact and takes O(log n) array operations for a chain of length n.
    """
    add, multiply, divide = semiring
    num_steps = steps.shape[2]
    messages = np.empty(num_steps)
    incoming = np.full((num_steps + 1) // 2, float(multiply.identity))
    if num_steps > 1:
        left = steps[:, :, : num_steps - 1 : 2]
        right = steps[:, :, 1::2]
        pair_products = add(
            multiply(left[:, :1], right[:1]), multiply(left[:, 1:], right[1:])
        )
        messages[1::2] = _forward_scan(
            divide(pair_products, pair_products[0, 0]), semiring
        )
        incoming[1:] = messages[1 : num_steps - 1 : 2]
    unnormalized = add(steps[0, :, ::2], multiply(incoming, steps[1, :, ::2]))
    messages[::2] = divide(unnormalized[1], unnormalized[0])
    return messages


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise ``loss`` using L-BFGS with a backtracking line search.

    ``loss`` must be strictly convex and return its value and gradient.
    """
    value, gradient = loss(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    inv_hessian_scale = 1 / max(np.abs(gradient).max(), 1)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append((param_delta * direction).sum() / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= inv_hessian_scale
        for param_delta, grad_delta, curvature in history:
            direction += (
                alphas.pop() - (grad_delta * direction).sum() / curvature
            ) * param_delta

        while (expected_decrease := -(gradient * direction).sum()) > 1e-5 * (
            1 + abs(value)
        ):
            new_value, new_gradient = loss(params + direction)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        grad_delta = new_gradient - gradient
        history.append((direction, grad_delta, (direction * grad_delta).sum()))
        inv_hessian_scale = history[-1][2] / (grad_delta**2).sum()
        params = params + direction
        value = new_value
        gradient = new_gradient
    return params
