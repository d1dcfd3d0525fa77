"""Pool token-level marginal probabilities into one score per document.

The amount of evidence required is learned: a single tagged word is enough if harmless texts never
contain one, but not if they occasionally do.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm import ragged
from tillroll.llm.crf import sigmoid, minimize

TOP_K_TOKENS = 3

_UNTAGGED_LOG_ODDS = -6.0
# The density feature is 0.5 when one in this many tokens is tagged.
_DENSITY_TOKENS = 100


def pool_marginals(marginals: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return one feature row per text: its top-k marginals and a tag density, all in [0, 1].

    The density sums squared marginals so that small values do not accumulate in long, clean texts.
    """
    text_indices = ragged.sizes_to_parent_indices(token_counts)
    remaining = marginals.copy()
    top_k = np.zeros((TOP_K_TOKENS, len(token_counts)))
    for maxima in top_k:
        np.maximum.at(maxima, text_indices, remaining)
        max_indices = np.flatnonzero(remaining == maxima[text_indices])
        remaining[
            max_indices[ragged.find_run_offsets(text_indices[max_indices])[:-1]]
        ] = 0
    sum_squares = np.bincount(text_indices, marginals**2, len(token_counts))
    return np.column_stack(
        [
            *top_k,
            sum_squares / (sum_squares + np.maximum(token_counts, 1) / _DENSITY_TOKENS),
        ]
    )


@dataclass(frozen=True)
class Pooling:
    """Logistic regression on ``pool_marginals``. The default weights use only the top marginal."""

    weights: tuple[float, ...] = (-2 * _UNTAGGED_LOG_ODDS, *[0.0] * TOP_K_TOKENS)

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 0.03
    ) -> "Pooling":
        """Fit by maximum likelihood, with an L2 ``penalty`` on deviation from the defaults."""
        prior = np.array(cls().weights)
        features = features.reshape(-1, len(prior))

        def compute_loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = _UNTAGGED_LOG_ODDS + features @ (prior + delta)
            loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
            gradient = (sigmoid(log_odds) - labels) @ features
            return loss + penalty / 2 * (delta**2).sum(), gradient + penalty * delta

        return cls(
            tuple(
                prior
                + minimize(compute_loss_and_gradient, np.zeros(len(prior)), steps=200)
            )
        )

    def scores(self, marginals: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return one score per text. Texts with no tokens score 0."""
        evidence = (pool_marginals(marginals, token_counts) * self.weights).sum(axis=1)
        return sigmoid(_UNTAGGED_LOG_ODDS + evidence) * (token_counts > 0)
