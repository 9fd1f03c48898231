"""A linear-chain conditional random field over categorical features (Lafferty et al., 2001).

Sequences are concatenated into flat arrays. Each feature template assigns one integer value to
every token, and each sequence starts with an implicit previous tag of 0.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from shelfcast.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class ChainCrf:
    """CRF weights: (tag, value) emissions per template and (previous tag, tag) transitions."""

    emissions: tuple[np.ndarray, ...]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        n_values: int,
        tags: np.ndarray,
        n_tags: int,
        lengths: np.ndarray,
        n_steps: int,
        penalty: float = 0.1,
    ) -> "ChainCrf":
        """Maximize the L2-regularized conditional log-likelihood in ``n_steps`` full-batch steps.

        Uses Rprop: each weight's step size grows while its gradient keeps the same sign, which
        suits features whose counts differ by orders of magnitude.
        """
        is_first = _first_token_mask(lengths)
        one_hot_tags = np.eye(n_tags)[tags].T
        observed_transitions = (
            np.eye(n_tags)[np.where(is_first, 0, np.roll(tags, 1))].T @ one_hot_tags.T
        )
        n_emissions = len(features) * n_tags * n_values

        def build_model(weights: np.ndarray) -> "ChainCrf":
            emissions, transitions = np.split(weights.astype(np.float32), [n_emissions])
            tables = tuple(emissions.reshape(-1, n_tags, n_values))
            return cls(tables, transitions.reshape(n_tags, n_tags))

        weights = np.zeros(n_emissions + n_tags**2)
        step_sizes = np.full_like(weights, 0.05)
        prev_sign = np.zeros_like(weights)
        for _ in range(n_steps):
            model = build_model(weights)
            marginals, expected_transitions = model.expectations(features, lengths)
            residuals = one_hot_tags - marginals
            emission_grads = [
                np.bincount(values, row, n_values)
                for values in features
                for row in residuals
            ]
            gradient = np.concatenate(
                [
                    *emission_grads,
                    (observed_transitions - expected_transitions).reshape(-1),
                ]
            )
            sign = np.sign(gradient - penalty * weights)
            sign_flipped = sign * prev_sign < 0
            same_sign = sign * prev_sign > 0
            step_sizes = np.minimum(
                step_sizes * np.select([sign_flipped, same_sign], [0.5, 1.2], 1.0), 0.5
            )
            prev_sign = np.where(sign_flipped, 0.0, sign)
            weights += step_sizes * prev_sign
        return build_model(weights)

    def expectations(
        self, features: Iterable[np.ndarray], lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with forward-backward."""
        scores = self._scores(features).astype(np.float64)
        is_first = _first_token_mask(lengths)
        potentials = np.exp(self.transitions)[:, :, None] * np.exp(
            scores - scores.max(axis=0)
        )
        potentials[:, :, is_first] = potentials[:1, :, is_first]
        alpha, beta = _compute_forward_backward_messages(potentials)
        alpha[:, is_first] = np.eye(len(potentials))[:, :1]
        potentials *= alpha[:, None]
        potentials *= beta
        marginals = potentials.sum(axis=0)
        scale = 1 / marginals.sum(axis=0)
        return marginals * scale, np.einsum("ijn,n->ij", potentials, scale)

    def decode(self, features: Iterable[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Return the most probable tags for every sequence using Viterbi decoding.

        The recurrence is a product of one max-plus matrix per token. A pairwise tree reduction
        followed by backtracking needs only a logarithmic number of vectorized operations.
        """
        scores = self._scores(features)
        log_potentials = self.transitions[:, :, None] + scores
        is_first = _first_token_mask(lengths)
        log_potentials[:, :, is_first] = log_potentials[:1, :, is_first]
        levels = []
        while log_potentials.shape[2] > 1:
            levels.append(log_potentials)
            n_pairs = log_potentials.shape[2] // 2
            left, right = (
                log_potentials[:, :, offset : 2 * n_pairs : 2].copy()
                for offset in (0, 1)
            )
            path_scores = (
                left[:, mid_tag, None] + right[mid_tag] for mid_tag in range(len(right))
            )
            best_scores = reduce(np.maximum, path_scores)
            log_potentials = np.concatenate(
                [best_scores - best_scores[0, 0], log_potentials[:, :, 2 * n_pairs :]],
                axis=2,
            )

        tags = log_potentials[0].argmax(axis=0)
        for log_potentials in reversed(levels):
            left = np.arange(0, log_potentials.shape[2] - 1, 2)
            prev_tags = np.append(0, tags)[: len(left)]
            end_tags = tags[: len(left)]
            mid_tags = (
                log_potentials[prev_tags, :, left]
                + log_potentials[:, end_tags, left + 1].T
            ).argmax(axis=1)
            tags = np.repeat(tags, 2)[: log_potentials.shape[2]]
            tags[left] = mid_tags
        return tags

    def _scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        terms = (
            table.take(values, axis=1)
            for table, values in zip(self.emissions, features)
        )
        return reduce(lambda acc, term: np.add(acc, term, out=acc), terms)


def _first_token_mask(lengths: np.ndarray) -> np.ndarray:
    is_first = np.zeros(lengths.sum(), bool)
    is_first[lengths_to_offsets(lengths)[:-1][lengths > 0]] = True
    return is_first


def _compute_forward_backward_messages(
    potentials: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward (alpha) and backward (beta) messages entering each step.

    Adjacent potentials are multiplied in pairs, and each pair's messages are computed recursively
    and propagated to its two halves. This needs only a logarithmic number of vectorized operations.
    """
    n_tags, _, n_steps = potentials.shape
    alpha, beta = np.ones((2, n_tags, n_steps))
    if n_steps > 1:
        n_pairs, remainder = n_steps // 2, n_steps % 2
        left = potentials[:, :, : 2 * n_pairs : 2]
        right = potentials[:, :, 1::2]
        pairs = np.einsum("ijn,jkn->ikn", left, right)
        pairs = np.concatenate(
            [pairs / pairs.sum(axis=(0, 1)), potentials[:, :, n_steps - remainder :]], 2
        )
        alpha[:, ::2], pair_beta = _compute_forward_backward_messages(pairs)
        beta[:, 1::2] = pair_beta[:, :n_pairs]
        alpha[:, 1::2] = _normalize(
            np.einsum("in,ijn->jn", alpha[:, : 2 * n_pairs : 2], left)
        )
        beta[:, : 2 * n_pairs : 2] = _normalize(
            np.einsum("ijn,jn->in", right, beta[:, 1::2])
        )
    return alpha, beta


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
