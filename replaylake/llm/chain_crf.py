"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels and named features."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from replaylake.llm.batches import positions_within_runs

# Feature names at each position of a chain. Features are counts, so a name listed twice has the value 2.
Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``weights`` score the true label; ``transitions[a][b]`` scores label ``b`` following ``a``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[bool]],
        *,
        penalty: float = 0.3,
        steps: int = 150,
    ) -> "ChainCrf":
        """Maximise the conditional likelihood of non-empty chains with a Gaussian prior (L2 penalty), using Rprop."""
        if not chains:
            return cls({}, [[0.0, 0.0], [0.0, 0.0]])
        vocab: dict[str, int] = {}
        position_features = [names for chain in chains for names in chain]
        feature_ids = np.array(
            [
                vocab.setdefault(name, len(vocab))
                for names in position_features
                for name in names
            ]
        )
        position_ids = np.repeat(
            np.arange(len(position_features)), list(map(len, position_features))
        )
        y_true = np.concatenate(labels).astype(np.int64)
        timesteps = positions_within_runs(np.array(list(map(len, chains))))
        observed_transitions = np.bincount(
            (2 * np.roll(y_true, 1) + y_true)[timesteps > 0], minlength=4
        )
        params = np.zeros(len(vocab) + 4)
        step_sizes = np.full_like(params, 0.05)
        prev_grad = np.zeros_like(params)
        for _ in range(steps):
            scores = np.bincount(
                position_ids, params[feature_ids], len(position_features)
            )
            marginals, expected_transitions = compute_marginals(
                scores, timesteps, params[-4:].reshape(2, 2)
            )
            feature_grad = np.bincount(feature_ids, (y_true - marginals)[position_ids])
            grad = (
                np.concatenate(
                    [feature_grad, observed_transitions - expected_transitions.ravel()]
                )
                - penalty * params
            )
            sign_changed = grad * prev_grad < 0
            step_sizes = np.minimum(
                step_sizes
                * np.where(sign_changed, 0.5, np.where(prev_grad == 0, 1, 1.2)),
                1,
            )
            prev_grad = np.where(sign_changed, 0, grad)
            params += step_sizes * np.sign(prev_grad)
        return cls(
            dict(zip(vocab, params.tolist())), params[-4:].reshape(2, 2).tolist()
        )

    def decode(self, chain: Iterable[Sequence[str]]) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm. Ties resolve to true."""
        if not (
            scores := [
                math.fsum([self.weights.get(name, 0.0) for name in names])
                for names in chain
            ]
        ):
            return []
        first_score, *scores = scores
        (stay_false, to_true), (to_false, stay_true) = self.transitions
        best_false = 0.0
        best_true = first_score
        backpointers = []
        for score in scores:
            candidates = (best_false + stay_false, best_true + to_false), (
                best_false + to_true,
                best_true + stay_true,
            )
            backpointers.append(
                [from_true >= from_false for from_false, from_true in candidates]
            )
            best_false = max(candidates[0])
            best_true = max(candidates[1]) + score
        labels = [best_true >= best_false]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def compute_marginals(
    scores: np.ndarray, timesteps: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on concatenated chains. Return P(true) per position and the expected transition counts."""
    polarity = np.tanh(np.clip(scores, -30, 30) / 2)
    emissions = np.stack([1 - polarity, 1 + polarity], axis=1)
    exp_transitions = np.exp(transitions)
    indices_by_timestep = [
        np.flatnonzero(timesteps == t) for t in range(1, timesteps.max() + 1)
    ]
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for idx in indices_by_timestep:
        forward[idx] = _normalise_rows(
            forward[idx - 1] @ exp_transitions * emissions[idx]
        )
    for idx in reversed(indices_by_timestep):
        backward[idx - 1] = _normalise_rows(
            (backward[idx] * emissions[idx]) @ exp_transitions.T
        )
    non_initial = np.flatnonzero(timesteps > 0)
    pairwise = (
        forward[non_initial - 1, :, None]
        * exp_transitions
        * (emissions * backward)[non_initial, None, :]
    )
    return _normalise_rows(forward * backward)[:, 1], _normalise_rows(
        pairwise.reshape(-1, 4)
    ).sum(axis=0).reshape(2, 2)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
