"""A linear-chain conditional random field with two labels, in numpy.

Each item of a sequence has a set of features.  Their weights speak for label 1
over label 0; ``follow[a, b]`` is the weight of label ``b`` after label ``a``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

PENALTY = 0.005


class ChainField:
    def __init__(self):
        self.weights: dict[str, float] = {}
        self.follow = np.zeros((2, 2))

    def fit(self, sequences: list[tuple[list[list[str]], list[int]]], steps: int = 250, rate: float = 1.0) -> ChainField:
        """Find the weights under which the labels of all sequences are likeliest, by gradient steps."""
        number: dict[str, int] = {}
        # Many items have the same features: each set of them is worked out once.
        kinds: dict[tuple[str, ...], int] = {}
        kind = np.array([kinds.setdefault(tuple(sorted(features)), len(kinds)) for items, _ in sequences for features in items])
        ids = np.array([number.setdefault(f, len(number)) for features in kinds for f in features])
        owner = np.repeat(np.arange(len(kinds)), [len(features) for features in kinds])
        lengths = np.array([len(items) for items, _ in sequences])
        # One sequence a row; places after its end are masked.
        known = np.arange(lengths.max()) < lengths[:, None]
        labels = np.zeros(known.shape, int)
        labels[known] = [label for _, own in sequences for label in own]
        pairs = known[:, 1:]
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:, :-1][pairs], labels[:, 1:][pairs]), 1)
        weights, follow = np.zeros(len(number)), np.zeros((2, 2))
        moments = [np.full(len(number), 1e-6), np.full((2, 2), 1e-6)]
        for _ in range(steps):
            scores = np.zeros(known.shape)
            scores[known] = np.bincount(owner, weights[ids], len(kinds))[kind]
            expected, together = marginals(scores, follow, known)
            missed = np.bincount(kind, (labels - expected)[known], len(kinds))
            toward = np.bincount(ids, missed[owner], len(number)) - PENALTY * weights
            for x, gradient, moment in ((weights, toward, moments[0]), (follow, seen - together - PENALTY * follow, moments[1])):
                moment += gradient**2
                x += rate * gradient / np.sqrt(moment)
        self.weights = {feature: float(weights[n]) for feature, n in number.items()}
        self.follow = follow
        return self

    def score(self, features: Iterable[str]) -> float:
        return sum(self.weights.get(f, 0.0) for f in features)

    def decode(self, scores: list[float]) -> list[int]:
        """The likeliest labels of a sequence (Viterbi), given each item's score for label 1."""
        (stay, up), (down, keep) = self.follow.tolist()
        best, came = (0.0, 0.0), []
        for n, score in enumerate(scores):
            if n:
                other, main = best
                from_other = (other + stay >= main + down, other + up > main + keep)
                came.append(from_other)
                best = (other + stay if from_other[0] else main + down, other + up if from_other[1] else main + keep)
            best = (best[0], best[1] + score)
        labels = [int(best[1] > best[0])] if scores else []
        for from_other in reversed(came):
            labels.append(0 if from_other[labels[-1]] else 1)
        return labels[::-1]


def marginals(scores: np.ndarray, follow: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of label 1 at each place, and the expected number of each pair of neighbouring labels."""
    length = scores.shape[1]
    step = np.exp(follow - follow.max())
    one = 1 / (1 + np.exp(-np.clip(scores.T, -500, 500)))
    own = np.stack([1 - one, one], axis=2) + 1e-200
    # Both directions keep shares instead of products, which would vanish over long sequences.
    ahead, behind = own.copy(), np.ones_like(own)
    for t in range(1, length):
        moved = (ahead[t - 1] @ step) * own[t]
        ahead[t] = moved / moved.sum(axis=1, keepdims=True)
    for t in reversed(range(length - 1)):
        moved = (own[t + 1] * behind[t + 1]) @ step.T
        behind[t] = np.where(known[:, t + 1, None], moved / moved.sum(axis=1, keepdims=True), 1)
    both = ahead * behind
    pairs = ahead[:-1, :, :, None] * step * (own[1:] * behind[1:])[:, :, None, :]
    pairs *= (known[:, 1:].T / pairs.sum(axis=(2, 3)))[:, :, None, None]
    return (both[:, :, 1] / both.sum(axis=2)).T * known, pairs.sum(axis=(0, 1))
