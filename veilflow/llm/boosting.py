"""Gradient-boosted decision trees for yes-or-no questions, small enough to train on one machine."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of equal depth, each fitted to the logistic gradient the earlier ones left.

    Splits are chosen among quantiles of each feature; ``predict`` returns the
    log odds of a yes.  Without any row to learn from, all log odds are 0.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, smoothing: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.smoothing = trees, depth, rate, bins, smoothing
        self.fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # features and bounds by node, leaf values

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        if not len(rows):
            return self
        bounds = np.quantile(rows, np.arange(1, self.bins) / self.bins, axis=0, method="lower").T
        codes = np.stack([np.searchsorted(b, column, "left") for b, column in zip(bounds, rows.T)])
        odds = np.zeros(len(rows))
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-odds))
            slope, bend = labels - chance, chance * (1 - chance)
            features, limits = np.zeros(2 ** self.depth, int), np.full(2 ** self.depth, np.inf)
            leaf = np.ones(len(rows), int)  # node numbers as in a heap: the children of n are 2n and 2n + 1
            for level in range(self.depth):
                best = np.full(2 ** level, 1e-9)
                cuts = np.full(2 ** level, self.bins)
                at = leaf - 2 ** level
                for feature, code in enumerate(codes):
                    cell = at * self.bins + code
                    g, h = (np.bincount(cell, w, 2 ** level * self.bins).reshape(-1, self.bins).cumsum(1)
                            for w in (slope, bend))
                    value = lambda a, b: a * a / (b + self.smoothing)
                    gain = (value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:]))[:, :-1]
                    cut = gain.argmax(1)
                    better = gain.max(1) > best
                    best = np.where(better, gain.max(1), best)
                    nodes = np.flatnonzero(better)
                    features[nodes + 2 ** level], cuts[nodes] = feature, cut[nodes]
                    limits[nodes + 2 ** level] = bounds[feature][cut[nodes]]
                leaf = 2 * leaf + (rows[np.arange(len(rows)), features[leaf]] > limits[leaf])
            leaf -= 2 ** self.depth
            g, h = (np.bincount(leaf, w, 2 ** self.depth) for w in (slope, bend))
            values = self.rate * g / (h + self.smoothing)
            self.fitted.append((features, limits, values))
            odds += values[leaf]
        return self

    def predict(self, rows: np.ndarray) -> np.ndarray:
        odds, every = np.zeros(len(rows)), np.arange(len(rows))
        for features, limits, values in self.fitted:
            leaf = np.ones(len(rows), int)
            for _ in range(self.depth):
                leaf = 2 * leaf + (rows[every, features[leaf]] > limits[leaf])
            odds += values[leaf - 2 ** self.depth]
        return odds
