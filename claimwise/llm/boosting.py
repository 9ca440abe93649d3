"""Gradient-boosted trees for two classes on a small table of numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: at each inner node rows whose feature is above the limit go right."""

    depth: int
    features: np.ndarray  # trees x inner nodes
    limits: np.ndarray
    leaves: np.ndarray  # trees x leaves, in log odds
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, all_rows = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[all_rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return total


def fit_trees(
    rows: np.ndarray, truth: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, least_weight: float = 2.0
) -> BoostedTrees:
    """Fit to ``truth`` (0 or 1) by Newton steps on the logistic loss, splits found on binned features."""
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T)], axis=1)
    share = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    odds, inner = np.full(len(rows), start), 2**depth - 1
    features, limits, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve, node = truth - chance, chance * (1 - chance), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, cut in enumerate(cuts):
                place = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(place, x, width * BINS).reshape(width, BINS).cumsum(axis=1) for x in (slope, curve))
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + right_g**2 / (right_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(h < least_weight) | (right_h < least_weight)] = 0
                gain = gain[:, : len(cut)]
                for k in np.flatnonzero(gain.max(axis=1, initial=0) > best):
                    at = gain[k].argmax()
                    best[k], features[t, first + k], limits[t, first + k] = gain[k, at], f, cut[at]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[t, node]] > limits[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, x, inner + 1) for x in (slope, curve))
        leaves[t] = rate * g / (h + 1)
        odds += leaves[t][leaf]
    return BoostedTrees(depth, features, limits, leaves, start)
