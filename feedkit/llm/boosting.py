"""Gradient-boosted regression trees for yes/no labels, on binned features.

Small on purpose: it fits a bounded sample on one machine, and the fitted trees, a few
hundred numbers, are what tasks need to score any number of rows.
"""

from __future__ import annotations

import numpy as np

BINS = 16
DEPTH = 4


class BoostedTrees:
    def __init__(self, trees: int = 24, rate: float = 0.3, ridge: float = 1.0):
        self.trees, self.rate, self.ridge = trees, rate, ridge

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, x) for c, x in zip(self.cuts, features.T)])

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        share = np.linspace(0, 1, BINS + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(x, share)) for x in features.T]
        codes = self.binned(features)
        mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base, self.splits, self.leaves = np.log(mean / (1 - mean)), [], []
        score = np.full(len(labels), self.base)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = labels - p, p * (1 - p)
            node, splits = np.zeros(len(labels), dtype=np.int64), []
            for level in range(DEPTH):
                column, cut = self._best_splits(codes, node, gradient, weight, 1 << level)
                splits.append((column, cut))
                node = 2 * node + (codes[np.arange(len(node)), column[node]] > cut[node])
            size = 1 << DEPTH
            leaf = np.bincount(node, gradient, size) / (np.bincount(node, weight, size) + self.ridge)
            score += self.rate * leaf[node]
            self.splits.append(splits)
            self.leaves.append(self.rate * leaf)
        return self

    def _best_splits(self, codes, node, gradient, weight, nodes) -> tuple[np.ndarray, np.ndarray]:
        best, column, cut = np.full(nodes, -1.0), np.zeros(nodes, dtype=np.int64), np.full(nodes, BINS)
        for k in range(codes.shape[1]):
            at = node * BINS + codes[:, k]
            g = np.bincount(at, gradient, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
            h = np.bincount(at, weight, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
            rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
            gain = g**2 / (h + self.ridge) + rest_g**2 / (rest_h + self.ridge)
            top = gain.argmax(axis=1)
            value = gain[np.arange(nodes), top]
            better = value > best + 1e-9
            best[better], column[better], cut[better] = value[better], k, top[better]
        return column, cut

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The probability of a yes for each row."""
        codes, rows = self.binned(features), np.arange(len(features))
        score = np.full(len(features), self.base)
        for splits, leaves in zip(self.splits, self.leaves):
            node = np.zeros(len(features), dtype=np.int64)
            for column, cut in splits:
                node = 2 * node + (codes[rows, column[node]] > cut[node])
            score += leaves[node]
        return 1 / (1 + np.exp(-score))
