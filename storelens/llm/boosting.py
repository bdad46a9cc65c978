"""Gradient-boosted decision trees for small feature tables, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic loss, Newton leaves, splits at quantiles of the training values."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.2, cuts: int = 32, min_weight: float = 1.0):
        self.trees, self.depth, self.rate, self.cuts, self.min_weight = trees, depth, rate, cuts, min_weight
        self.base, self.grown = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        self.base = float(np.log(share / (1 - share)))
        edges = [np.unique(np.quantile(col, np.linspace(0, 1, self.cuts)))[:-1] for col in x.T]
        odds = np.full(len(y), self.base)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-odds))
            tree = self._grow(x, p - y, p * (1 - p), edges, np.arange(len(y)), self.depth)
            self.grown.append(tree)
            odds += self._tree(tree, x)
        return self

    def _grow(self, x: np.ndarray, g: np.ndarray, h: np.ndarray, edges: list, at: np.ndarray, depth: int) -> tuple | float:
        total_g, total_h = g[at].sum(), h[at].sum()
        best = (1e-6, 0, 0.0)
        for k, cuts in enumerate(edges if depth else []):
            side = np.searchsorted(cuts, x[at, k])  # value <= cuts[i] exactly for side <= i
            left_g = np.bincount(side, g[at], len(cuts) + 1).cumsum()[:-1]
            left_h = np.bincount(side, h[at], len(cuts) + 1).cumsum()[:-1]
            right_g, right_h = total_g - left_g, total_h - left_h
            gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - total_g**2 / (total_h + 1)
            gain[(left_h < self.min_weight) | (right_h < self.min_weight)] = 0
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), k, cuts[gain.argmax()])
        if best[0] <= 1e-6:
            return float(-self.rate * total_g / (total_h + 1))
        low = x[at, best[1]] <= best[2]
        return best[1], best[2], *(self._grow(x, g, h, edges, at[m], depth - 1) for m in (low, ~low))

    def _tree(self, tree: tuple | float, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        feature, cut, low, high = tree
        return np.where(x[:, feature] <= cut, self._tree(low, x), self._tree(high, x))

    def probability(self, x: np.ndarray) -> np.ndarray:
        odds = np.full(len(x), self.base)
        for tree in self.grown:
            odds += self._tree(tree, x)
        return 1 / (1 + np.exp(-odds))
