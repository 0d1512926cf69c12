"""Gradient-boosted decision trees for two classes over a bounded sample, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees stored level by level: ``feature`` and ``cut`` per inner node, ``value`` per leaf."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += value[node - inner]
        return out


def _best_split(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, n_bins: int,
                shrink: float) -> tuple[int, int]:
    """Feature and bin whose split gains most; the last bin puts all rows on one side."""
    best = (0.0, 0, n_bins - 1)
    for f in range(bins.shape[1]):
        g = np.cumsum(np.bincount(bins[:, f], slope, n_bins))
        h = np.cumsum(np.bincount(bins[:, f], weight, n_bins))
        gain = g ** 2 / (h + shrink) + (g[-1] - g) ** 2 / (h[-1] - h + shrink) \
            - g[-1] ** 2 / (h[-1] + shrink)
        at = int(np.argmax(gain[:-1]))
        if gain[at] > best[0] + 1e-9:
            best = (float(gain[at]), f, at)
    return best[1], best[2]


def fit(x: np.ndarray, y: np.ndarray, n_trees: int = 40, depth: int = 3, rate: float = 0.3,
        n_bins: int = 32, shrink: float = 1.0) -> BoostedTrees:
    """Fit labels 0 and 1 by logistic loss, splitting features at their quantiles."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins)[1:-1])) for column in x.T] \
        if len(x) else []
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1) \
        if len(x) else np.zeros((0, 0), dtype=np.int64)
    inner = 2 ** depth - 1
    feature = np.zeros((n_trees, inner), dtype=np.int64)
    cut = np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, inner + 1))
    odds = np.full(len(x), base)
    for t in range(n_trees if len(x) else 0):
        p = 1 / (1 + np.exp(-odds))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(x), dtype=np.int64)
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            f, b = _best_split(bins[rows], slope[rows], weight[rows], n_bins, shrink)
            feature[t, k] = f
            cut[t, k] = cuts[f][b] if b < len(cuts[f]) else np.inf
            node[rows] = 2 * k + 1 + (x[rows, f] > cut[t, k])
        leaf = node - inner
        total = np.bincount(leaf, slope, inner + 1)
        value[t] = rate * total / (np.bincount(leaf, weight, inner + 1) + shrink)
        odds += value[t][leaf]
    return BoostedTrees(base, feature, cut, value)
