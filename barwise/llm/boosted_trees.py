"""Gradient-boosted regression trees for a yes-or-no label, on binned features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth, each as arrays of features, thresholds and leaf values."""
    depth: int = 4
    trees: int = 60
    rate: float = 0.3
    bins: int = 32
    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, self.bins + 1)[1:-1])) for k in range(x.shape[1])]
        binned, n = self._binned(x), x.shape[1]
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.start)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, weight = y - chance, chance * (1 - chance)
            feature, cut = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, self.bins)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                base, size = 2**level - 1, 2**level * n * self.bins
                cell = ((node - base)[:, None] * n + np.arange(n)) * self.bins + binned
                g, h = (np.bincount(cell.ravel(), np.repeat(v, n), minlength=size).reshape(-1, n, self.bins).cumsum(axis=2)
                        for v in (slope, weight))
                gain = g**2 / (h + 1) + (g[:, :, -1:] - g)**2 / (h[:, :, -1:] - h + 1)
                best = gain.reshape(len(gain), -1).argmax(axis=1)
                feature[base:base + len(best)], cut[base:base + len(best)] = best // self.bins, best % self.bins
                node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node])
            leaf = node - (2**self.depth - 1)
            g, h = (np.bincount(leaf, v, minlength=2**self.depth) for v in (slope, weight))
            value = self.rate * g / (h + 1)
            score += value[leaf]
            self.features.append(feature)
            self.cuts.append(cut)
            self.values.append(value)
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned, rows = self._binned(x), np.arange(len(x))
        score = np.full(len(x), self.start)
        for feature, cut, value in zip(self.features, self.cuts, self.values):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
            score += value[node - (2**self.depth - 1)]
        return score
