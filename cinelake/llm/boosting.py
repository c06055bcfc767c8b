"""Gradient-boosted trees for two classes, small enough to train in memory."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Complete trees of one depth over binned features; ``predict`` gives log-odds."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.3, least: float = 2.0):
        self.trees, self.depth, self.rate, self.least = trees, depth, rate, least
        self._splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, rows: np.ndarray, label: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
        binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)])
        logits = np.zeros(len(rows))
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-logits))
            slope, bend = label - chance, chance * (1 - chance)
            leaf = np.zeros(len(rows), "int64")
            features, cuts = np.zeros(2**self.depth - 1, "int64"), np.full(2**self.depth - 1, np.inf)
            for level in range(self.depth):
                for node in range(2**level):
                    own = np.flatnonzero(leaf == node)
                    best = self._best_split(binned[own], slope[own], bend[own], edges)
                    if best:
                        features[2**level - 1 + node], cuts[2**level - 1 + node] = best[0], edges[best[0]][best[1]]
                at = 2**level - 1 + leaf
                leaf = 2 * leaf + (rows[np.arange(len(rows)), features[at]] > cuts[at])
            sums = [np.bincount(leaf, x, 2**self.depth) for x in (slope, bend)]
            values = self.rate * sums[0] / (sums[1] + 1)
            self._splits.append((features, cuts, values))
            logits += values[leaf]
        return self

    def _best_split(self, binned: np.ndarray, slope: np.ndarray, bend: np.ndarray, edges: list) -> tuple[int, int] | None:
        """Feature and edge of the largest gain, or none."""
        best, found = 1e-6, None
        for feature, own in enumerate(edges):
            left_slope = np.cumsum(np.bincount(binned[:, feature], slope, len(own) + 1))
            left_bend = np.cumsum(np.bincount(binned[:, feature], bend, len(own) + 1))
            right_slope, right_bend = left_slope[-1] - left_slope, left_bend[-1] - left_bend
            gain = left_slope**2 / (left_bend + 1) + right_slope**2 / (right_bend + 1) - left_slope[-1] ** 2 / (left_bend[-1] + 1)
            gain = np.where((left_bend * 4 >= self.least / 4) & (right_bend * 4 >= self.least / 4), gain, 0)[:-1]
            if len(gain) and gain.max() > best:
                best, found = gain.max(), (feature, int(gain.argmax()))
        return found

    def predict(self, rows: np.ndarray) -> np.ndarray:
        logits, every = np.zeros(len(rows)), np.arange(len(rows))
        for features, cuts, values in self._splits:
            node = np.zeros(len(rows), "int64")
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, features[node]] > cuts[node])
            logits += values[node - (2**self.depth - 1)]
        return logits
