"""Small gradient-boosted decision trees for two classes, with numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth over thresholds; ``predict`` gives log-odds."""

    trees: int = 30
    depth: int = 3
    rate: float = 0.3
    bins: int = 24
    penalty: float = 1.0
    fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        quantiles = np.quantile(rows, np.linspace(0, 1, self.bins + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(q, x, side="left") for q, x in zip(quantiles.T, rows.T, strict=True)], axis=1)
        score = np.zeros(len(rows))
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, quantiles, labels - chance, chance * (1 - chance))
            self.fitted.append(tree)
            score += self._tree_scores(rows, tree)
        return self

    def _grow(self, binned: np.ndarray, quantiles: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple:
        """Features, thresholds and leaf values; node n has the children 2n+1 and 2n+2."""
        inner = (1 << self.depth) - 1
        features, limits = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node, number = np.zeros(len(binned), dtype=np.int64), binned.shape[1]
        for parent in range(inner):
            inside = node == parent
            if inside.any():
                keys = binned[inside] + np.arange(number) * self.bins
                gain = np.full((number, self.bins), -np.inf)
                sums = [
                    np.bincount(keys.ravel(), np.repeat(x[inside], number), number * self.bins).reshape(number, -1).cumsum(axis=1)
                    for x in (slope, weight)
                ]
                left, total = sums, [x[:, -1:] for x in sums]
                gain = left[0] ** 2 / (left[1] + self.penalty)
                gain += (total[0] - left[0]) ** 2 / (total[1] - left[1] + self.penalty)
                feature, cut = np.unravel_index(gain[:, :-1].argmax(), (number, self.bins - 1))
                features[parent], limits[parent] = feature, quantiles[cut, feature]
                node[inside] = 2 * parent + 1 + (binned[inside, feature] > cut)
        leaves = [np.bincount(node - inner, x, inner + 1) for x in (slope, weight)]
        return features, limits, self.rate * leaves[0] / (leaves[1] + self.penalty)

    def _tree_scores(self, rows: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        features, limits, values = tree
        node, at = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[at, features[node]] > limits[node])
        return values[node - len(features)]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return sum((self._tree_scores(rows, tree) for tree in self.fitted), np.zeros(len(rows)))
