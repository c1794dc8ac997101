"""Gradient-boosted decision trees for a yes or no label, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """Complete trees of one depth: the column and limit of each inner node, the value of each leaf."""

    column: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of a yes for every row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1]))
        for column, limit, leaf in zip(self.column, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, column[node]] > limit[node])
            total += leaf[node - (2 ** depth - 1)]
        return total


def fit(x: np.ndarray, yes: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.3, weight: float = 1.0) -> Trees:
    """Fit ``rounds`` trees to the gradient of the logistic loss, each split chosen from binned columns."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    share = np.clip(yes.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score = np.full(len(x), start)
    inner, leaves = 2 ** depth - 1, 2 ** depth
    columns, limits, values = (np.zeros((rounds, n), t) for n, t in ((inner, np.int64), (inner, float), (leaves, float)))
    for r in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, curve = yes - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, n = 2 ** level - 1, 2 ** level
            best = np.full(n, -1.0)
            cut = np.zeros(n, np.int64)
            for c, b in enumerate(binned):
                at = (node - first) * BINS + b
                g = np.bincount(at, slope, n * BINS).reshape(n, BINS).cumsum(1)
                h = np.bincount(at, curve, n * BINS).reshape(n, BINS).cumsum(1)
                gain = g ** 2 / (h + weight) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + weight)
                gain = gain[:, :len(edges[c])]
                if not gain.shape[1]:
                    continue
                k = gain.argmax(1)
                better = gain[np.arange(n), k] > best + 1e-9
                best = np.where(better, gain[np.arange(n), k], best)
                cut = np.where(better, k, cut)
                columns[r, first:first + n][better] = c
            limits[r, first:first + n] = [edges[c][k] if len(edges[c]) else np.inf
                                          for c, k in zip(columns[r, first:first + n], cut)]
            column = columns[r, node]
            node = 2 * node + 1 + (x[np.arange(len(x)), column] > limits[r, node])
        leaf = node - inner
        values[r] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + weight)
        score += values[r][leaf]
    return Trees(columns, limits, values, start)
