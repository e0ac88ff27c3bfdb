"""Histogram gradient-boosted trees in flat arrays.

Every tree is a complete binary tree of one depth, so a forest is three arrays and a
batch of rows walks down all of them with array lookups alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``feature`` and ``threshold`` by tree and inner node, ``leaf`` by tree and leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of features."""
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 48, rate: float = 0.2, l2: float = 1.0, least: float = 2.0) -> Forest:
    """Boost trees on the logistic loss; ``least`` is the smallest Hessian sum of a leaf.

    Without rows the forest scores 0.5, with one label only it leans to that label.
    """
    n, inner = len(rows), 2**depth - 1
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    if n == 0 or rows.shape[1] == 0 or labels.min() == labels.max():
        return Forest(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    width = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, x, "left") for e, x in zip(edges, rows.T)], 1)  # bin b: x <= edge b
    places = binned + np.arange(width) * bins
    out = Forest(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = (places + (node - first)[:, None] * (width * bins)).ravel()
            sums = [np.bincount(cell, np.repeat(v, width), count * width * bins).reshape(count, width, bins) for v in (slope, curve)]
            (gl, hl), (g, h) = [np.cumsum(s, 2)[:, :, :-1] for s in sums], [s.sum(2)[:, :, None] for s in sums]
            gain = gl**2 / (hl + l2) + (g - gl) ** 2 / (h - hl + l2) - g**2 / (h + l2)
            gain[(hl < least) | (h - hl < least)] = 0
            best = gain.reshape(count, -1).argmax(1)
            splits = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            where, cut = np.divmod(best, bins - 1)
            nodes = first + np.flatnonzero(splits)
            out.feature[t, nodes] = where[splits]
            out.threshold[t, nodes] = edges[where[splits], cut[splits]]
            node = 2 * node + 1 + (rows[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        out.leaf[t] = rate * g / (h + l2)
        total += out.leaf[t][node - inner]
    return out
