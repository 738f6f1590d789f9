"""Gradient-boosted trees for two classes, kept as flat node arrays and scored for all rows at once.

Training is histogram-based and meant for a bounded sample on one machine.
Chosen features can be constrained: with 1 the score never falls as the feature
rises, with -1 it never rises. A split on such a feature is only taken if its
sides are in order, and everything below it stays on its side of their middle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Nodes of all trees. A leaf is its own child on both sides, so walks of equal length end right for all rows."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of the class 1 for each row of features."""
        total, row = np.full(len(rows), self.base), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                low = rows[row, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return total


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    *,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 32,
    least: int = 10,
    ridge: float = 1.0,
) -> BoostedTrees:
    """Train on an array of features (one row a case) and labels 0 or 1; ``constraints`` has 1, 0 or -1 a feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T, strict=True)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(rows), base)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []

    def grow(own: np.ndarray, slope: np.ndarray, bend: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = slope[own].sum(), bend[own].sum()
        at = len(nodes)
        value = float(np.clip(g / (h + ridge), low, high))
        nodes.append([0, np.inf, at, at, rate * value])
        best = (1e-6, None)
        if level < depth and len(own) >= 2 * least:
            for f, edge in enumerate(edges):
                if not len(edge):
                    continue
                part = binned[own, f]
                gl, hl, nl = (
                    np.bincount(part, w, len(edge) + 1).cumsum()[:-1] for w in (slope[own], bend[own], None)
                )
                left, right = gl / (hl + ridge), (g - gl) / (h - hl + ridge)
                gain = gl * left + (g - gl) * right - g * g / (h + ridge)
                allowed = (nl >= least) & (len(own) - nl >= least)
                allowed &= constraints[f] * (np.clip(right, low, high) - np.clip(left, low, high)) >= 0
                gain = np.where(allowed, gain, -np.inf)
                if gain[k := int(gain.argmax())] > best[0]:
                    best = (float(gain[k]), (f, k, left[k], right[k]))
        if best[1] is None:
            score[own] += rate * value
            return at
        f, k, left, right = best[1]
        middle = float(np.clip((left + right) / 2, low, high))
        below = binned[own, f] <= k
        sides = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
        left_bounds, right_bounds = sides[int(constraints[f])]
        a = grow(own[below], slope, bend, level + 1, *left_bounds)
        b = grow(own[~below], slope, bend, level + 1, *right_bounds)
        nodes[at] = [f, edges[f][k], a, b, 0.0]
        return at

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(len(rows)), labels - chance, chance * (1 - chance), 0, -np.inf, np.inf))
    table = np.array(nodes, float).reshape(-1, 5)
    feature, left, right = (table[:, i].astype(np.int64) for i in (0, 2, 3))
    return BoostedTrees(base, depth, np.array(roots), feature, table[:, 1], left, right, table[:, 4])
