"""A small random forest for two classes."""

from __future__ import annotations

import numpy as np

# A tree is a list of nodes (feature, threshold, left, right, share of label 1); leaves have feature -1.
Tree = list[tuple[int, float, int, int, float]]


def _grow(x: np.ndarray, y: np.ndarray, rows: np.ndarray, depth: int, random: np.random.Generator, tree: Tree) -> int:
    here = len(tree)
    share = float(y[rows].mean())
    tree.append((-1, 0.0, 0, 0, share))
    if depth == 0 or share in (0.0, 1.0) or len(rows) < 4:
        return here
    best = (share * (1 - share) - 1e-9, -1, 0.0)
    for feature in random.choice(x.shape[1], max(1, int(x.shape[1] ** 0.5) + 1), replace=False):
        values = x[rows, feature]
        for threshold in np.unique(np.quantile(values, np.linspace(0.05, 0.95, 10))):
            left = values <= threshold
            if 0 < (n := left.sum()) < len(rows):
                p, q = y[rows[left]].mean(), y[rows[~left]].mean()
                impurity = (n * p * (1 - p) + (len(rows) - n) * q * (1 - q)) / len(rows)
                best = min(best, (float(impurity), int(feature), float(threshold)))
    if best[1] >= 0:
        left = x[rows, best[1]] <= best[2]
        ends = [_grow(x, y, part, depth - 1, random, tree) for part in (rows[left], rows[~left])]
        tree[here] = (best[1], best[2], ends[0], ends[1], share)
    return here


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 7, seed: int = 5) -> list[Tree]:
    """Trees on bootstrap samples, each split choosing among a random few features."""
    random = np.random.default_rng(seed)
    forest = []
    for _ in range(trees):
        tree: Tree = []
        _grow(x, y, random.integers(0, len(y), len(y)), depth, random, tree)
        forest.append(tree)
    return forest


def likelihood(forest: list[Tree], features: list[float]) -> float:
    """The mean share of label 1 in the leaves that the features lead to."""
    total = 0.0
    for tree in forest:
        feature, threshold, left, right, share = tree[0]
        while feature >= 0:
            feature, threshold, left, right, share = tree[left if features[feature] <= threshold else right]
        total += share
    return total / len(forest)
