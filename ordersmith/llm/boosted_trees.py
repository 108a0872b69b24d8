"""Gradient-boosted decision trees in numpy, with monotonic constraints.

Every tree is complete and lies flat in arrays: node i has its children at 2i + 1 and
2i + 2, so a whole batch of rows walks down all levels by array lookups alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """A fitted classifier.  ``feature`` and ``threshold``: trees x inner nodes; ``value``: trees x leaves."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        score = np.full(len(rows), self.start)
        at_row, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at_row, feature[node]] > threshold[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, smoothing: float = 1.0
) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss.

    ``direction``: for each feature 1 if the probability may only rise with it, -1 if it
    may only fall, 0 if either.  A split that breaks a constraint isn't made, and the
    values below a split stay on their side of its middle, so the constraint holds for
    whole trees and for their sum.
    """
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, inner = np.full(len(rows), start), 2**depth - 1
    all_features, all_thresholds, all_values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(rows), np.int64)
        for i in range(inner):
            here = np.flatnonzero(node == i)
            low[2 * i + 1 : 2 * i + 3], high[2 * i + 1 : 2 * i + 3] = low[i], high[i]
            best = _best_split(binned[here], slope[here], bend[here], direction, bins, smoothing, low[i], high[i])
            if best is None:
                node[here] = 2 * i + 1
                continue
            f, cut, middle = best
            feature[i], threshold[i] = f, edges[f][cut]
            if direction[f]:
                falls = direction[f] < 0
                (low if falls else high)[2 * i + 1] = middle
                (high if falls else low)[2 * i + 2] = middle
            node[here] = 2 * i + 1 + (binned[here, f] > cut)
        leaf = node - inner
        value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + smoothing)
        value = rate * np.clip(value, low[inner:], high[inner:])
        score += value[leaf]
        all_features.append(feature), all_thresholds.append(threshold), all_values.append(value)
    return BoostedTrees(start, np.array(all_features), np.array(all_thresholds), np.array(all_values))


def _best_split(binned, slope, bend, direction, bins, smoothing, low, high):
    """(feature, last bin on the left, value between both sides) of the best split, or None."""
    best, found = 1e-6, None
    total = slope.sum(), bend.sum()
    for f in range(binned.shape[1]):
        g = np.cumsum(np.bincount(binned[:, f], slope, bins))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], bend, bins))[:-1]
        left = np.clip(g / (h + smoothing), low, high)
        right = np.clip((total[0] - g) / (total[1] - h + smoothing), low, high)
        gain = g**2 / (h + smoothing) + (total[0] - g) ** 2 / (total[1] - h + smoothing) - total[0] ** 2 / (total[1] + smoothing)
        gain[(h < 1e-3) | (total[1] - h < 1e-3) | (direction[f] * (right - left) < 0)] = 0
        cut = int(np.argmax(gain))
        if gain[cut] > best:
            best, found = gain[cut], (f, cut, (left[cut] + right[cut]) / 2)
    return found
