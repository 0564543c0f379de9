"""Gradient-boosted trees for a yes-or-no label, with monotonic features.

Trees are complete and of one depth, kept as flat arrays: inner node i of a
tree has the children 2i + 1 and 2i + 2, so scoring is a few array look-ups
for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    value: np.ndarray  # trees x leaves

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of a yes for each row."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, monotonic: list[int], trees: int = 80, depth: int = 3, rate: float = 0.2,
    least_weight: float = 2.0, ridge: float = 1.0,
) -> BoostedTrees:
    """Trees by second-order boosting of the logistic loss.

    monotonic: per feature 1, -1 or 0; the chance of a yes never falls with a
    feature of 1 and never rises with one of -1. A split on such a feature must
    order its two values, and all below each side stay on their side of the
    middle. Without rows, or with one label only, the model is a constant.
    """
    inner = 2**depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = BoostedTrees(
        float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    )
    if len(np.unique(labels)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], 1)
    score = np.full(len(rows), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            best = _best_split(binned[here], slope[here], weight[here], monotonic, low[at], high[at], edges, least_weight, ridge)
            left, right = 2 * at + 1, 2 * at + 2
            low[[left, right]], high[[left, right]] = low[at], high[at]
            if best is None:
                node[here] = left
                continue
            feature, cut, middle = best
            model.feature[tree, at], model.threshold[tree, at] = feature, edges[feature][cut]
            node[here] = left + (binned[here, feature] > cut)
            if monotonic[feature] > 0:
                high[left] = low[right] = middle
            elif monotonic[feature] < 0:
                low[left] = high[right] = middle
        leaf = node - inner
        value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        model.value[tree] = rate * np.clip(value, low[inner:], high[inner:])
        score += model.value[tree][leaf]
    return model


def _best_split(binned, slope, weight, monotonic, low, high, edges, least_weight, ridge):
    """(feature, bin, middle of the two values) of the split that gains most."""
    best, most = None, 1e-6
    for feature, direction in enumerate(monotonic):
        bins = len(edges[feature]) + 1
        g = np.cumsum(np.bincount(binned[:, feature], slope, bins))
        h = np.cumsum(np.bincount(binned[:, feature], weight, bins))
        left_g, left_h, right_g, right_h = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
        a, b = (np.clip(x / (y + ridge), low, high) for x, y in ((left_g, left_h), (right_g, right_h)))
        gain = 2 * (a * left_g + b * right_g) - a * a * (left_h + ridge) - b * b * (right_h + ridge)
        whole = np.clip(g[-1] / (h[-1] + ridge), low, high)
        gain -= 2 * whole * g[-1] - whole * whole * (h[-1] + ridge)
        gain[(left_h < least_weight) | (right_h < least_weight) | (direction * (b - a) < 0)] = -1
        if len(gain) and gain.max() > most:
            cut = int(gain.argmax())
            best, most = (feature, cut, (a[cut] + b[cut]) / 2), gain[cut]
    return best
