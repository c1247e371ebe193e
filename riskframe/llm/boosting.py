"""Gradient-boosted trees for two classes, trained and applied with numpy.

Trees are complete binary trees of one depth, flattened into arrays with the children
of node i at 2i + 1 and 2i + 2, so scoring walks all trees for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` have a row of inner nodes for each tree, ``leaf`` its
    leaves. A row goes right where its feature is above the threshold."""
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def logits(self, rows: np.ndarray) -> np.ndarray:
        inner, trees = self.feature.shape[1], np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), int)
        for _ in range((inner + 1).bit_length() - 1):
            at = self.feature[trees, node]
            node = 2 * node + 1 + (np.take_along_axis(rows, at, 1) > self.threshold[trees, node])
        return self.start + self.leaf[trees, node - inner].sum(1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(rows)))


def train_trees(rows: np.ndarray, labels: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3,
                rate: float = 0.2, bins: int = 64, l2: float = 1.0) -> BoostedTrees:
    """Fit to 0/1 labels. ``monotone`` has, for each feature, 1 if a larger value may only
    raise the score, -1 if it may only lower it, and 0 if it is free."""
    n_features, inner = rows.shape[1], 2 ** depth - 1
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], 1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    model = BoostedTrees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), start)
    logit = np.full(len(rows), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-logit))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), int)
        low, high = np.full(1, -np.inf), np.full(1, np.inf)
        for level in range(depth):
            width, first = 2 ** level, 2 ** level - 1
            best = np.full(width, 1e-6)
            split = np.full((width, 2), -1)
            weights = np.zeros((width, 2))
            for f, cut in enumerate(cuts):
                if not len(cut):
                    continue
                at, shape = node * (len(cut) + 1) + binned[:, f], (width, len(cut) + 1)
                g = np.bincount(at, slope, width * shape[1]).reshape(shape).cumsum(1)
                h = np.bincount(at, bend, width * shape[1]).reshape(shape).cumsum(1)
                gl, hl, gr, hr = g[:, :-1], h[:, :-1], g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1]
                left = np.clip(gl / (hl + l2), low[:, None], high[:, None])
                right = np.clip(gr / (hr + l2), low[:, None], high[:, None])
                gain = gl ** 2 / (hl + l2) + gr ** 2 / (hr + l2) - g[:, -1:] ** 2 / (h[:, -1:] + l2)
                gain[(monotone[f] * (right - left) < 0) | (np.minimum(hl, hr) < 1e-3)] = 0
                top = gain.argmax(1)
                here = np.arange(width)
                better = gain[here, top] > best
                best = np.where(better, gain[here, top], best)
                split[better] = np.stack([np.full(width, f), top], 1)[better]
                weights[better] = np.stack([left[here, top], right[here, top]], 1)[better]
            lows, highs = np.repeat(low, 2), np.repeat(high, 2)
            for i, (f, cut) in enumerate(split):
                if f < 0:
                    continue
                model.feature[t, first + i], model.threshold[t, first + i] = f, cuts[f][cut]
                middle = weights[i].mean()
                if monotone[f] > 0:
                    highs[2 * i], lows[2 * i + 1] = middle, middle
                elif monotone[f] < 0:
                    lows[2 * i], highs[2 * i + 1] = middle, middle
            low, high = lows, highs
            f, cut = split[node].T
            node = 2 * node + ((f >= 0) & (binned[np.arange(len(rows)), f] > cut))
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, bend, inner + 1)
        model.leaf[t] = rate * np.clip(g / (h + l2), low, high)
        logit += model.leaf[t][node]
    return model
