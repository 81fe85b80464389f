"""Gradient-boosted trees in numpy: complete trees in flat node arrays.

A tree of depth ``d`` has ``2**d - 1`` inner nodes and ``2**d`` leaves, stored
level by level, so that scoring is ``d`` vectorised steps for a whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    feature: np.ndarray     # tree x inner node
    threshold: np.ndarray   # tree x inner node; a larger value goes right
    value: np.ndarray       # tree x leaf, in log odds
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row."""
        out = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            out += value[node - len(feature)] if len(rows) else 0
        return out


def _best_split(grads, hess, total_g, total_h, monotone, low, high, ridge):
    """Best (gain, feature, bin, left value, right value) from binned sums, or None.

    A split whose leaf values would run against a constrained feature is not
    considered.
    """
    left_g, left_h = grads.cumsum(1)[:, :-1], hess.cumsum(1)[:, :-1]
    right_g, right_h = total_g - left_g, total_h - left_h
    left = np.clip(-left_g / (left_h + ridge), low, high)
    right = np.clip(-right_g / (right_h + ridge), low, high)
    gain = (-(left_g * left + 0.5 * (left_h + ridge) * left ** 2)
            - (right_g * right + 0.5 * (right_h + ridge) * right ** 2))
    whole = np.clip(-total_g / (total_h + ridge), low, high)
    gain += total_g * whole + 0.5 * (total_h + ridge) * whole ** 2
    allowed = (monotone[:, None] * (right - left) >= 0) & (left_h > 1) & (right_h > 1)
    gain = np.where(allowed, gain, -np.inf)
    f, b = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[f, b] <= 1e-6:
        return None
    return f, b, left[f, b], right[f, b]


def fit(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 4,
        rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Boost logistic loss over binned features.

    ``monotone`` holds +1, -1 or 0 for each feature: label 1 may only get
    likelier, less likely, or either way as it grows.  Bounds passed down to the
    children keep this true for whole trees and so for their sum.  Without both
    labels present the model is a constant.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner, width = 2 ** depth - 1, rows.shape[1]
    if len(np.unique(labels)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], 1)
    margin = np.full(len(rows), base)
    all_f, all_t, all_v = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        g, h = chance - labels, chance * (1 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        members = {0: np.arange(len(rows))}
        for node in range(inner):
            at = members.pop(node)
            low[[2 * node + 1, 2 * node + 2]], high[[2 * node + 1, 2 * node + 2]] = low[node], high[node]
            flat = (binned[at] + np.arange(width) * BINS).ravel()
            sums = [np.bincount(flat, np.repeat(x[at], width), width * BINS).reshape(width, BINS) for x in (g, h)]
            split = _best_split(*sums, g[at].sum(), h[at].sum(), monotone, low[node], high[node], ridge)
            if split is None:
                members[2 * node + 1], members[2 * node + 2] = at, at[:0]
                continue
            f, b, left, right = split
            # A bin past the last edge cannot be chosen with rows on both sides.
            feature[node], threshold[node] = f, edges[f][b]
            if monotone[f]:
                middle = (left + right) / 2
                (high if monotone[f] > 0 else low)[2 * node + 1] = middle
                (low if monotone[f] > 0 else high)[2 * node + 2] = middle
            right_side = binned[at, f] > b
            members[2 * node + 1], members[2 * node + 2] = at[~right_side], at[right_side]
        value = np.zeros(inner + 1)
        for leaf in range(inner + 1):
            at, node = members[inner + leaf], inner + leaf
            # An empty leaf lies behind a split that sends all rows left; no row reaches it.
            value[leaf] = rate * np.clip(-g[at].sum() / (h[at].sum() + ridge), low[node], high[node])
            margin[at] += value[leaf]
        all_f.append(feature), all_t.append(threshold), all_v.append(value)
    return Trees(np.array(all_f), np.array(all_t), np.array(all_v), base)
