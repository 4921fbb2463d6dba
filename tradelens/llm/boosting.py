"""Gradient-boosted decision trees for yes-or-no labels, in numpy.

All trees live in flat node arrays, so scoring moves every row down every tree
with a few array look-ups. A feature can be declared monotonic: the score then
never falls (+1) or never rises (-1) as the feature grows, whatever the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

L2 = 1.0
BINS = 64


@dataclass(frozen=True)
class Forest:
    """``roots`` start the trees; node i goes to ``left[i]`` if x[feature[i]] <= threshold[i], else ``right[i]``.

    Leaves point to themselves and hold a ``value``; ``base`` and the values of
    the leaves a row ends in add up to the log-odds of yes.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows, node = np.arange(len(x))[:, None], np.broadcast_to(self.roots, (len(x), len(self.roots)))
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(axis=1)))


class _Grower:
    """Grows trees on binned features; children of a monotonic split keep to either side of its middle value."""

    def __init__(self, x: np.ndarray, monotone: np.ndarray, depth: int, min_weight: float, rate: float):
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        self.cuts = cuts
        self.bins = np.stack([np.searchsorted(k, c, side="left") for k, c in zip(cuts, x.T)], axis=1)
        self.monotone, self.depth, self.min_weight, self.rate = monotone, depth, min_weight, rate
        self.nodes: list[list[float]] = []  # feature, threshold, left, right, value

    def grow(self, rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float, depth: int, out: np.ndarray) -> int:
        at = len(self.nodes)
        value = float(np.clip(-g[rows].sum() / (h[rows].sum() + L2), low, high))
        self.nodes.append([0, np.inf, at, at, self.rate * value])
        split = self._best(rows, g, h, low, high) if depth else None
        if split is None:
            out[rows] = self.rate * value
            return at
        feature, cut, middle = split
        goes_left = self.bins[rows, feature] <= cut
        sides = [(low, high), (low, high)]
        if self.monotone[feature]:
            sides = [(low, middle), (middle, high)][:: int(self.monotone[feature])]
        left = self.grow(rows[goes_left], g, h, *sides[0], depth - 1, out)
        right = self.grow(rows[~goes_left], g, h, *sides[1], depth - 1, out)
        self.nodes[at] = [feature, float(self.cuts[feature][cut]), left, right, 0.0]
        return at

    def _best(self, rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float):
        best, most = None, 1e-6
        total_g, total_h = g[rows].sum(), h[rows].sum()

        def gain(gs, hs, value):
            return -(gs * value + 0.5 * (hs + L2) * value**2)

        whole = gain(total_g, total_h, np.clip(-total_g / (total_h + L2), low, high))
        for f in range(self.bins.shape[1]):
            n = len(self.cuts[f])
            gl = np.bincount(self.bins[rows, f], weights=g[rows], minlength=n + 1).cumsum()[:n]
            hl = np.bincount(self.bins[rows, f], weights=h[rows], minlength=n + 1).cumsum()[:n]
            gr, hr = total_g - gl, total_h - hl
            vl, vr = (np.clip(-a / (b + L2), low, high) for a, b in ((gl, hl), (gr, hr)))
            gains = gain(gl, hl, vl) + gain(gr, hr, vr) - whole
            gains[(hl < self.min_weight) | (hr < self.min_weight) | (self.monotone[f] * (vr - vl) < 0)] = 0
            if n and gains.max() > most:
                cut = int(gains.argmax())
                best, most = (f, cut, float(vl[cut] + vr[cut]) / 2), gains[cut]
        return best


def fit_forest(
    x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, min_weight: float = 2.0
) -> Forest:
    """Fit to the rows of ``x`` and labels ``y`` of 0 and 1; ``monotone`` has -1, 0 or 1 for each feature.

    Without rows, every probability is one half.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    score, roots = np.full(len(y), base), []
    grower = _Grower(x if len(x) else np.zeros((1, x.shape[1])), np.array(monotone), depth, min_weight, rate)
    for _ in range(trees if len(y) else 1):
        p = 1 / (1 + np.exp(-score))
        step = np.zeros(len(y))
        roots.append(grower.grow(np.arange(len(y)), p - y, p * (1 - p), -np.inf, np.inf, depth, step))
        score += step
    nodes = np.array(grower.nodes)
    feature, left, right = (nodes[:, i].astype(np.int64) for i in (0, 2, 3))
    return Forest(base, depth, np.array(roots), feature, nodes[:, 1], left, right, nodes[:, 4])
