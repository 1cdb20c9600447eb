"""Generalised additive model with pairwise interactions, boosted one feature at a time.

Each feature is cut into bins, and each round adds a small tree over the bins of one feature to that
feature's table, in turn. The strongest pairs of features then get tables of their own in the same
way. A row's score is the sum of one table entry for each feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _small_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smallest: float, calm: float) -> np.ndarray:
    """Value for each bin from a tree with at most `leaves` leaves that cuts the bins into ranges."""
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    ranges = [(0, len(gradient))]

    def best(a: int, b: int) -> tuple[float, int]:
        cut = np.arange(a + 1, b)
        if len(cut) == 0:
            return 0.0, a
        left, right = w[cut] - w[a], w[b] - w[cut]
        gain = (g[cut] - g[a]) ** 2 / (left + calm) + (g[b] - g[cut]) ** 2 / (right + calm) - (g[b] - g[a]) ** 2 / (w[b] - w[a] + calm)
        gain[(left < smallest) | (right < smallest)] = 0
        at = int(np.argmax(gain))
        return float(gain[at]), int(cut[at])

    while len(ranges) < leaves:
        gain, cut, number = max((*best(a, b), i) for i, (a, b) in enumerate(ranges))
        if gain <= 1e-9:
            break
        a, b = ranges[number]
        ranges[number : number + 1] = [(a, cut), (cut, b)]
    values = np.zeros(len(gradient))
    for a, b in ranges:
        values[a:b] = (g[b] - g[a]) / (w[b] - w[a] + calm)
    return values


@dataclass
class AdditiveModel:
    """Lookup tables of a fitted model; `score` adds one entry of each."""

    cuts: list[np.ndarray]
    start: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)
    coarse: int = 8

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, features[:, i], side="right") for i, c in enumerate(self.cuts)], axis=1)

    def _pair_bins(self, bins: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
        a, b = (bins[:, i] * self.coarse // (len(self.cuts[i]) + 1) for i in pair)
        return a * self.coarse + b

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self._bins(features)
        total = np.full(len(features), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for pair, table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[self._pair_bins(bins, pair)]
        return _sigmoid(total)


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, n_bins: int = 64, n_pairs: int = 6, calm: float = 1.0) -> AdditiveModel:
    """Fit tables to 0/1 labels. With one label only, the model gives its share for every row.

    `rounds` passes are made over all features, then half as many over the `n_pairs` pairs that
    explain most of what the single features leave.
    """
    quantiles = np.linspace(0, 1, n_bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(f, quantiles)) if len(f) else np.zeros(0) for f in features.T])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.start = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    if len(np.unique(labels)) < 2:
        return model
    bins = model._bins(features)
    total = np.full(len(labels), model.start)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = _sigmoid(total)
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            gradient, weight = residuals()
            step = rate * _small_tree(np.bincount(bins[:, i], gradient, len(table)), np.bincount(bins[:, i], weight, len(table)), 4, 1.0, calm)
            table += step
            total += step[bins[:, i]]
    size = model.coarse**2
    gradient, weight = residuals()

    def gain(pair: tuple[int, int]) -> float:
        cells = model._pair_bins(bins, pair)
        return float((np.bincount(cells, gradient, size) ** 2 / (np.bincount(cells, weight, size) + calm)).sum())

    model.pairs = sorted(combinations(range(len(model.cuts)), 2), key=gain, reverse=True)[:n_pairs]
    cells = [model._pair_bins(bins, pair) for pair in model.pairs]
    model.pair_tables = [np.zeros(size) for _ in model.pairs]
    for _ in range(rounds // 2):
        for table, cell in zip(model.pair_tables, cells, strict=True):
            gradient, weight = residuals()
            g, w = (np.bincount(cell, x, size).reshape(model.coarse, -1) for x in (gradient, weight))
            # one cut along the first feature, and one along the second on either side of it
            rows = _small_tree(g.sum(axis=1), w.sum(axis=1), 2, 1.0, calm)
            upper = rows == rows[0]
            step = np.zeros_like(g)
            for part in (upper, ~upper):
                if part.any():
                    step[part] = _small_tree(g[part].sum(axis=0), w[part].sum(axis=0), 2, 1.0, calm)
            step = rate * step.ravel()
            table += step
            total += step[cell]
    return model
