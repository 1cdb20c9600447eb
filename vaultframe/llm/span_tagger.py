"""Linear-chain conditional random field with two tags, for marking spans of words.

All texts of a batch form one chain: at the first word of a text, the chain forgets what came before.
Forward and backward messages are computed for many stretches of the chain at once, from products of
the 2 x 2 matrices of each stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 20


def _stretches(potentials: np.ndarray) -> np.ndarray:
    """Cut a chain of 2 x 2 matrices into equal stretches: step, row, column, stretch."""
    n = len(potentials)
    steps = max(1, int(np.sqrt(n)))
    padding = -n % steps
    whole = np.concatenate([potentials, np.full((padding, 2, 2), 0.5)]) if padding else potentials
    return np.ascontiguousarray(whole.reshape(-1, steps, 2, 2).transpose(1, 2, 3, 0))


def _messages(cut: np.ndarray) -> np.ndarray:
    """Normalised row vector after each matrix of the chain, for a chain in stretches."""
    steps, _, _, stretches = cut.shape
    product = np.repeat(np.eye(2)[:, :, None], stretches, axis=2)
    for step in range(steps):
        product = product[:, 0][:, None] * cut[step, 0] + product[:, 1][:, None] * cut[step, 1]
        product /= product.sum(axis=(0, 1))
    before = np.empty((2, stretches))
    a = b = 0.5
    for i, ((p, q), (r, s)) in enumerate(product.transpose(2, 0, 1).tolist()):
        before[:, i] = a, b
        a, b = a * p + b * r, a * q + b * s
        a, b = a / (a + b), b / (a + b)
    out = np.empty((steps, 2, stretches))
    for step in range(steps):
        before = before[0] * cut[step, 0] + before[1] * cut[step, 1]
        before = before / before.sum(axis=0)
        out[step] = before
    return out.transpose(2, 0, 1).reshape(-1, 2)


def chain_marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 at every word, and of each pair of tags at every word and the one before.

    `scores` are the words' own scores for tag 1, `first` marks first words of texts, `moves` holds
    the scores for going from one tag to another and `opening` those for starting with each tag.
    """
    n = len(scores)
    if n == 0:
        return np.zeros(0), np.zeros((0, 2, 2))
    own = np.exp(np.clip(scores, -25, 25))
    potentials = np.where(first[:, None, None], np.exp(opening)[None, None, :], np.exp(moves)[None])
    potentials = potentials * np.stack([np.ones(n), own], axis=1)[:, None, :]
    potentials /= potentials.sum(axis=(1, 2), keepdims=True)
    forward = _messages(_stretches(potentials))[:n]
    # the same from the other end; the last word has no message from behind
    turned = np.concatenate([np.full((1, 2, 2), 0.25), potentials[:0:-1].transpose(0, 2, 1)])
    backward = _messages(_stretches(turned))[:n][::-1]
    both = forward * backward
    single = both[:, 1] / both.sum(axis=1)
    before = np.concatenate([[[0.5, 0.5]], forward[:-1]])
    pairs = before[:, :, None] * potentials * backward[:, None, :]
    return single, pairs / pairs.sum(axis=(1, 2), keepdims=True)


@dataclass
class SpanTagger:
    """Weights of hashed word features, of moves between tags and of the first tag."""

    weights: np.ndarray
    moves: np.ndarray
    opening: np.ndarray

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of tag 1 for each word; `features` has one row of feature numbers a word."""
        return chain_marginals(self.weights[features].sum(axis=1), first, self.moves, self.opening)[0]


def fit_span_tagger(features: np.ndarray, first: np.ndarray, tags: np.ndarray, rounds: int = 30, rate: float = 1.0, decay: float = 1e-3) -> SpanTagger:
    """Fit to tagged words by gradient steps whose size adapts to each weight."""
    used, rows = np.unique(features, return_inverse=True)
    rows = rows.reshape(features.shape)
    weights, moves, opening = np.zeros(len(used)), np.zeros((2, 2)), np.zeros(2)
    squares = [np.full(x.shape, 1e-6) for x in (weights, moves, opening)]
    follows = ~first
    follows[:1] = False
    counts = np.zeros((2, 2))
    np.add.at(counts, (tags[:-1][follows[1:]], tags[1:][follows[1:]]), 1)
    starts = np.bincount(tags[first], minlength=2)
    for _ in range(rounds if len(tags) else 0):
        single, pairs = chain_marginals(weights[rows].sum(axis=1), first, moves, opening)
        missing = tags - single
        slopes = (
            np.bincount(rows.ravel(), np.repeat(missing, rows.shape[1]), len(used)) - decay * weights,
            counts - pairs[follows].sum(axis=0) - decay * moves,
            starts - np.array([(1 - single[first]).sum(), single[first].sum()]) - decay * opening,
        )
        for value, square, slope in zip((weights, moves, opening), squares, slopes, strict=True):
            square += slope * slope
            value += rate * slope / np.sqrt(square)
    table = np.zeros(1 << FEATURE_BITS)
    table[used] = weights
    return SpanTagger(table, moves, opening)
