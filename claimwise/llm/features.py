"""Hashed features of texts and generalised linear models over them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from claimwise.llm.arrays import LOWER, mixed, prefix_hashes, span_hashes, word_spans

SIZE = 1 << 18
BEGINNING = 5


class Rows:
    """Sparse rows: the features ``index`` of row k, with ``value``, from ends[k] on."""

    def __init__(self, counts: np.ndarray, index: np.ndarray, value: np.ndarray):
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.n, self.index, self.value = len(counts), index, value

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.index] * self.value, self.n)

    def sum_by_feature(self, factor: np.ndarray) -> np.ndarray:
        return np.bincount(self.index, factor[self.row] * self.value, SIZE)


def distinct_features(text: np.ndarray, feature: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features per text, features, times each occurs in its text)."""
    keys, times = np.unique(text.astype(np.int64) * SIZE + feature, return_counts=True)
    return np.bincount(keys // SIZE, minlength=texts), keys % SIZE, times


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every lower-cased word without its outer punctuation, and of
    its first BEGINNING bytes, which inflected and compound words share."""
    data = LOWER[data]
    starts, ends, counts = word_spans(data, offsets)
    mark = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\"'()[]{}*_-"])
    for _ in range(3):
        starts = starts + (mark[data[starts]] & (ends - starts > 1))
        ends = ends - (mark[data[ends - 1]] & (ends - starts > 1))
    sums, text = prefix_hashes(data), np.repeat(np.arange(len(counts)), counts)
    whole = hashed(span_hashes(sums, starts, ends))
    begun = hashed(span_hashes(sums, starts, np.minimum(starts + BEGINNING, ends)) + np.uint64(1))
    return np.tile(text, 2), np.concatenate((whole, begun))


def hashed(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes) % np.uint64(SIZE)).astype(np.int64)


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam with a falling rate over the full gradient."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        at -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return at
