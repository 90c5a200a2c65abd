"""Equal stretches of text found by hash and confirmed byte by byte."""

from __future__ import annotations

import numpy as np

from claimwise.llm.arrays import chunks, gathered


def same_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, like: np.ndarray) -> bool:
    """Whether each span holds the same bytes as the span that ``like`` names for it."""
    lengths = ends - starts
    if not np.array_equal(lengths, lengths[like]):
        return False
    others = np.flatnonzero(like != np.arange(len(like)))
    starts, lengths, like = starts[others], lengths[others], starts[like[others]]
    return all(np.array_equal(data[gathered(starts[lo:hi], lengths[lo:hi])],
                              data[gathered(like[lo:hi], lengths[lo:hi])])
               for lo, hi in chunks(lengths))


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray,
                   tags: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(number of each span's content, the first span with each content). Spans are alike if
    their bytes are, and their ``tags`` if given. Hashes must agree for spans that are alike."""
    _, firsts, codes = np.unique(hashes, return_index=True, return_inverse=True)
    like = firsts[codes]
    if not same_bytes(data, starts, ends, like) or (tags is not None and not np.array_equal(tags, tags[like])):
        tags = np.zeros(len(starts), np.int64) if tags is None else tags
        whole = np.array([b"%d:" % t + data[a:b].tobytes() for a, b, t in zip(starts, ends, tags)], object)
        _, firsts, codes = np.unique(whole, return_index=True, return_inverse=True)
    return codes, firsts
