"""Repeated word sequences of texts, found with suffix arrays."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np


def repeat_lengths(texts: Sequence[Sequence[bytes]]) -> np.ndarray:
    """For every word of ``texts``, one after another: how many words from there on are found twice.

    The value is the length of the longest word sequence that starts at this
    word and occurs at another place of the same text, overlaps included: the
    deepest longest-common-prefix interval of the text's suffix array that
    holds the suffix.  All texts share one array, in which no word of one
    text equals one of another.
    """
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((ids[w] for text in texts for w in text), dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    return _longest_shared_prefix(owner * max(1, len(ids)) + words)


def _longest_shared_prefix(words: np.ndarray) -> np.ndarray:
    """Per suffix of ``words``, its longest common prefix with a neighbour in the suffix array."""
    n = len(words)
    best = np.zeros(n, dtype=np.int64)
    if n < 2:
        return best
    _, group, sizes = np.unique(words, return_inverse=True, return_counts=True)
    rank = np.append((np.cumsum(sizes) - sizes)[group], -1)
    tied = np.flatnonzero(sizes[group] > 1)
    levels, width = [rank.astype(np.int32)], 1
    while len(tied):  # ranks by 1, 2, 4 ... words; only ties are sorted further
        following = rank[np.minimum(tied + width, n)] + 1
        order = np.lexsort((following, rank[tied]))
        tied, following = tied[order], following[order]
        old = rank[tied]
        place = np.arange(len(tied))
        new_old = np.append(True, old[1:] != old[:-1])
        new = new_old | np.append(True, following[1:] != following[:-1])
        begin = np.maximum.accumulate(np.where(new, place, 0))
        rank[tied] = old + begin - np.maximum.accumulate(np.where(new_old, place, 0))
        alone = new & np.append(new[1:], True)
        tied, width = tied[~alone], 2 * width
        levels.append(rank.astype(np.int32))
    suffixes = np.argsort(rank[:n])
    a, b = suffixes[:-1], suffixes[1:]
    same = levels[0][a] == levels[0][b]
    a, b = a[same], b[same]
    shared = np.zeros(len(a), dtype=np.int64)
    for k in reversed(range(len(levels))):
        equal = levels[k][np.minimum(a + shared, n)] == levels[k][np.minimum(b + shared, n)]
        shared[equal] += 1 << k
    np.maximum.at(best, a, shared)
    np.maximum.at(best, b, shared)
    return best


def covered(lengths: np.ndarray, least: int, span: int | None = None) -> np.ndarray:
    """Which words lie in the union of the repeats of at least ``least`` words.

    ``span`` marks that many words of each repeat's start instead of all of it.
    """
    starts = np.flatnonzero(lengths >= least)
    ends = starts + (span or lengths[starts])
    n = len(lengths) + 1
    return np.cumsum(np.bincount(starts, minlength=n) - np.bincount(ends, minlength=n))[:-1] > 0
