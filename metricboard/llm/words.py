"""Word and shingle helpers that run inside tasks, on one document at a time.

A word is a maximal run of characters other than the space and the five ASCII
control characters from tab to carriage return. `bytes.split` cuts UTF-8 text
at exactly these, so words are bytes and no pattern is needed.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 400_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word, remembered between documents."""

    def __init__(self, seed: int = 0) -> None:
        super().__init__()
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word, self.seed)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of the input."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Order-sensitive hash of each run of `width` word hashes (none if fewer).

    Hashes of runs of 1, 2, 4, ... words are joined as the binary digits of
    the width ask for.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out, done, run, size = np.full(n, width, np.uint64), 0, hashes, 1
    while True:
        if width & size:
            out = mixed(mixed(out) + run[done : done + n])
            done += size
        if done == width:
            return out
        run = mixed(mixed(run[:-size]) + run[size:])
        size *= 2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of `width` values (none if fewer)."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, an empty one none."""
    if not len(hashes):
        return hashes
    return np.unique(window_hashes(hashes, min(width, len(hashes))))
