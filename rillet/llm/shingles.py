"""Word shingles of texts as 64-bit hashes, made from whole batches of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rillet.llm.arrow_text import text_bytes

#: An odd number with well spread bits, for multiplicative hashing.
MIX = np.uint64(0x9E3779B97F4A7C15)
WHITE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def _byte_values() -> np.ndarray:
    """A random value for each byte; A-Z have those of a-z."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


def _words_in(data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``data``; a word ends at white space and where a text begins."""
    solid = ~np.isin(data, WHITE)
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[begin] = solid[begin]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.flatnonzero(solid)
    runs = np.searchsorted(place, starts)
    lengths = np.diff(np.append(runs, len(place)))
    powers = np.cumprod(np.full(lengths.max() + 1, MIX | np.uint64(1), np.uint64))
    inside = np.arange(len(place)) - np.repeat(runs, lengths)
    hashes = np.add.reduceat(_byte_values()[data[place]] * powers[inside], runs)
    hashes ^= hashes >> np.uint64(32)
    return starts, hashes * MIX


def word_hashes(data: np.ndarray, bounds: np.ndarray, most: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words, and where each text's words begin and the last end.

    About ``most`` bytes are looked at together, because the arrays for them are forty times as large.
    """
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = min(at + most, len(data))
        while end < len(data) and data[end] not in WHITE:
            end += 1
        inner = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at
        found, hashed = _words_in(data[at:end], inner)
        starts.append(found + at)
        hashes.append(hashed)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def _fold(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` words in a row."""
    folded = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for i in range(size):
        folded = (folded ^ words[i : i + len(folded)]) * MIX
        folded ^= folded >> np.uint64(29)
    return folded


def shingle_sets(texts: pa.LargeStringArray, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; a text with fewer words is one shingle, one without words has none."""
    words, bounds = word_hashes(*text_bytes(texts))
    every = _fold(words, size)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            yield np.unique(every[start : end - size + 1])
        else:
            yield _fold(words[start:end], end - start) if end > start else every[:0]
