"""Sets of word shingles of whole texts, and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import chunk_words, mixed, range_hashes, text_chunks, window_owners

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_odd = np.random.default_rng(77).integers(0, 1 << 32, (2, 1024), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk: its first text, the sorted distinct shingles text by text, and where each text's begin.

    ASCII capitals count as small. A text of fewer words than ``size`` has its
    whole sequence as one shingle; a text without words has none.
    """
    for chunk in text_chunks(column):
        words = chunk_words(chunk._replace(data=LOWER[chunk.data]))
        starts, owners = window_owners(words.bounds, size)
        counts = np.diff(words.bounds)
        short = np.flatnonzero((counts > 0) & (counts < size))
        starts = np.r_[starts, words.bounds[short]]
        owners = np.r_[owners, short]
        values = range_hashes(words.hashes, starts, np.minimum(starts + size, words.bounds[owners + 1]))
        order = np.lexsort((values, owners))
        values, owners = values[order], owners[order]
        new = np.r_[True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])][: len(values)]
        values, owners = values[new], owners[new]
        yield chunk.first, values, np.searchsorted(owners, np.arange(len(counts) + 1))


def signatures(values: np.ndarray, bounds: np.ndarray, coordinates: int, minima: int) -> np.ndarray:
    """A row for each text: every coordinate joins the least values of ``minima`` permutations. Empty sets get zeros."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, coordinates), np.uint64)
    if not len(full):
        return out
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    for c in range(coordinates):
        joined = np.full(len(full), c, np.uint64)
        for m in range(minima):
            k = c * minima + m
            # Multiply and fold: the low bits of a product depend on few bits, its high bits on all.
            spread = (low ^ _odd[1, k]) * _odd[0, k]
            spread = (spread ^ (spread >> np.uint32(15)) ^ high) * _odd[1, k]
            least = np.minimum.reduceat(spread ^ (spread >> np.uint32(16)), bounds[full])
            joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + least)
        out[full, c] = joined
    return out
