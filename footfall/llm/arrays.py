"""Word and window hashes of whole texts as NumPy arrays, for use inside tasks.

A chunk is a run of neighbouring texts of one Arrow batch, about ``CHUNK_BYTES``
long, so that memory stays bounded whatever the batch holds; a longer text is a
chunk of its own. Null texts count as empty. Hashes are 64-bit polynomials with
a final mix; they depend on the content alone, so that tasks agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: True for the ASCII white space that separates words: space and 0x09 to 0x0D.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_byte_values = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Chunk(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 2`` of a batch, as one byte array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk: a hash and byte range each; text i owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of neighbouring texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first : last + 1]
        yield Chunk(first, data[own[0] : own[-1]], own - own[0])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK_BYTES + 1), base)
        known[0] = 1
        known = _powers[int(base)] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def range_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of symbols[start:end] for every given range; equal ranges hash alike wherever they lie."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _power(_BASE, len(symbols)), out=sums[1:])
    values = (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(symbols) + 1)[starts]
    return mixed(values + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _byte_values[data]


def chunk_words(chunk: Chunk, separators: np.ndarray = WHITE_SPACE) -> Words:
    """The maximal runs of bytes outside ``separators``, never across two texts."""
    data, offsets = chunk.data, chunk.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(range_hashes(byte_symbols(data), starts, ends), starts, ends, np.searchsorted(starts, offsets))


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring symbols, by its start."""
    starts = np.arange(max(0, len(symbols) - size + 1))
    return range_hashes(symbols, starts, starts + size)


def window_owners(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie in one text, and the text of each."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    owners = np.repeat(np.arange(len(counts)), counts)
    firsts = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) - firsts[owners] + bounds[:-1][owners], owners


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``size`` that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, total), -1)
    return np.cumsum(change[:-1]) > 0


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbouring hashes, the position of its least one, the first of equals."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 28) - 1)
    keys = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    keys[: len(hashes)] = (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    picked = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & low).astype(np.int64)
    # The keys hold the last 28 bits of a position; the run's own place tells the rest.
    return np.arange(n) + (picked - np.arange(n) & int(low))
