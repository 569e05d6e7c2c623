"""64-bit hashes of the words and word shingles of many texts at once, on Arrow buffers.

A word's hash comes from differences of one running sum over all bytes, so no
Python object is made per word.  Words are runs of bytes other than ASCII
white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # the arrays made from a slice take many times its size
KEPT_POWERS = 8 << 20
_BASE = 0x9E3779B97F4A7C15
_random = np.random.Generator(np.random.PCG64(20))
_CODES = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_PLACES = _random.integers(1, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """``base ** i`` (or its inverse) modulo 2**64 for i below ``n``; kept for the next call."""
    name = "inverse" if inverse else "plain"
    if len(_powers.get(name, ())) < n:
        factor = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        out = np.full(max(n, SLICE_BYTES), factor, np.uint64)
        out[0] = 1
        if n > KEPT_POWERS:
            return np.cumprod(out, dtype=np.uint64)
        _powers[name] = np.cumprod(out, dtype=np.uint64)
    return _powers[name][:n]


def running_hash(data: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Sums from which ``window_hash`` takes the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data)), out=sums[1:])
    return sums


def window_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def text_slices(texts: pa.StringArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of parts of about ``size`` bytes, or of one longer text."""
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, stop, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    apart = ~inside
    first[1:] &= apart[:-1]
    last[:-1] &= apart[1:]
    bounds = offsets[:-1][offsets[:-1] < len(data)]
    first[bounds] = inside[bounds]
    last[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return window_hash(running_hash(data), starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text with fewer words has its whole sequence as its only run; one
    without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    run_bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(runs)])
    at = np.arange(run_bounds[-1]) + np.repeat(bounds[:-1] - run_bounds[:-1], runs)
    room = np.repeat(counts, runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for i in range(size):
        out += np.where(room > i, padded[at + i], np.uint64(0)) * _PLACES[i]
    return mix(out), run_bounds
