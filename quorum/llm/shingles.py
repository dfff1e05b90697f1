"""Sets of hashed word shingles, computed on whole batches of text with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once. The arrays for it then stay in a core's cache.
SLICE_BYTES = 1 << 18
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_SHIFTS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def _word_hashes(data: np.ndarray, starts: np.ndarray, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and, per text, the number of words
    before it; ``starts`` has where each text begins, ``up`` and ``down`` the
    powers of the base and of its inverse."""
    inside = ~_SPACES[data]
    first, last = inside.copy(), inside.copy()
    border = np.zeros(len(data) + 1, bool)
    border[starts] = True
    first[1:] &= ~inside[:-1] | border[1:-1]
    last[:-1] &= ~inside[1:] | border[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0)) if len(begin) else sums[:0]
    return mix((sums[end] - before) * down[begin]), np.searchsorted(begin, starts)


def shingle_sets(texts: pa.Array, size: int = 3) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    Words are runs of non-whitespace with A-Z lower-cased. A text of fewer
    words has one shingle, the whole sequence; one without words has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    lengths = np.asarray(pc.binary_length(texts))
    longest = max(min(int(lengths.sum()), SLICE_BYTES), int(lengths.max(initial=0))) + 1
    up, down = _powers(_BASE, longest), _powers(pow(_BASE, -1, 1 << 64), longest)
    for at, upto in _slices(lengths):
        part = texts.slice(at, upto - at)
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        whole = part.buffers()[2]
        data = np.frombuffer(whole, np.uint8)[offsets[0] : offsets[-1]] if whole else np.zeros(0, np.uint8)
        hashes, first = _word_hashes(data, offsets[:-1] - offsets[0], up, down)
        bounds = np.append(first, len(hashes)).tolist()
        runs = sum(hashes[i : len(hashes) - size + 1 + i] * (_SHIFTS[i % 3] + np.uint64(2 * i)) for i in range(size)) \
            if len(hashes) >= size else hashes[:0]
        runs = mix(runs)
        for i, j in zip(bounds, bounds[1:], strict=False):
            if j - i >= size:
                yield np.unique(runs[i : j - size + 1])
            elif j > i:
                short = sum(int(h) * (2 * k + 3) for k, h in enumerate(hashes[i:j])) + j - i
                yield mix(np.array([short % (1 << 64)], np.uint64))
            else:
                yield hashes[:0]


def _slices(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``SLICE_BYTES`` together, or of one text."""
    start = total = 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > SLICE_BYTES:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)
