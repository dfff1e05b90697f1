"""Canonical Huffman coding of ids with a limit on the length of a code.

A stream of ids is decoded from many checkpoints at once: the bit offset of
every ``CHECKPOINT_IDS``-th id is kept, and all stretches between them advance
together, one table look-up per id.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code (0 if its count is 0), by package-merge: the
    shortest total for ``counts`` under the limit. The limit rises if there
    are too many symbols for it."""
    symbols = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        out[symbols] = 1
        return out
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    leaves = counts[symbols].astype(np.int64)
    max_bits = max(max_bits, int(len(symbols) - 1).bit_length())
    level, is_leaf = leaves, []
    for _ in range(max_bits):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1) if is_leaf else level[:0]
        both = np.concatenate([leaves, packages])
        order = np.argsort(both, kind="stable")
        level = both[order]
        is_leaf.append(order < len(leaves))
    # The cheapest items of the last level, and what their packages hold, level by level.
    wanted = 2 * len(symbols) - 2
    for leaf in reversed(is_leaf):
        chosen = int(leaf[:wanted].sum())
        out[symbols[:chosen]] += 1
        wanted = 2 * (wanted - chosen)
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol: by length, then by symbol, counting up."""
    codes = np.zeros(len(lengths), np.uint64)
    code = previous = 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for symbol in order[lengths[order] > 0].tolist():
        code <<= int(lengths[symbol]) - previous
        previous = int(lengths[symbol])
        codes[symbol] = code
        code += 1
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of ``ids`` as big-endian 64-bit words, and the checkpoints."""
    if not len(ids):
        return b"", np.zeros(0, np.uint32)
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    word, room = starts >> 6, 64 - (starts & 63) - bits
    code = codes[ids]
    over = np.flatnonzero(room < 0)  # codes that run on into the next word
    left = code << np.maximum(room, 0).astype(np.uint64)
    left[over] = code[over] >> (-room[over]).astype(np.uint64)
    words = np.zeros((int(ends[-1]) >> 6) + 1, np.uint64)
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    words[word[first]] = np.bitwise_or.reduceat(left, first)
    words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes(), starts[::CHECKPOINT_IDS].astype(np.uint32)


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Symbol and code length for every string of as many bits as the longest code."""
    bits = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    packed = order.astype(np.int64) << 6 | lengths[order]
    table = np.repeat(packed, 1 << (bits - lengths[order].astype(np.int64)))
    return np.append(table, np.zeros((1 << bits) - len(table), np.int64)), bits


def decode(data: bytes, checkpoints: np.ndarray, n: int, table: np.ndarray, bits: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` wrote."""
    words = np.append(np.frombuffer(data, ">u8").astype(np.uint64), np.zeros(2, np.uint64))
    at = checkpoints.astype(np.int64)
    out = np.empty((CHECKPOINT_IDS, len(at)), np.uint32)
    for i in range(min(CHECKPOINT_IDS, n)):
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        seen = words[word] << shift | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift)
        found = table[seen >> np.uint64(64 - bits)]
        out[i] = found >> 6
        # The last stretch can end early; it then idles at the end of the data.
        at = np.minimum(at + (found & 63), (len(words) - 2) << 6)
    return out.T.reshape(-1)[:n]
