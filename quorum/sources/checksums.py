"""CRC-32C of many byte strings at once, with NumPy.

The checksum of two joined strings is that of the first, moved past the length
of the second, XOR that of the second. So the checksums of single bytes are
joined in pairs, then in pairs of pairs, over whole arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

POLYNOMIAL = 0x82F63B78
BLOCK = 1 << 18


def _start() -> bytes:
    """Four bytes that take the register from zero to its starting value, all ones."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = ((register ^ POLYNOMIAL) << 1 | 1) if register >> 31 else register << 1
    return register.to_bytes(4, "little")


START = _start()


@lru_cache(maxsize=None)
def _tables(level: int) -> np.ndarray:
    """For each byte of a register, its part of the register after 2^level zero bytes."""
    if level:
        return _past_zeros(_tables(level - 1), level - 1)
    registers = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    for _ in range(8):
        registers = (registers >> 1) ^ np.where(registers & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return registers


def _past_zeros(registers: np.ndarray, level: int) -> np.ndarray:
    t = _tables(level)
    low, high = t[0][registers & 255] ^ t[1][registers >> 8 & 255], t[2][registers >> 16 & 255] ^ t[3][registers >> 24]
    return low ^ high


def _joined(rows: np.ndarray) -> np.ndarray:
    """The register after each row of bytes, from zero; rows are 2^n bytes wide."""
    registers, level = _tables(0)[0][rows], 0
    while registers.shape[1] > 1:
        registers = _past_zeros(registers[:, 0::2], level) ^ registers[:, 1::2]
        level += 1
    return registers[:, 0]


def crc32c(values: Sequence[bytes]) -> np.ndarray:
    """The CRC-32C of each value."""
    out = np.zeros(len(values), dtype=np.uint32)
    widths: dict[int, list[int]] = {}
    for i, value in enumerate(values):
        widths.setdefault(min(BLOCK, 1 << (len(value) + 3).bit_length()), []).append(i)
    for width, members in widths.items():
        if width == BLOCK:
            for i in members:
                data = START + values[i]
                # Zeros in front leave a register of zero as it is.
                register = _joined(np.frombuffer(data[: len(data) % BLOCK].rjust(BLOCK, b"\0"), np.uint8)[None])
                for at in range(len(data) % BLOCK, len(data), BLOCK):
                    block = np.frombuffer(data, np.uint8, BLOCK, at)[None]
                    register = _past_zeros(register, BLOCK.bit_length() - 1) ^ _joined(block)
                out[i] = register[0]
            continue
        step = BLOCK // width
        for at in range(0, len(members), step):
            part = members[at : at + step]
            rows = np.frombuffer(b"".join((START + values[i]).rjust(width, b"\0") for i in part), np.uint8)
            out[part] = _joined(rows.reshape(len(part), width))
    return ~out


def masked_crc32c(values: Sequence[bytes]) -> np.ndarray:
    """The checksums as TFRecord files store them: rotated, plus a constant."""
    crc = crc32c(values)
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)
