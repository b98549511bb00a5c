"""Ascending integers in near-minimal space, each readable without decoding the others.

Every number is split: its low bits are stored as they are, its high bits as the
gaps between ones in a bit string.  n numbers up to u take about 2 + log2(u / n)
bits each.  The select structure, one 32-bit count per stretch of 512 bits, finds
the i-th one, so no table of 64-bit positions is needed.
"""

from __future__ import annotations

import struct

import numpy as np

#: Bytes of the high part that one count of the select structure covers.
STRETCH = 64
_HEAD = struct.Struct("<QQQ")


class EliasFano:
    """A sequence of unsigned integers that never descends."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.count, self.width, self.low, self.high, self.ones = count, width, low, high, ones

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        width = max(0, ((int(values[-1]) + 1) // n).bit_length() - 1) if n else 0
        low = np.zeros((n, width), dtype=np.uint8)
        for bit in range(width):
            low[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
        at = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(-(-(int(at[-1]) + 1 if n else 0) // (8 * STRETCH)) * 8 * STRETCH, dtype=np.uint8)
        high[at] = 1
        ones = np.concatenate(([0], np.cumsum(high.reshape(-1, 8 * STRETCH).sum(axis=1, dtype=np.uint32))))[:-1]
        return cls(n, width, np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"), ones.astype("<u4"))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given positions."""
        index = np.asarray(index, dtype=np.int64)
        if not len(index):
            return np.zeros(0, dtype=np.uint64)
        stretch = np.searchsorted(self.ones, index, side="right") - 1
        read, which = np.unique(stretch, return_inverse=True)
        bits = np.unpackbits(self.high.reshape(-1, STRETCH)[read], axis=1, bitorder="little")
        row, at = np.nonzero(bits)
        first = np.searchsorted(row, np.arange(len(read)))
        one = first[which] + index - self.ones[stretch]
        values = (read[row[one]] * 8 * STRETCH + at[one] - index).astype(np.uint64) << np.uint64(self.width)
        for bit in range(self.width):
            where = index * self.width + bit
            values |= ((self.low[where >> 3] >> (where & 7).astype(np.uint8)) & 1).astype(np.uint64) << np.uint64(bit)
        return values

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.count, self.width, len(self.high)) + self.ones.tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview, offset: int = 0) -> tuple[EliasFano, int]:
        """The sequence stored at ``offset``, and where its bytes end."""
        count, width, size = _HEAD.unpack_from(data, offset)
        parts, offset = [], offset + _HEAD.size
        for kind, length in (("<u4", size // STRETCH), ("u1", size), ("u1", -(-count * width // 8))):
            parts.append(np.frombuffer(data, dtype=kind, count=length, offset=offset))
            offset += parts[-1].nbytes
        return cls(count, width, parts[2], parts[1], parts[0]), offset
