"""Elias-Fano coding of ascending integers, with access to any of them.

Each of n values up to u is cut into low bits, stored as they are, and high bits, stored as gaps in
unary: about 2 + log2(u / n) bits a value. The i-th value is the i-th one-bit's place minus i, followed
by the low bits; the place comes from sampled positions and a short scan.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQB")  # values, bytes of high bits, width of the low bits
EVERY = 512  # one-bits between two sampled positions


class EliasFano:
    def __init__(self, n: int, width: int, high: np.ndarray, low: np.ndarray):
        self.n, self.width, self.high, self.low = n, width, high, low
        self._places: np.ndarray | None = None

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """``values`` ascend and are not negative."""
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // n).bit_length() - 1) if n else 0
        bits = np.zeros((top >> width) + n + 1 if n else 0, np.uint8)
        bits[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        high = np.packbits(bits)
        return HEADER.pack(n, len(high), width) + high.tobytes() + np.packbits(low.astype(np.uint8)).tobytes()

    @staticmethod
    def decode(data: bytes) -> EliasFano:
        n, size, width = HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=HEADER.size)
        return EliasFano(n, width, body[:size], body[size:])

    def __len__(self) -> int:
        return self.n

    def _sampled(self) -> np.ndarray:
        """The byte that holds every ``EVERY``-th one-bit, and the one-bits before that byte."""
        if self._places is None:
            before = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
            at = np.searchsorted(before, np.arange(0, self.n, EVERY), side="right")
            self._places = np.stack([at, np.r_[0, before][at]])
        return self._places

    def __getitem__(self, i: int) -> int:
        """The i-th value, from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, ones = (int(x) for x in self._sampled()[:, i // EVERY])
        while (here := int(np.bitwise_count(self.high[at]))) + ones <= i:
            at, ones = at + 1, ones + here
        bit = int(np.flatnonzero(np.unpackbits(self.high[at : at + 1]))[i - ones])
        start = i * self.width
        part = np.unpackbits(self.low[start // 8 : (start + self.width + 7) // 8])[start % 8 :][: self.width]
        return (8 * at + bit - i) << self.width | sum(int(b) << k for k, b in enumerate(part))

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high))[: self.n] - np.arange(self.n)
        low = np.unpackbits(self.low, count=self.n * self.width).reshape(self.n, self.width).astype(np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.width)) | (low << np.arange(self.width, dtype=np.uint64)).sum(1, dtype=np.uint64)
