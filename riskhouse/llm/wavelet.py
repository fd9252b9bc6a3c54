"""A wavelet matrix: a sequence of token ids as bit-planes with rank and select support.

Plane by plane, from the highest bit, the ids are split stably into those with a 0 and
those with a 1.  One compressed file then answers which id stands at a position, how often
an id occurs before it, and where its k-th occurrence is, without unpacking the sequence
into ids first.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa

_HEADER = struct.Struct("<4sIQ")
_MAGIC = b"WVM1"
_BLOCK = 64  # bytes of a plane per rank sample


class WaveletMatrix:
    """``planes`` are packed bits, highest first."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length = length
        self.planes = planes

    @cached_property
    def ones(self) -> list[np.ndarray]:
        """The 1-bits of each plane before each block, made when first asked for."""
        return [
            np.concatenate([[0], np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), _BLOCK), dtype=np.int64).cumsum()])
            if len(p)
            else np.zeros(1, np.int64)
            for p in self.planes
        ]

    @cached_property
    def zeros(self) -> list[int]:
        return [self.length - int(ones[-1]) for ones in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        bits = max(1, int(ids.max(initial=0)).bit_length())
        order = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for bit in reversed(range(bits)):
            ones = (order >> bit) & 1 == 1
            planes.append(np.packbits(ones))
            order = np.concatenate([order[~ones], order[ones]])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        """The file: magic, planes, length, then all planes compressed as one body."""
        body = b"".join(p.tobytes() for p in self.planes)
        return _HEADER.pack(_MAGIC, len(self.planes), self.length) + pa.compress(body, codec="zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, file: bytes) -> "WaveletMatrix":
        magic, planes, length = _HEADER.unpack_from(file)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix file")
        size = -(-length // 8)
        body = pa.decompress(memoryview(file)[_HEADER.size :], size * planes, codec="zstd", asbytes=True) if length else b""
        return cls(length, [np.frombuffer(body, np.uint8, size, i * size) for i in range(planes)])

    def all_ids(self) -> np.ndarray:
        """The whole sequence, merged back from the lowest plane upwards."""
        order = np.zeros(self.length, np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            split = self.length - np.count_nonzero(ones)
            merged = np.empty_like(order)
            merged[~ones] = order[:split]
            merged[ones] = order[split:] | np.uint32(1 << bit)
            order = merged
        return order

    def access(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for plane in range(len(self.planes)):
            one = self.planes[plane][position >> 3] >> (7 - (position & 7)) & 1
            before = self._ones_before(plane, position)
            position = self.zeros[plane] + before if one else position - before
            value = value << 1 | int(one)
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (by default, in all)."""
        if token >> len(self.planes):
            return 0
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def locate(self, token: int, k: int) -> int:
        """The position of the ``k``-th occurrence of ``token``, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        position = self._range(token, self.length)[0] + k
        for plane in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - plane) & 1
            position = self._select(plane, position - self.zeros[plane] if one else position, one)
        return position

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for plane in range(len(self.planes)):
            ones = self._ones_before(plane, start), self._ones_before(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                start, end = self.zeros[plane] + ones[0], self.zeros[plane] + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def _ones_before(self, plane: int, position: int) -> int:
        block, byte = (position >> 3) // _BLOCK, position >> 3
        bits = self.planes[plane]
        count = int(self.ones[plane][block]) + int(np.bitwise_count(bits[block * _BLOCK : byte]).sum())
        return count + (int(bits[byte]) >> (8 - (position & 7))).bit_count() if position & 7 else count

    def _select(self, plane: int, k: int, one: int) -> int:
        samples = self.ones[plane]
        if not one:
            samples = np.arange(len(samples)) * _BLOCK * 8 - samples
        block = int(np.searchsorted(samples, k, side="right")) - 1
        block = min(block, (len(self.planes[plane]) - 1) // _BLOCK)
        bits = np.unpackbits(self.planes[plane][block * _BLOCK : (block + 1) * _BLOCK])
        return block * _BLOCK * 8 + int(np.flatnonzero(bits == one)[k - int(samples[block])])
