"""Hashes of words, shingles and byte spans of many texts at once.

Texts arrive as one Arrow string array; numpy works on its bytes without making a Python
string per word.  Words are runs of bytes other than space and 0x09-0x0D, with A-Z taken
as a-z.  All hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_draw = np.random.default_rng(20_240_501)
_BYTE_CODES = _draw.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_CODES = _BYTE_CODES.copy()
_WORD_CODES[65:91] = _WORD_CODES[97:123]
_ORDER_CODES = _draw.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C13
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def blocks(texts: pa.StringArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``block_bytes``: their rows, bytes and text bounds."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1)
        yield slice(first, last), body[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def span_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """A hash of each span of ``body``; equal bytes have equal hashes wherever they stand."""
    up, down = _power_tables(len(body) + 1)
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(codes[body] * up[: len(body)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(body: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the first word of each text (and one after the last)."""
    inside = np.zeros(len(body) + 2, bool)
    inside[1:-1] = ~_BLANK[body]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(body))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def word_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(body, starts, ends, _WORD_CODES)


def shingle_sets(body: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, in a row; and each text's bounds in it.

    A text of fewer words than ``size`` has its whole sequence as one shingle; a text
    without words has none.
    """
    starts, ends, first = words(body, bounds)
    hashed = word_hashes(body, starts, ends)
    counts = np.diff(first)
    padded = np.concatenate([hashed, np.zeros(size, np.uint64)])
    sums = np.zeros(len(hashed), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(hashed))  # words from here to the text's end
    for k in range(size):
        sums += np.where(left > k, padded[k : k + len(hashed)] * _ORDER_CODES[k], np.uint64(0))
    whole = np.minimum(np.repeat(counts, counts), size).astype(np.uint64)
    keep = (left >= size) | (left == np.repeat(counts, counts))
    shingles = mix(sums + whole)[keep]
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    edges = np.concatenate([[0], per_text.cumsum()])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[edges[:-1][per_text > 0]] = True
    return shingles[new], np.concatenate([[0], new.cumsum()])[edges]


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < length:
        size = max(length, BLOCK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers
