"""Tokenizing each distinct word of a batch of texts once.

Tokenizers whose tokens never span a word boundary give a word the same ids wherever it
stands.  So a batch's distinct words form a table, each is segmented once, and the ids are
joined back by position.  The table lasts for one Arrow batch, which bounds its size.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa


WORDS_AT_ONCE = 50_000


def flat_ids(encoded: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of id lists, and all their ids in a row."""
    encoded = list(encoded)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return lengths, np.fromiter(chain.from_iterable(encoded), np.int32, lengths.sum())


def encode_by_word(
    words_of: pa.ListArray, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Token counts of texts given as lists of words, and all their ids in a row.

    ``encode`` gets distinct words and returns their lengths and ids as ``flat_ids`` does.  Words and
    positions are taken some at a time, so that only the ids themselves are held for all of them.
    """
    last_word = np.concatenate([[0], words_of.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64).cumsum()])
    table = words_of.flatten().dictionary_encode()
    del words_of
    if isinstance(table, pa.ChunkedArray):
        table = table.combine_chunks()
    distinct, at = table.dictionary, table.indices.to_numpy()
    encoded = [encode(distinct.slice(i, WORDS_AT_ONCE).to_pylist()) for i in range(0, len(distinct), WORDS_AT_ONCE)]
    lengths = np.concatenate([np.zeros(0, np.int64), *(some for some, _ in encoded)])
    ids = np.concatenate([np.zeros(0, np.int32), *(some for _, some in encoded)])
    starts = lengths.cumsum() - lengths
    ends = np.concatenate([[0], lengths[at].cumsum()])
    out = np.empty(ends[-1], np.int32)
    for i in range(0, len(at), WORDS_AT_ONCE):
        words, to = at[i : i + WORDS_AT_ONCE], ends[i : i + WORDS_AT_ONCE + 1]
        out[to[0] : to[-1]] = ids[np.repeat(starts[words] - to[:-1], lengths[words]) + np.arange(to[0], to[-1])]
    return np.diff(ends[last_word]), out


class IdTable:
    """Ids of words, kept from text to text, in flat arrays under the words' 64-bit hashes.

    A full table starts anew, so its size is bounded and words that have become common since
    are learned.
    """

    def __init__(self, words: int = 1_000_000):
        self.words = words
        self._clear(words)

    def _clear(self, words: int) -> None:
        slots = 1 << (2 * words).bit_length()
        self.keys, self.entry = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        self.starts, self.lengths, self.used = np.zeros(words, np.int32), np.zeros(words, np.int32), 0
        self.ids, self.n_ids = np.zeros(4 * words, np.int32), 0

    def lookup(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Counts and starts in ``ids`` of the words with these hashes.

        ``encode`` gets positions in ``hashes`` of words not known yet, one of each, and returns
        their lengths and ids as ``flat_ids`` does.
        """
        hashes = np.maximum(hashes, np.uint64(1))  # 0 marks a free slot
        found = self._find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            _, first = np.unique(hashes[missing], return_index=True)
            if self.used + len(first) > len(self.starts):
                missing = np.arange(len(hashes))
                _, first = np.unique(hashes, return_index=True)
                self._clear(max(self.words, len(first)))
            self._add(hashes[missing[first]], *encode(missing[first]))
            found[missing] = self._find(hashes[missing])
        return self.lengths[found].astype(np.int64), self.starts[found]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        last = np.uint64(len(self.keys) - 1)
        slots, found = (hashes & last).astype(np.int64), np.full(len(hashes), -1, np.int32)
        keys = self.keys[slots]
        same = keys == hashes
        found[same] = self.entry[slots[same]]
        going = np.flatnonzero(~same & (keys != 0))
        while len(going):
            slots[going] = (slots[going] + 1) & int(last)
            keys = self.keys[slots[going]]
            same = keys == hashes[going]
            found[going[same]] = self.entry[slots[going[same]]]
            going = going[~same & (keys != 0)]
        return found

    def _add(self, hashes: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        new = np.arange(self.used, self.used + len(hashes), dtype=np.int32)
        if self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.n_ids], np.zeros(self.n_ids + len(ids), np.int32)])
        self.ids[self.n_ids : self.n_ids + len(ids)] = ids
        self.starts[new], self.lengths[new] = self.n_ids + lengths.cumsum() - lengths, lengths
        self.used, self.n_ids = self.used + len(hashes), self.n_ids + len(ids)
        last = len(self.keys) - 1
        slots, going = (hashes & np.uint64(last)).astype(np.int64), np.arange(len(hashes))
        while len(going):
            free = going[self.keys[slots[going]] == 0]
            self.keys[slots[free]] = hashes[free]  # where two want a slot, the last one gets it
            got = free[self.keys[slots[free]] == hashes[free]]
            self.entry[slots[got]] = new[got]
            going = going[self.keys[slots[going]] != hashes[going]]
            slots[going] = (slots[going] + 1) & last


def word_spans(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts for a tokenizer that ignores case and keeps stops apart from letters.

    Returns the texts' bytes, each word's start and end in them, and each text's first word.
    Words end at blanks and line ends, and before a stop that follows an ASCII letter.  A capital
    that begins a word is lowered, unless an accent might follow it.  So ``Word,`` and ``word``
    share an entry in the table of words.
    """
    text = text.copy()
    solid = np.zeros(len(text) + 1, bool)
    solid[:-1] = ~_BLANKS[text]
    begins = np.ones(len(text) + 1, bool)  # what stands here is not joined to what is before it
    begins[1:-1] = ~solid[:-2] | (_STOPS[text[1:]] & _LETTERS[text[:-1]])
    begins[offsets] = True
    capitals = begins[:-1] & (text >= ord("A")) & (text <= ord("Z"))
    capitals[:-1] &= text[1:] < 128
    text[capitals] |= 32
    starts = np.flatnonzero(begins[:-1] & solid[:-1])
    ends = np.flatnonzero(solid[:-1] & (begins[1:] | ~solid[1:])) + 1
    return text, starts, ends, np.searchsorted(starts, offsets)


def _bytes_in(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_BLANKS = _bytes_in(" \n")
_STOPS = _bytes_in(".,;:!?#*$%&")
_LETTERS = _bytes_in(string.ascii_letters)
