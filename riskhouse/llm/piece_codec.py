"""SentencePiece ids of whole texts, and back.

Where no piece of the model has a blank after another character, pieces can't cross from
one blank-marked word into the next.  Each distinct marked word of a batch is then
segmented once and the ids are joined back by position.  Other models encode whole texts.
The ids equal those of the library for every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskhouse.llm.word_table import encode_by_word, flat_ids

MARK = "▁"  # what the model reads for a blank
_CUT = "\x00\x01\x02"  # put between marked words; a text that holds it is encoded whole
BYTES_AT_ONCE = 6 << 20  # of text; encoding takes many times that
_MARKED_WORD = re.compile(f"[ {MARK}]+[^ {MARK}]*")


class PieceCodec:
    """Encodes batches of texts with one model; built once per task."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = (
            not any(MARK in piece.lstrip(MARK) for piece in pieces)
            # The model has to keep blanks as they are and put one before the text.
            and self.model.encode("  a  ", out_type=str) == self.model.encode(f"{MARK} a{MARK} ", out_type=str)
            and "".join(self.model.encode("  a  ", out_type=str)) == f"{MARK * 3}a{MARK * 2}"
        )
        self.lone_mark = self.model.piece_to_id(MARK)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of the texts, end ids included, and all ids in a row."""
        if self.by_word and not pc.any(pc.match_substring(texts, _CUT)).as_py():
            counts, ids = encode_by_word(pc.split_pattern(self._cut(texts), _CUT), self._words)
        else:
            counts, ids = flat_ids(self.model.encode(texts.to_pylist(), num_threads=1))
        return counts + 1, np.insert(ids, counts.cumsum(), self.model.eos_id())

    def _cut(self, texts: pa.StringArray) -> pa.StringArray:
        """The texts with a cut before each marked word, the first one's mark included."""
        single = pc.replace_substring(pc.binary_join_element_wise(" ", texts, ""), " ", f"{_CUT} ")
        runs = pc.match_substring_regex(texts, f"^ |  |{MARK}")  # marks that stand side by side
        if not pc.any(runs).as_py():
            return pc.if_else(pc.equal(texts, ""), "", single)
        cut = [_CUT + _CUT.join(_MARKED_WORD.findall(f" {text.as_py()}")) for text in texts.filter(runs)]
        return pc.if_else(pc.equal(texts, ""), "", pc.replace_with_mask(single, runs, pa.array(cut, pa.string())))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library puts a mark before what it encodes; it stands for the word's own first one.
        encoded = self.model.encode([word[1:] for word in words], num_threads=1)
        return flat_ids(ids or [self.lone_mark] * len(word) for word, ids in zip(words, encoded, strict=True))


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (with an end id) of every whole text; NULL texts are empty."""
    model = _read(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in chain.from_iterable(map(_bounded, batches)):
            counts, ids = codec.encode(batch.column("text"))
            offsets = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))],
                names=["doc_id", "ids"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def _bounded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``BYTES_AT_ONCE``, however long its texts are."""
    ends = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
    cuts = [0, *(np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the library decodes from them."""
    model = _read(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [library.decode(ids.as_py()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
