"""Token ids of a corpus in compressed shard files, in document order.

Each file is one wavelet matrix (``riskhouse.llm.wavelet``) over the ids of consecutive
documents; beside it stand the documents' ids and token counts.  A reader can count or
locate a token in a shard, or read any document, from that one file.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskhouse.llm.text_hashes import blocks, span_hashes
from riskhouse.llm.wavelet import WaveletMatrix
from riskhouse.llm.word_table import IdTable, flat_ids, word_spans

END_ID = 1
SHARD_TOKENS = 4_000_000

SHARDS = "shard long, doc_ids array<long>, doc_tokens array<long>, n_tokens long, ids binary"

_FENCE = "\x01"  # a word of its own between the words of one call


class WordTokenizer:
    """Batches of texts to ids, with a tokenizer that drops blanks and splits at them."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.known = IdTable()
        self.closing = _closing_ids(self.library, json.loads(definition)["model"].get("end_of_word_suffix"))
        self.fence = self.library.encode(_FENCE, add_special_tokens=False).ids
        self.by_word = (
            len(self.fence) == 1
            and self.library.encode(f"a b\n{_FENCE} c.", add_special_tokens=False).ids
            == [i for word in ("a", "b", _FENCE, "c.") for i in self.library.encode(word, add_special_tokens=False).ids]
            # A word's first capital and the stops after it have to make no difference to its own ids.
            and self.library.encode("Who, he...", add_special_tokens=False).ids
            == [i for word in ("who", ",", "he", "...") for i in self.library.encode(word, add_special_tokens=False).ids]
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of the texts, end ids included, and all ids in a row."""
        if self.by_word:
            parts = [self._by_word(body, bounds) for _, body, bounds in blocks(texts)]
            counts, ids = (np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]) for i in (0, 1))
        else:
            counts, ids = flat_ids(x.ids for x in self.library.encode_batch_fast(texts.to_pylist(), add_special_tokens=False))
        return counts + 1, np.insert(ids, counts.cumsum(), END_ID)

    def _by_word(self, body: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text, starts, ends, first = word_spans(body, bounds)

        def encode(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            whole, spans = text.tobytes(), zip(starts[chosen].tolist(), ends[chosen].tolist())
            return flat_ids(self._encode_apart([whole[start:end].decode() for start, end in spans]))

        counts, at = self.known.lookup(span_hashes(text, starts, ends), encode)
        after = np.concatenate([[0], counts.cumsum()])
        ids = self.known.ids[np.repeat(at - after[:-1], counts) + np.arange(after[-1])]
        return np.diff(after[first]), ids

    def _encode_apart(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; a call takes many words."""
        parts: list[list[int]] = [[]] * len(words)
        letters = [i for i, word in enumerate(words) if word.isalpha()] if self.closing.any() else []
        for group, ids in self._calls(words, letters, " "):
            ends = (np.flatnonzero(self.closing[ids]) + 1).tolist()
            if len(ends) == len(group):  # every word was one unit, closed by its last id
                for i, start, end in zip(group, [0, *ends], ends):
                    parts[i] = ids[start:end]
        fenced = [i for i, word in enumerate(words) if not parts[i] and _FENCE not in word]
        for group, ids in self._calls(words, fenced, f" {_FENCE} "):
            start = 0
            for i in group:
                end = ids.index(self.fence[0], start)
                parts[i] = ids[start:end]
                start = end + 1
        for i, word in enumerate(words):
            if _FENCE in word:
                parts[i] = self.library.encode(word, add_special_tokens=False).ids
        return parts

    def _calls(self, words: list[str], chosen: list[int], gap: str, size: int = 64) -> Iterator[tuple[list[int], list[int]]]:
        """The chosen words, ``size`` at a time, each followed by ``gap``, and the ids of each such text."""
        groups = [chosen[at : at + size] for at in range(0, len(chosen), size)]
        texts = [gap.join([*(words[i] for i in group), ""]) for group in groups]
        encoded = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return ((group, part.ids) for group, part in zip(groups, encoded, strict=True))


def _closing_ids(library, suffix: str | None) -> np.ndarray:
    """Whether each id ends a word, where the vocabulary marks that with a suffix."""
    closing = np.zeros(library.get_vocab_size(), bool)
    if suffix:
        closing[[i for token, i in library.get_vocab().items() if token.endswith(suffix)]] = True
    return closing


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(definition)


def token_shards(documents: DataFrame, tokenizer_path: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per shard file; documents ascend by ``doc_id`` through the shards.

    NULL texts are empty and hold the end id alone.  A document is never split, so a
    shard ends with the document that fills it.  Documents with a NULL id come first, and
    those that share an id stand side by side, each with its own tokens.  An empty table
    has no shards.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = _tokenizer(definition), TaskContext.get().partitionId() << 33
        for batch in batches:
            counts, ids = tokenizer.encode(batch.column("text"))
            ends = counts.cumsum()
            cuts = np.flatnonzero(np.diff(ends // shard_tokens)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(counts)]):
                if last > first:
                    part = ids[ends[first] - counts[first] : ends[last - 1]]
                    docs = batch.column("doc_id").slice(first, last - first)
                    columns = [
                        pa.array([shard]),
                        pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                        pa.array([counts[first:last]]),
                        pa.array([len(part)]),
                        pa.array([WaveletMatrix.build(part).to_bytes()]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema=_SHARDS)
                    shard += 1

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text"), "text"]  # by the text too, so rows without an id spread over tasks
    return texts.repartitionByRange(*order[:2]).sortWithinPartitions(*order).mapInArrow(write, SHARDS)


_SHARDS = pa.schema([
    ("shard", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())),
    ("n_tokens", pa.int64()),
    ("ids", pa.binary()),
])


def read_token_digests(shards: DataFrame) -> DataFrame:
    """Per document of stored shards: ``doc_id``, ``start`` (ids before it in the whole
    corpus), ``n_tokens`` and ``ids_crc32``, all from the decoded files."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))
    placed = shards.join(starts, "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, ids in enumerate(batch.column("ids")):
                ids = memoryview(WaveletMatrix.from_bytes(ids.as_buffer()).all_ids().astype("<u4", copy=False).view(np.uint8))
                counts = batch.column("doc_tokens")[i].values.to_numpy()
                ends = counts.cumsum()
                crcs = [zlib.crc32(ids[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(batch.column("shard_start")[i].as_py() + ends - counts), pa.array(counts), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return placed.select("doc_ids", "doc_tokens", "ids", "shard_start").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
