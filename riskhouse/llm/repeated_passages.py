"""Removing passages that repeat across documents, found by content-defined chunks.

A passage repeats if ``min_words`` words in a row, with what stands between them, are found
at an earlier place: in a smaller document id, or before it in the same text.  The earliest
copy stays; all others are cut from their first word to their last, whatever surrounds them.

1. A gear hash rolls over each text.  Words where it is lowest among their neighbours end a
   chunk, so an insertion moves the ends near it and no others.
2. Chunks are told apart by digest.  The ends in the middle of a passage depend on nothing
   outside it, so all chunks there are repeated wherever the passage is.
3. Windows of ``min_words`` words are hashed and compared only where that holds, which gives
   the exact places to cut.  Copies of a whole earlier text are known without that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskhouse.llm.scratch import Scratch
from riskhouse.llm.text_hashes import blocks, span_hashes, words

MIN_WORDS = 50


# The gear hash shifts by a byte's width, so eight bytes later a byte has left it.  These
# can be the ends of four words, whose hashes depend on what stands before them.
_GEAR_BYTES, _GEAR_WORDS = 8, 4
_GEAR = np.random.default_rng(20_250_117).integers(1, 2**64, 256, dtype=np.uint64)


def remove_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows ``(doc, text, cuts)``: each input row as a struct, its remaining text and what
    was cut from it, as ``(start, length)`` in bytes of the UTF-8 text.

    Every row stays, even one whose text is cut whole.  NULL texts stay NULL, and a NULL id
    counts as the smallest.  Rows that repeat a ``doc_id`` and text count as one document, so
    they don't cut each other.  ``min_words`` is 8 or more.
    """
    scratch = Scratch(documents.sparkSession, "repeated_passages")
    columns = [F.col(f"`{c}`") for c in documents.columns]
    key = F.xxhash64("doc_id", "text").alias("text_key")
    rows = documents.select(key, F.struct(*columns).alias("doc"))
    texts = documents.where("text <> ''").select(F.col("doc_id").cast("long").alias("id"), key, "text")

    copies = scratch.save(_whole_copies(texts), "copies")
    # Chunking anew for the count costs less than storing a row per chunk; so with windows.
    chunks = texts.mapInArrow(lambda batches: _chunks(batches, min_words), _PLACES)
    repeated = scratch.save(_by_text(_repeated(chunks)).join(copies, "text_key", "left_anti"), "repeated_chunks")

    near = texts.join(repeated, "text_key")
    found = near.mapInArrow(lambda batches: _windows(batches, min_words), _PLACES)
    # A window that overlaps its own first copy, as in "la la la", would cut into it.
    later = f"filter(places, nth -> text_key <> first.text_key or nth >= first.nth + {min_words})"
    repeats = _repeated(found).withColumn("places", F.expr(later)).where("size(places) > 0")
    whole = copies.select("text_key", F.array().cast("array<int>").alias("places"))
    repeats = scratch.save(_by_text(repeats).union(whole), "repeats")
    scratch.drop("repeated_chunks", "copies")

    marked = rows.join(repeats, "text_key", "left").select("doc", "places")
    schema = f"doc {marked.schema['doc'].dataType.simpleString()}, text string, cuts array<struct<start:long,length:long>>"
    return marked.mapInArrow(lambda batches: _cut(batches, min_words), schema)


# A text has one row per digest, so a word said a million times doesn't fill a task.
_PLACES = "id long, text_key long, places array<int>, digest long"


def _whole_copies(texts: DataFrame) -> DataFrame:
    """The keys of all texts that an earlier document holds whole."""
    keys = texts.select("id", "text_key", F.xxhash64("text").alias("body"))
    first = keys.groupBy("body").agg(F.min(F.struct("id", "text_key")).alias("first"), F.count("*").alias("rows"))
    return keys.join(first.where("rows > 1"), "body").where("text_key <> first.text_key").select("text_key").distinct()


def _repeated(found: DataFrame) -> DataFrame:
    """The places whose digest is found more than once, with the first of them."""
    first = F.min(F.struct("id", "text_key", F.element_at("places", 1).alias("nth"))).alias("first")
    copies = F.sum(F.size("places")).alias("copies")
    return found.join(found.groupBy("digest").agg(copies, first).where("copies > 1"), "digest")


def _by_text(found: DataFrame) -> DataFrame:
    places = F.array_distinct(F.flatten(F.collect_list("places")))
    return found.groupBy("text_key").agg(F.sort_array(places).alias("places"))


def _reach(min_words: int) -> int:
    """Of how many words in a row one ends a chunk: two do so in the middle of each passage."""
    return max(1, (min_words - _GEAR_WORDS + 2) // 4)


def gear_hashes(body: np.ndarray, ends: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """The rolling hash at each word's end, begun anew with each text."""
    hashes = np.zeros(len(ends), np.uint64)
    for back in range(_GEAR_BYTES, 0, -1):
        at = ends - back
        gear = np.where(at >= text_starts, _GEAR[body[np.maximum(at, 0)]], np.uint64(0))
        hashes = (hashes << np.uint64(8)) + gear
    return hashes


def chunk_ends(body: np.ndarray, bounds: np.ndarray, ends: np.ndarray, first: np.ndarray, min_words: int) -> np.ndarray:
    """The words that end a chunk, in texts that are long enough to hold a passage."""
    reach, counts = _reach(min_words), np.diff(first)
    if len(ends) < min_words:
        return np.zeros(0, np.int64)
    hashes = gear_hashes(body, ends, np.repeat(bounds[:-1], counts))
    lowest = _over_run(np.minimum, hashes, reach)
    # Runs that go on into the next text choose nothing.
    within = (_words_left(first) >= reach) & (np.repeat(counts, counts) >= min_words)
    lowest[~within[: len(lowest)]] = 0
    edge = np.zeros(reach - 1, np.uint64)
    return np.flatnonzero(hashes == _over_run(np.maximum, np.concatenate([edge, lowest, edge]), reach))


def _chunk_words(body: np.ndarray, bounds: np.ndarray, ends: np.ndarray, first: np.ndarray, min_words: int):
    """Of each chunk, the word before it and its last word; and each text's first chunk."""
    chosen = chunk_ends(body, bounds, ends, first, min_words)
    text = np.searchsorted(first, chosen, side="right")
    whole = text[1:] == text[:-1]
    before, last = chosen[:-1][whole], chosen[1:][whole]
    return before, last, np.searchsorted(before, first)


def _over_run(extreme: Callable, values: np.ndarray, length: int) -> np.ndarray:
    """The lowest or highest of each ``length`` values in a row."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = extreme(values[:-step], values[step:])
        width += step
    return values.copy()


def _words_left(first: np.ndarray) -> np.ndarray:
    """For each word, how many there are from it to its text's end."""
    return np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])


def _chunks(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, body, bounds in blocks(batch.column("text")):
            _, ends, first = words(body, bounds)
            before, last, first_chunk = _chunk_words(body, bounds, ends, first, min_words)
            digests = span_hashes(body, ends[before], ends[last])
            yield _places(batch, rows, np.arange(len(before)), digests, first_chunk)


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """All windows in whose middle every chunk is one of the given, repeated ones."""
    reach = _reach(min_words)
    head, tail = _GEAR_WORDS + reach - 1, min_words - reach
    for batch in batches:
        for rows, body, bounds in blocks(batch.column("text")):
            starts, ends, first = words(body, bounds)
            before, last, first_chunk = _chunk_words(body, bounds, ends, first, min_words)
            given = batch.column("places").slice(rows.start, rows.stop - rows.start)
            own = np.repeat(first_chunk[:-1], pc.list_value_length(given).to_numpy(zero_copy_only=False))
            single = np.ones(len(before), bool)
            single[own + given.flatten().to_numpy()] = False
            # A chunk found once rules out the windows that have it in their middle.
            opened, closed = np.maximum(last[single] - tail, 0), before[single] - head + 1
            inside = closed > opened
            ruled = np.bincount(opened[inside], minlength=len(starts) + 1) - np.bincount(closed[inside], minlength=len(starts) + 1)
            chosen = np.flatnonzero((ruled.cumsum()[:-1] == 0) & (_words_left(first) >= min_words))
            yield _places(batch, rows, chosen, span_hashes(body, starts[chosen], ends[chosen + min_words - 1]), first)


def _places(batch: pa.RecordBatch, rows: slice, chosen: np.ndarray, digests: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    text = np.searchsorted(first, chosen, side="right") - 1
    order = np.lexsort((digests, text))  # stable, so places ascend
    text, digests, nth = text[order], digests[order], (chosen - first[text])[order].astype(np.int32)
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (digests[1:] != digests[:-1])
    edges = np.append(np.flatnonzero(new), len(order)).astype(np.int32)
    owner = pa.array(text[new] + rows.start)
    places = pa.ListArray.from_arrays(pa.array(edges), pa.array(nth))
    columns = [batch.column("id").take(owner), batch.column("text_key").take(owner), places, pa.array(digests[new].view(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["id", "text_key", "places", "digest"])


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, cuts = pc.struct_field(batch.column("doc"), "text").to_pylist(), []
        for i, places in enumerate(batch.column("places")):
            spans = []
            if places.is_valid:
                body = texts[i].encode()
                spans = passage_spans(body, places.values.to_numpy(), min_words)
                edges = [0, *(edge for span in spans for edge in span), len(body)]
                texts[i] = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            cuts.append([{"start": start, "length": end - start} for start, end in spans])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(texts, pa.string()), pa.array(cuts, _SPANS)], names=["doc", "text", "cuts"]
        )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def passage_spans(body: bytes, windows: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """The byte spans to cut from one text, given the first words of its repeated windows.

    None given means that all are repeated.
    """
    starts, ends, _ = words(np.frombuffer(body, np.uint8), np.array([0, len(body)]))
    if not len(windows):
        windows = np.arange(len(starts) - min_words + 1)
    runs = np.split(windows, np.flatnonzero(np.diff(windows) > min_words) + 1)
    return [(int(starts[run[0]]), int(ends[run[-1] + min_words - 1])) for run in runs if len(run)]
