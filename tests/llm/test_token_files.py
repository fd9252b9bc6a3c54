"""Token files: what is read back from stored shards against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from riskhouse.llm import token_files
from riskhouse.llm.scratch import Scratch
from riskhouse.llm.word_table import IdTable

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_back(spark, docs, shard_tokens=50):
    shards = Scratch(spark, "token_files_test").save(token_files.token_shards(docs, TOKENIZER, shard_tokens), "shards")
    return shards, [tuple(r) for r in token_files.read_token_digests(shards).collect()]


def test_documents_read_back_from_shards(spark):
    """Made-up rows: ids out of order, missing, and shared by many rows over several shards."""
    rows = [(i * 7 % 100, f"word{i} and, more words {i}.") for i in range(100)]
    rows += [(None, "nobody's text")] * 9 + [(500, "same id, other text %d" % i) for i in range(30)] + [(3000, None), (3001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    shards, got = read_back(spark, docs)
    assert shards.count() > 10 and len(got) == len(rows)
    library = Tokenizer.from_file(TOKENIZER)

    def digest(text):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        return len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())

    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r[0], *r[2:]) for r in got), key=key) == sorted(((doc, *digest(text)) for doc, text in rows), key=key)
    got.sort(key=lambda r: r[1])
    assert [r[1] for r in got] == [sum(x[2] for x in got[:i]) for i in range(len(got))]
    assert [key(r)[0] for r in got] == sorted(key(r)[0] for r in got)


def test_no_documents(spark):
    assert read_back(spark, spark.createDataFrame([], "doc_id long, text string"))[1] == []


def test_table_of_words_starts_anew_when_full():
    table, draw = IdTable(words=50), np.random.default_rng(4)
    ids_of = lambda h: [int(h) % 1000, int(h) % 7][: 1 + int(h) % 2]
    for size in (1, 30, 40, 200, 0, 10, 45):
        hashes = draw.integers(0, 100_000, size).astype(np.uint64) << np.uint64(8)  # many want the same slots
        encode = lambda at: (np.array([len(ids_of(h)) for h in hashes[at]]), np.concatenate([ids_of(h) for h in hashes[at]]))
        counts, starts = table.lookup(hashes, encode)
        assert [table.ids[s : s + n].tolist() for s, n in zip(starts, counts)] == [ids_of(max(h, np.uint64(1))) for h in hashes]
