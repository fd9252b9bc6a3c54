"""Tokenizing, packing, sharding, scoring and vector search on small made-up rows."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskhouse.llm import packing, piece_codec, quality_classifier, shard_shuffle, token_files, vector_search
from riskhouse.llm.wavelet import WaveletMatrix
from riskhouse.llm.word_table import encode_by_word

TEXTS = ["", " ", "one", "two  words ", "▁a▁ b", "it's 42!\n\tÉtude <|endoftext|> x", "a\x01b \x01", "x" * 20_000, "same same same"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_equal_the_libraries():
    with open(path("piece_bpe_32k.model"), "rb") as file:
        counts, ids = piece_codec.PieceCodec(file.read()).encode(pa.array(TEXTS))
    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    assert [x.tolist() for x in np.split(ids, counts.cumsum()[:-1])] == library.encode(TEXTS, add_eos=True)
    with open(path("word_bpe_49k.json"), encoding="utf-8") as file:
        counts, ids = token_files.WordTokenizer(file.read()).encode(pa.array(TEXTS))
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = [library.encode(t, add_special_tokens=False).ids + [token_files.END_ID] for t in TEXTS]
    assert [x.tolist() for x in np.split(ids, counts.cumsum()[:-1])] == expected


def test_joining_ids_takes_little_more_room_than_the_ids():
    """Made-up texts of a thousand words each, with one or two ids a word."""
    at = np.random.default_rng(2).integers(0, 500, 2_000_000, np.int32)
    words = pa.DictionaryArray.from_arrays(pa.array(at), pa.array([f"w{i}" for i in range(500)])).dictionary_decode()
    texts = pa.ListArray.from_arrays(pa.array(np.arange(0, len(at) + 1, 1000), pa.int32()), words)

    def encode(distinct):
        ids = [int(word[1:]) for word in distinct]
        return np.array([1 + i % 2 for i in ids]), np.concatenate([[i] * (1 + i % 2) for i in ids]).astype(np.int32)

    tracemalloc.start()
    counts, ids = encode_by_word(texts, encode)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (ids == np.repeat(at, 1 + at % 2)).all() and (counts == (1 + at % 2).reshape(-1, 1000).sum(axis=1)).all()
    assert peak < 6 * ids.nbytes


def test_long_texts_are_encoded_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(piece_codec, "BYTES_AT_ONCE", 10)
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(["abcd", "", "x" * 35, "abcd", "abcd", "abcd"])], ["doc_id", "text"])
    pieces = list(piece_codec._bounded(batch))
    assert len(pieces) > 2 and pa.Table.from_batches(pieces).equals(pa.Table.from_batches([batch]))
    assert [piece.num_rows for piece in piece_codec._bounded(batch.slice(0, 0))] == [0]


def test_wavelet_matrix():
    for ids in (np.random.default_rng(1).integers(0, 300, 5000), np.zeros(9, int), np.zeros(0, int)):
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
        assert (matrix.all_ids() == ids).all()
        for at in range(0, len(ids), 617):
            token, places = int(ids[at]), np.flatnonzero(ids == ids[at])
            assert matrix.access(at) == token and matrix.count(token) == len(places)
            assert matrix.count(token, at) == (places < at).sum()
            assert matrix.locate(token, len(places) - 1) == places[-1]


def test_packing_covers_everything_without_conflicts(spark):
    rows = [(i, 1 + i * 37 % 250, "hot" if i % 3 else None, i % 40) for i in range(300)] + [(900, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")
    got = packing.pack_documents(df, 100, group_rows=64).toPandas()
    assert (got.groupby("sequence").length.sum() <= 100).all()
    total = got.groupby("doc_id").length.sum()
    assert all(total[r[0]] == (r[1] or 0) for r in rows)
    hot = got[got.doc_id.isin([r[0] for r in rows if r[2]])]
    assert not hot.duplicated("sequence").any()


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    df = spark.range(1003).select((F.col("id") % 700).alias("doc_id"), F.col("id").alias("shard"))
    got = shard_shuffle.shuffle_into_shards(df, "doc_id", 8, block_rows=50).select("row.shard", F.col("shard").alias("to"), "slot").toPandas()
    assert sorted(got["shard"]) == list(range(1003))
    sizes = got.groupby("to").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() == 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()


def test_classifier_on_held_out_texts(spark):
    good = [(i, " ".join(f"word{(i * 7 + k) % 90}" for k in range(60)), f"h{i % 3}", None) for i in range(80)]
    bad = [(100 + i, "SPAM!! " * (20 + i), f"h{i % 3}", None) for i in range(80)]
    df = spark.createDataFrame([*good, *bad, (999, None, None, None)], "doc_id long, text string, host string, path string")
    labels = df.where("doc_id % 2 = 0 and doc_id < 900").select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    got = {r.doc_id: r.kept for r in quality_classifier.score_quality(df, labels, F.col("host"), F.col("path")).collect()}
    assert len(got) == 161 and all(kept == (i < 100) for i, kept in got.items() if i != 999)


def test_nearest_vectors_with_copies(spark):
    draw = np.random.default_rng(2).normal(size=(400, 8))
    draw[100:200] = draw[100]
    rows = [(i, v.tolist()) for i, v in enumerate(draw)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, F.col("vec_id") % 50 == 0, shard_points=150).toPandas().sort_values(["query_id", "rank"])
    unit = draw / np.linalg.norm(draw, axis=1, keepdims=True)
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -9
        hits += len(set(np.lexsort((np.arange(400), -scores))[:5]) & set(found.vec_id))
    assert len(got) == 40 and hits >= 38
    assert got[got.query_id == 150].vec_id.tolist() == [100, 101, 102, 103, 104]


def test_each_graph_meets_all_query_blocks_in_one_task(spark):
    graphs = spark.createDataFrame([(s, 8, b"p", b"v", b"e", 0) for s in range(3)], vector_search._GRAPH)
    blocks = spark.createDataFrame([(8, bytes([b]), b"q") for b in range(5)], "dim int, questions binary, asked binary")
    searches = vector_search._searches(graphs, blocks, 3)
    assert "Broadcast" not in searches._jdf.queryExecution().executedPlan().toString()
    parts = searches.rdd.glom().map(lambda rows: [(r.shard, r.points is not None) for r in rows]).collect()
    for shard in range(3):
        (met,) = [found for part in parts if (found := [graph for s, graph in part if s == shard])]
        assert met == [True] + [False] * 5


def test_word_ids_equal_the_library_for_odd_texts():
    """Made-up texts around what the table of words folds: capitals, accents, stops, control strings."""
    with open(path("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    assert tokenizer.by_word
    draw = random.Random(3)
    signs = list(" \n,.'ABabstS19é»ΣK<|>&#\x01\t") + ["H\u0331", "e\u0301", "İ"]
    texts = ["", "  ", "\n", "Don't, I'LL. x's", "<|endoftext|>, <|ENDOFTEXT|> a<|startoftext|>b.", "a,b;C:d!?E#*$"]
    texts += ["".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(3000)]
    counts, ids = tokenizer.encode(pa.array(texts))
    got = [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])]
    assert got == [[*tokenizer.library.encode(t, add_special_tokens=False).ids, token_files.END_ID] for t in texts]
