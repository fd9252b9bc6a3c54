"""Exact searches and the manifest against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskhouse.llm import exact_vectors, lexical_search, merkle_manifest


def test_top_products_equal_a_full_scan(spark):
    draw = np.random.default_rng(5).normal(size=(600, 6))
    draw[200:400] = draw[200]  # copies, more than a result holds
    rows = [(i, v.tolist()) for i, v in enumerate(draw)] + [(3, draw[3].tolist())]
    rows += [(900, None), (950, [1.0, None]), (951, [float("nan")] * 6), (1000, [0.5, 0.5]), (1050, [0.25, -1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("v", F.lit("clashing name"))
    df = df.select("vec_id", exact_vectors.scaled_integers(F.col("embedding")).alias("v"))
    found = exact_vectors.top_products(df, F.col("vec_id") % 50 == 0, file_vectors=120, cells=8)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    whole = np.floor(draw * 256).astype(int)
    want = {(1000, 1): (1050, 64 * 128 - 256 * 128), (1050, 1): (1000, 64 * 128 - 256 * 128)}
    for query in range(0, 600, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
        want |= {(query, n + 1): (i, scores[i]) for n, i in enumerate(order)}
    assert got == want


def test_few_vectors_are_read_to_be_certain():
    vectors = (np.random.default_rng(6).normal(size=(4000, 16)) * 100).astype(np.int64)
    file = exact_vectors.ApproximationFile.build(np.arange(4000), vectors, 64)
    for query, upper, width in file.bounds(vectors[:20]):
        exact = vectors @ query
        assert (exact <= upper).all() and (exact >= upper - width).all()
        points, scores, read = file.top(query, upper, width, 6)
        assert scores.tolist() == sorted(exact, reverse=True)[:6] and read < 200


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, v array<long>")
    assert exact_vectors.top_products(df, F.lit(True)).count() == 0


TEXTS = [
    (5, "The cat sat; the CAT slept."), (2, "the cat sat the cat slept"), (9, "a dog, a dög and 42 cats"), (None, "cat cat cat"),
    (7, None), (8, ""), (11, "?!"), (5, "the cat"), (3, "the " * 3000 + "cat"),
]


def plain_ranking(texts, items, k):
    """The same scores from one dictionary of counts per text."""
    terms = lambda s: [t.lower() for t in re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", s or "")]
    docs = [(doc, Counter(terms(text))) for doc, text in texts if terms(text)]
    n, length = len(docs), sum(c.total() for _, c in docs)
    ranked = []
    for item, text in items:
        found = []
        for doc, counts in docs:
            m, score = 10 + 90 * counts.total() * n // length, 0
            for term in set(terms(text)) & set(counts):
                df, tf = sum(term in c for _, c in docs), counts[term]
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score:
                found.append((-score, -1 if doc is None else doc))
        ranked += [(item, i + 1, None if doc < 0 else doc, -s) for i, (s, doc) in enumerate(sorted(found)[:k])]
    return ranked


@pytest.mark.parametrize("k", [2, 10])
def test_ranking_equals_plain_scores(spark, monkeypatch, k):
    draw = np.random.default_rng(7)
    made = [(100 + i, " ".join(f"w{int(x)}" for x in draw.zipf(1.3, 30) if x < 500)) for i in range(300)]
    items = [(1, "The dog's cat: cat"), (2, None), (3, "nothing"), (4, made[7][1]), (4, "42"), (6, "w1 w2 w3 w40")]
    docs = spark.createDataFrame(TEXTS + made, "doc_id long, text string").withColumn("term", F.lit("clashing name"))
    found = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k)
    order = lambda rows: sorted(tuple(-1 if x is None else x for x in r) for r in rows)
    assert order(found.collect()) == order(plain_ranking(TEXTS + made, items, k))


def test_ranking_of_nothing(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, some).count() == 0
    assert lexical_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), items).count() == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_roots(leaves, fanout):
    """The root, and for each leaf the text of its proof."""
    proofs, at = [""] * len(leaves), list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[i : i + fanout] for i in range(0, len(leaves), fanout)]
        for i, place in enumerate(at):
            run = runs[place // fanout]
            proofs[i] += "".join(run[: place % fanout] + run[place % fanout + 1 :])
        leaves, at = [digest("".join(run)) for run in runs], [place // fanout for place in at]
    return leaves[0], proofs


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest_equals_a_plain_tree(spark, fanout):
    rows = [(i, "web", lang, i, f"Téxt {i}") for lang, ids in (("en", range(70)), (None, [70]), ("de", range(71, 80))) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    received = F.when(F.col("doc_id") == 3, F.lit("changed")).otherwise(F.col("text"))
    found = merkle_manifest.manifest(docs.withColumn("tree", F.lit(1)), received, fanout)
    got = {r.doc_id: r for r in found.withColumn("proof", merkle_manifest.proof_text(F.col("proof"))).collect()}
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaves = {r[0]: digest("".join(field(x) for x in (r[0], r[1], r[2], r[3], r[4]))) for r in rows}
    trees = [[70], list(range(71, 80)), list(range(70))]
    parts = [plain_roots([leaves[i] for i in ids], fanout) for ids in trees]
    root, upper = plain_roots([part[0] for part in parts], fanout)
    for ids, (subroot, proofs), rest in zip(trees, parts, upper):
        for i, proof in zip(ids, proofs):
            assert (got[i].leaf, got[i].subroot, got[i].root, got[i].proof) == (leaves[i], subroot, root, proof + rest)
            assert (got[i].folded_root == root) == (i != 3)


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert merkle_manifest.manifest(spark.createDataFrame([], schema)).count() == 0
    rows = [(None,) * 5] * 3 + [(1, None, "en", None, "x" * 100_000)] * 20 + [(1, None, "en", None, None)]
    got = merkle_manifest.manifest(spark.createDataFrame(rows, schema)).toPandas()
    assert len(got) == 24 and got.root.nunique() == 1 and (got.folded_root == got.root).all()
