"""The stages from raw documents to packed sequences, on repeated, unnamed and missing rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, labels string"


def prose(seed, count=120):
    """Made-up sentences of random words."""
    draw = np.random.default_rng(seed)
    listed = ["".join(map(chr, draw.integers(97, 123, draw.integers(3, 9)))) for _ in range(count)]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(listed))


def documents(spark, rows):
    return spark.createDataFrame([(i, "web", "en", len(text or ""), text, "kept") for i, text in rows], SCHEMA)


def test_one_of_each_group_stays(spark):
    near = prose(1).replace(".", ",", 1)
    rows = [(7, prose(1)), (3, near), (3, near), (3, prose(2)), (None, prose(3)), (None, prose(4)), (9, prose(4)), (10, None), (11, "")]
    left = corpus_pipeline.one_of_each_group(spark, documents(spark, rows), "")
    assert left.columns == documents(spark, []).columns
    want = [(3, near), (3, prose(2)), (None, prose(3)), (9, prose(4)), (10, None), (11, "")]
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted((i or 0, text or "") for i, text in want)


def test_classifier_judges_texts_not_ids(spark, tmp_path):
    bad = "$$$ BUY!!! NOW!!! ### " * 40  # made-up spam
    rows = [(i, prose(i)) for i in range(60)] + [(i, f"{bad} {i}") for i in range(60, 120)]
    rows += [(5, f"{bad} again"), (None, f"{bad} unnamed"), (None, prose(500))]
    labels = [(i, int(i < 60)) for i in range(6, 120)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    left = corpus_pipeline.pass_classifier(spark, documents(spark, rows), str(tmp_path)).collect()
    assert sorted(r.text for r in left) == sorted(text for _, text in rows if "$" not in text)


def test_all_stages_also_without_rows(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/documents.parquet")
    placed = {r.doc_id for r in corpus_pipeline.run(spark, sf0001).collect()}
    assert 0 < len(placed) < source.count()
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
