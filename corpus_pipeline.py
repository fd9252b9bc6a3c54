"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source_dir)``; ``run`` writes what a stage returns and
gives the next one the stored rows.  All stages but the last return documents.

Documents are judged by id and text together, so two texts under one id, or under none, don't
fall with each other.  Rows that repeat both are copies: one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskhouse.llm import jobs, near_duplicates, quality_classifier, quality_rules, repeated_passages
from riskhouse.llm.scratch import Scratch


def pass_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that no rule of the standard policy rejects."""
    ledger = quality_rules.rule_ledger(docs)
    return ledger.where(quality_rules.passes(F.col("ledger.failures"), quality_rules.STANDARD_POLICY)).select("doc.*")


def pass_classifier(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    labels = labels.join(docs.select("doc_id", _row_key().alias("row_key")), "doc_id").select(F.col("row_key").alias("doc_id"), "quality")
    scores = quality_classifier.score_quality(docs.withColumn("doc_id", _row_key()), labels, F.col("source"), F.col("lang"))
    return _matching(docs, scores.where("not kept"), "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = near_duplicates.near_duplicates(docs.select(_row_key().alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    ids = docs.select(_row_key().alias("row_key"), "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    firsts = groups.join(ids, "row_key").groupBy("component_id").agg(first)
    kept = _matching(docs.withColumn("_row_key", _row_key()), firsts.select(F.col("first.row_key").alias("doc_id")), "left_semi")
    return kept.dropDuplicates(["_row_key"]).select(*docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    cleaned = repeated_passages.remove_repeated_passages(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each document goes in the training sequences."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality rules", pass_rules),
    ("quality classifier", pass_classifier),
    ("near duplicates", one_of_each_group),
    ("repeated passages", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the placements of the last one."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, source_dir), f"stage_{i}")
        if i:
            scratch.drop(f"stage_{i - 1}")
    return docs


def _row_key() -> Column:
    """Tells documents apart by id and text."""
    return F.xxhash64("doc_id", "text")


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` with, or without, the given row keys, merged by sorting however few they are."""
    keys = keys.select(F.col("doc_id").alias("_matched")).hint("merge")
    return docs.join(keys, _row_key() == F.col("_matched"), how)
