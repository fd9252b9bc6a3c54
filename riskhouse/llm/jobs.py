"""The corpus jobs: one ``(spark, source_dir)`` function each, over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskhouse.llm import (
    chat_format,
    exact_vectors,
    lexical_search,
    merkle_manifest,
    near_duplicates,
    packing,
    piece_codec,
    quality_classifier,
    quality_rules,
    repeated_passages,
    shard_shuffle,
    token_files,
    vector_search,
)
from riskhouse.llm.scratch import Scratch

SEQUENCE_BYTES = 8192


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def quality_rule_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures, failed rules and verdict of every document."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    failures = F.col("ledger.failures")
    return quality_rules.rule_ledger(documents).select(
        "doc.doc_id",
        "ledger.*",
        (~quality_rules.passes(failures, quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(failures, quality_rules.STANDARD_POLICY).alias("kept"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what the parser reads back from every formatted conversation."""
    formatted = chat_format.format_conversations(conversations)
    learned = chat_format.learned_text(F.col("turns"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "escaped",
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, from its text, its source and its language there."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    return quality_classifier.score_quality(documents, labels, F.col("source"), F.col("lang"))


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the passages cut out that an earlier document holds."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    cleaned = repeated_passages.remove_repeated_passages(documents)
    return cleaned.select("doc.doc_id", "text", "cuts", F.size("cuts").alias("n_cuts"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over three-word shingles at a similarity of 0.85."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    groups = near_duplicates.near_duplicates(documents, shingle=3, similarity=0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placements of all documents in sequences of ``SEQUENCE_BYTES``."""
    return pack_texts(_table(spark, source_dir, "documents"))


def pack_texts(documents: DataFrame) -> DataFrame:
    """Packs documents by their UTF-8 bytes and an end mark; equal texts are one cluster."""
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id", (F.octet_length(text) + 1).alias("size"), "source", F.xxhash64(F.lower(text)).alias("cluster")
    )
    return packing.pack_documents(sized, SEQUENCE_BYTES)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in a uniform shuffle into eight shards."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    text = F.coalesce("row.text", F.lit(""))
    return shard_shuffle.shuffle_into_shards(documents, "doc_id", shards=8).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = piece_codec.decode_texts(piece_codec.encode_texts(_table(spark, source_dir, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the corpus as token shard files and digests what is read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = token_files.token_shards(_table(spark, source_dir, "documents"), tokenizer)
    return token_files.read_token_digests(Scratch(spark, "token_files").save(shards, "shards"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    embeddings = _table(spark, source_dir, "embeddings")
    return vector_search.nearest_vectors(embeddings, F.col("vec_id") % 50 == 0)


def top_embedding_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, in whole 256ths."""
    embeddings = _table(spark, source_dir, "embeddings")
    vectors = embeddings.select("vec_id", exact_vectors.scaled_integers(F.col("embedding")).alias("v"))
    return exact_vectors.top_products(vectors, F.col("vec_id") % 50 == 0)


def benchmark_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def manifest_digests(documents: DataFrame, received: Column | None = None) -> DataFrame:
    """The Merkle manifest of the documents, and whether each received text belongs to it."""
    proved = merkle_manifest.manifest(documents, received)
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(merkle_manifest.proof_text(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
