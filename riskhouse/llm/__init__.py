"""Preparing text corpora for language-model training: filtering, near-duplicate and
passage removal, packing, sharding, tokenizing, chat formatting and vector search.

Every operator takes and returns DataFrames; ``riskhouse.llm.jobs`` runs them over a
folder of Parquet tables.
"""
