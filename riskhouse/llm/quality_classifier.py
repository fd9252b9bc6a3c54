"""Quality classifier that reads a document in the light of where it comes from.

A logistic model over character and word statistics gives each document's own evidence.
The documents of a host, and of a path on it, give a posterior for the site: a site's mean
is drawn towards that of the level above it (path, host, corpus), the more so the fewer
documents it has.  Evidence and site posterior combine by Bayes' rule.

Only the logistic model is fitted on a sample, of at most ``SAMPLE_ROWS`` labelled
documents; the site posteriors count every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskhouse.llm.scratch import Scratch
from riskhouse.llm.text_hashes import blocks, word_hashes, words

SAMPLE_ROWS = 20_000

# Each feature is the share of a text's bytes in one of these classes.
BYTE_CLASSES = ("A-Z", "a-z", "0-9", " ", "\n", ".,;:", "!", "?", "|", "#*$%&", "<>{}[]()/\\=_", "'\"-", "other")
FEATURES = (*BYTE_CLASSES, "word length", "words equal to the one before", "distinct words")


def score_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """``doc_id``, ``evidence``, ``host_quality``, ``site_quality``, ``quality`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  ``host`` and ``path`` are columns
    of ``documents``; NULLs are sites of their own.  Texts without words have no evidence
    (0) and get their site's quality.  Without labels of both kinds every document scores
    the same and is kept.
    """
    scratch = Scratch(documents.sparkSession, "quality_classifier")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    measured = rows.mapInArrow(_measure, "doc_id long, host string, path string, features array<float>")
    measured = scratch.save(measured, "measured")

    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    sample = known.join(measured, "doc_id").where(F.size("features") > 0)
    sample = sample.select("quality", "features").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).collect()
    weights, base = fit_logistic(
        np.array([r.features for r in sample], float).reshape(len(sample), len(FEATURES)),
        np.array([r.quality for r in sample], float),
    )
    evidence = F.lit(weights[0])
    for i, weight in enumerate(weights[1:]):
        evidence = evidence + F.lit(weight) * F.col("features")[i]
    evidence = F.when(F.size("features") > 0, F.greatest(F.lit(-30.0), F.least(F.lit(30.0), evidence))).otherwise(0.0)
    scored = measured.withColumn("evidence", evidence).select("doc_id", "host", "path", "evidence")
    sites = scratch.save(site_posteriors(scored.withColumn("p", _logistic(F.col("evidence") + base))), "sites")
    posterior = _logistic(F.col("evidence") + F.ln(F.col("site_quality") / (1 - F.col("site_quality"))))
    return (
        scored.join(sites, ["host", "path"])
        .withColumn("quality", posterior)
        .select("doc_id", "evidence", "host_quality", "site_quality", "quality", (F.col("quality") >= 0.5).alias("kept"))
    )


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``host``, ``path``, ``host_quality``, ``site_quality`` from each document's ``p``.

    The pull towards the level above counts as that many documents, estimated from how
    much the hosts' means differ (a beta prior fitted by moments).  Documents are summed
    by path before hosts are, so a large host is a few partial sums.
    """
    paths = scored.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    corpus = hosts.agg(
        (F.sum("host_good") / F.sum("host_n")).alias("mean"),
        (F.sum(F.col("host_good") * F.col("host_good") / F.col("host_n")) / F.sum("host_n")).alias("square"),
    ).first()
    mean = min(max(corpus["mean"] if corpus["mean"] is not None else 0.5, 0.01), 0.99)
    spread = max((corpus["square"] or 0.0) - mean * mean, 1e-6)
    pull = min(max(mean * (1 - mean) / spread - 1, 2.0), 1000.0)
    shrunk = lambda good, n, above: (F.col(good) + pull * above) / (F.col(n) + pull)
    hosts = hosts.withColumn("host_quality", shrunk("host_good", "host_n", F.lit(mean)))
    return paths.join(hosts, "host").select(
        "host", "path", "host_quality", shrunk("good", "n", F.col("host_quality")).alias("site_quality")
    )


def fit_logistic(features: np.ndarray, quality: np.ndarray, ridge: float = 1e-3) -> tuple[list[float], float]:
    """Weights (constant first) of the log-likelihood ratio, and the sample's prior log-odds."""
    if len(set(quality.tolist())) < 2:
        return [0.0] * (features.shape[1] + 1), 3.0
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weights, penalty = np.zeros(x.shape[1]), ridge * len(x) * np.eye(x.shape[1])
    penalty[0, 0] = 0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (quality - p) - penalty @ weights
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty + 1e-9 * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    prior = float(np.log(quality.mean() / (1 - quality.mean())))
    slopes = weights[1:] / scale
    return [float(weights[0] - slopes @ mean - prior), *map(float, slopes)], prior


def _logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _byte_classes() -> np.ndarray:
    classes = np.full(256, len(BYTE_CLASSES) - 1)
    for i, name in enumerate(BYTE_CLASSES[:-1]):
        chars = range(ord(name[0]), ord(name[2]) + 1) if name in ("A-Z", "a-z", "0-9") else name.encode()
        classes[list(chars)] = i
    return classes


_CLASSES = _byte_classes().astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, body, bounds in blocks(batch.column("text")):
            texts, size = len(bounds) - 1, np.diff(bounds)
            owner = np.repeat(np.arange(texts) * len(BYTE_CLASSES), size)
            shares = np.bincount(owner + _CLASSES[body], minlength=texts * len(BYTE_CLASSES)).reshape(texts, -1)
            starts, ends, first = words(body, bounds)
            hashed, counts = word_hashes(body, starts, ends), np.diff(first)
            text = np.repeat(np.arange(texts), counts)
            same = np.zeros(len(hashed))
            same[1:] = (hashed[1:] == hashed[:-1]) & (text[1:] == text[:-1])
            some = np.maximum(counts, 1)
            features = np.column_stack([
                shares / np.maximum(size, 1)[:, None],
                np.log1p(np.bincount(text, ends - starts, texts) / some),
                np.bincount(text, same, texts) / some,
                [len(set(hashed[a:b].tolist())) / max(b - a, 1) ** 0.8 for a, b in zip(first[:-1], first[1:])],
            ]).astype(np.float32)
            edges = np.concatenate([[0], ((counts > 0) * len(FEATURES)).cumsum()]).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(edges), pa.array(features[counts > 0].ravel()))
            kept = [batch.column(c).slice(rows.start, texts) for c in ("doc_id", "host", "path")]
            yield pa.RecordBatch.from_arrays([*kept, found], names=["doc_id", "host", "path", "features"])
