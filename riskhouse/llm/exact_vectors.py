"""Exact top-k search over vectors by inner product, with vector-approximation files.

Vectors are dealt to blocks, and each block is one file: the cells that its vectors' components
fall into, a byte each, and the vectors themselves.  A query scans the cells first.  They bound
its inner product with every vector from both sides, and whatever lies under the k-th best lower
bound is out.  The vectors that are left are read in order of their bound until no other can
reach the k-th best product found, so the result is exact and most vectors are never read.

Each file goes to one task, and the queries stream past it in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskhouse.llm.scratch import Scratch

FILE_VECTORS = 16_384
QUERY_BATCH = 1_024
CELLS = 64  # per dimension and file
SCALE = 256


def scaled_integers(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; NULL if one is NULL or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    doubles = vector.cast("array<double>")
    return F.when(F.forall(doubles, finite), F.transform(doubles, lambda x: F.floor(x * scale)))


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, file_vectors: int = FILE_VECTORS, cells: int = CELLS
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` highest inner products of each query.

    ``vectors`` has ``vec_id`` and ``v``, an array of integers.  A query is never its own result;
    equal scores rank by the smaller id, and a query with fewer others gets them all.  Rows with a
    NULL id or vector take no part, only vectors of one length are compared, and rows that repeat
    an id and vector count once.  Products are exact while they fit a double without rounding
    (below 2**53).
    """
    scratch = Scratch(vectors.sparkSession, "exact_vectors")
    rows = vectors.where("vec_id is not null and v is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "v", F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    # Of equal vectors, only the k + 1 smallest ids can be in a result.
    held = Window.partitionBy("v").orderBy("vec_id")
    points = rows.select("vec_id", "v").distinct().withColumn("nth", F.row_number().over(held)).where(F.col("nth") <= k + 1)
    points = points.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = scratch.save(points.select(F.col("ids")[0].alias("point"), "ids", "v", F.size("v").alias("dim")), "points")
    asked = rows.where("asks").select("vec_id", "v").distinct()
    questions = scratch.save(asked.groupBy("v").agg(F.min("vec_id").alias("question")), "questions")
    asked = scratch.save(asked.join(questions, "v").select(F.col("vec_id").alias("query_id"), "question"), "asked")

    parts = lambda df, size: max(1, -(-df.count() // size))
    deal = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    files = points.select(deal("point", parts(points, file_vectors)).alias("file"), "dim", "point", "v").groupBy("file", "dim")
    files = scratch.save(files.applyInPandas(lambda key, rows: _file(key, rows, cells), _FILE), "files")
    batches = questions.select(
        deal("question", parts(questions, QUERY_BATCH)).alias("batch"), F.size("v").alias("dim"), "question", "v"
    ).groupBy("batch", "dim")
    batches = scratch.save(batches.applyInPandas(_batch, "dim int, points binary, vectors binary"), "batches")

    # A file comes first in its task, then all query batches of its dimension.
    empty = [F.lit(None).cast("binary").alias(c) for c in ("low", "step", "cells")]
    passing = batches.join(files.select("file", "dim"), "dim").select("file", "dim", "points", *empty, "vectors")
    stream = files.union(passing).repartition("file", "dim").sortWithinPartitions("file", "dim", F.isnull("cells"))
    found = scratch.save(stream.mapInPandas(lambda frames: _search(frames, k + 1), _FOUND), "found")

    best = Window.partitionBy("question").orderBy(F.desc("score"), "point")
    nearest = (
        found.select("question", F.explode(F.arrays_zip("points", "scores")).alias("hit"))
        .select("question", F.col("hit.points").alias("point"), F.col("hit.scores").alias("score"))
        .withColumn("nth", F.row_number().over(best))
        .where(F.col("nth") <= k + 1)
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(nearest.join(points.select("point", "dim", "ids"), "point"), "question")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


_FILE = "file int, dim int, points binary, low binary, step binary, cells binary, vectors binary"
_FOUND = "question long, points array<long>, scores array<long>, vectors_read int"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.int64).reshape(len(vectors), -1)


def _file(key: tuple, rows: pd.DataFrame, cells: int) -> pd.DataFrame:
    rows = rows.sort_values("point", ignore_index=True)
    built = ApproximationFile.build(rows["point"].to_numpy(np.int64), _matrix(rows["v"]), cells)
    parts = {name: [getattr(built, name).tobytes()] for name in ("points", "low", "step", "cells", "vectors")}
    return pd.DataFrame({"file": [key[0]], "dim": [key[1]], **parts})


def _batch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["question"].to_numpy(np.int64)
    return pd.DataFrame({"dim": [key[1]], "points": [ids.tobytes()], "vectors": [_matrix(rows["v"]).tobytes()]})


def _search(frames: Iterator[pd.DataFrame], keep: int) -> Iterator[pd.DataFrame]:
    file = None
    for frame in frames:
        for row in frame.itertuples():
            points = np.frombuffer(row.points, np.int64)
            vectors = np.frombuffer(row.vectors, np.int64).reshape(len(points), row.dim)
            if row.cells is not None:
                low, step = np.frombuffer(row.low, np.int64), np.frombuffer(row.step, np.int64)
                file = ApproximationFile(points, low, step, np.frombuffer(row.cells, np.uint8).reshape(vectors.shape), vectors)
                continue
            found = [file.top(query, upper, lower, keep) for query, upper, lower in file.bounds(vectors)]
            yield pd.DataFrame({
                "question": points,
                "points": [f[0] for f in found],
                "scores": [f[1] for f in found],
                "vectors_read": [f[2] for f in found],
            })


@dataclass
class ApproximationFile:
    """Vectors of integers (``vectors``), and for each component the cell it lies in.

    Cell ``c`` of dimension ``d`` holds the ``step[d]`` integers from ``low[d] + c * step[d]``.
    """

    points: np.ndarray
    low: np.ndarray
    step: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, vectors: np.ndarray, cells: int) -> ApproximationFile:
        low = vectors.min(axis=0)
        step = (vectors.max(axis=0) - low) // cells + 1
        return cls(points, low, step, ((vectors - low) // step).astype(np.uint8), vectors)

    def bounds(self, queries: np.ndarray, at_once: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Each query, the upper bounds of its products with all vectors, and how far the lower ones lie below."""
        cells = self.cells.astype(np.float64).T
        for at in range(0, len(queries), at_once):
            some = queries[at : at + at_once].astype(np.float64)
            lowest = (some * self.step) @ cells + (some @ self.low)[:, None]  # were all components at their cell's start
            up = np.maximum(some, 0) @ (self.step - 1)
            width = np.abs(some) @ (self.step - 1)
            yield from zip(queries[at : at + at_once], lowest + up[:, None], width)

    def top(self, query: np.ndarray, upper: np.ndarray, width: float, keep: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The ``keep`` highest products (equal ones by the smaller id), and how many vectors were read."""
        keep = min(keep, len(upper))
        floor = np.partition(upper, -keep)[-keep] - width
        left = np.flatnonzero(upper >= floor)
        left = left[np.argsort(-upper[left], kind="stable")]
        best, scores, read = left[:0], np.zeros(0, np.int64), 0
        while read < len(left) and (len(best) < keep or upper[left[read]] >= scores[-1]):
            more = left[read : max(2 * read, 2 * keep)]
            read += len(more)
            best = np.concatenate([best, more])
            scores = np.concatenate([scores, self.vectors[more] @ query])
            order = np.lexsort((self.points[best], -scores))[:keep]
            best, scores = best[order], scores[order]
        return self.points[best], scores, read
