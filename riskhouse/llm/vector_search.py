"""Nearest vectors by cosine, with one neighbour graph per shard.

Equal vectors are one point of a graph, which carries the smallest ids that hold it; so
thousands of copies neither clog a graph nor hide each other.  Points are dealt to shards
of bounded size by a hash.  Each graph goes to one task, where the queries pass it in blocks,
and the best points of all shards are ranked again by their exact cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskhouse.llm.scratch import Scratch
from riskhouse.llm.vector_graph import SEARCH_BEAM, build_graph, search_graph

SHARD_POINTS = 5_000
QUERY_BLOCK = 512


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, shard_points: int = SHARD_POINTS, beam: int = SEARCH_BEAM
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest found of each query.

    ``vectors`` has ``vec_id`` and ``embedding``.  A query is never its own neighbour; equal
    scores rank by the smaller id.  Vectors that are NULL, empty or zero, or hold NULL or
    non-finite components, take no part, and only vectors of one length are compared.
    Rows that repeat an id and vector count once.
    """
    scratch = Scratch(vectors.sparkSession, "vector_search")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where("vec_id is not null and v is not null").where(F.forall("v", finite) & F.exists("v", lambda x: x != 0))
    held = Window.partitionBy("v").orderBy("vec_id")
    points = (
        rows.select("vec_id", "v").distinct().withColumn("nth", F.row_number().over(held)).where(F.col("nth") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .select(F.col("ids")[0].alias("point"), "ids", "v", F.size("v").alias("dim"))
    )
    points = scratch.save(points, "points")
    asked = rows.where("asks").select("vec_id", "v").distinct()
    questions = asked.groupBy("v").agg(F.min("vec_id").alias("question"))
    questions = scratch.save(questions.select("question", "v", F.size("v").alias("dim")), "questions")
    asked = scratch.save(asked.join(questions, "v").select(F.col("vec_id").alias("query_id"), "question"), "asked")

    parts = lambda df, size: max(1, -(-df.count() // size))
    shards, blocks = parts(points, shard_points), parts(questions, QUERY_BLOCK)
    deal = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    graphs = points.select(deal("point", shards).alias("shard"), "dim", "point", "v").groupBy("shard", "dim")
    graphs = scratch.save(graphs.applyInPandas(_build, _GRAPH), "graphs")
    batches = questions.select(deal("question", blocks).alias("block"), "dim", "question", "v").groupBy("block", "dim")
    batches = scratch.save(batches.applyInPandas(_gather, "dim int, questions binary, asked binary"), "batches")
    found = _searches(graphs, batches, shards).mapInPandas(
        lambda frames: _search(frames, 2 * k + 2, beam), "question long, point long, cosine float"
    )
    best = Window.partitionBy("question").orderBy(F.desc("cosine"), "point")
    found = scratch.save(found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= 2 * k + 2), "found")

    scored = (
        found.select("question", "point")
        .join(questions.select("question", F.col("v").alias("q")), "question")
        .join(points.select("point", "ids", "v"), "point")
        .select("question", "ids", cosine(F.col("q"), F.col("v")).alias("score"))
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(scored, "question")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _searches(graphs: DataFrame, batches: DataFrame, shards: int) -> DataFrame:
    """Each shard's graph, followed by all blocks of queries, in one partition."""
    every_shard = batches.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    rows = graphs.unionByName(every_shard, allowMissingColumns=True)
    return rows.repartition("shard", "dim").sortWithinPartitions("shard", "dim", F.col("points").isNull())


def cosine(a: Column, b: Column) -> Column:
    """The cosine of two arrays of doubles."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


_GRAPH = "shard int, dim int, points binary, vectors binary, edges binary, start int"


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # lengths of extreme vectors would overflow
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("point", ignore_index=True)
    vectors = _unit(rows["v"])
    edges, start = build_graph(vectors)
    return pd.DataFrame({
        "shard": [key[0]],
        "dim": [key[1]],
        "points": [rows["point"].to_numpy(np.int64).tobytes()],
        "vectors": [vectors.tobytes()],
        "edges": [edges.tobytes()],
        "start": [start],
    })


def _gather(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["question"].to_numpy(np.int64)
    return pd.DataFrame({"dim": [key[1]], "questions": [ids.tobytes()], "asked": [_unit(rows["v"]).tobytes()]})


def _search(frames: Iterator[pd.DataFrame], keep: int, beam: int) -> Iterator[pd.DataFrame]:
    shard = None
    for frame in frames:
        for row in frame.itertuples():
            if row.points is not None:
                shard, start = (row.shard, row.dim), int(row.start)
                points = np.frombuffer(row.points, np.int64)
                vectors = np.frombuffer(row.vectors, np.float32).reshape(len(points), -1)
                edges = np.frombuffer(row.edges, np.int32).reshape(len(points), -1)
                continue
            if (row.shard, row.dim) != shard:
                continue  # the shard has no vectors of this length
            questions = np.frombuffer(row.questions, np.int64)
            asked = np.frombuffer(row.asked, np.float32).reshape(len(questions), -1)
            ids, cosines, _ = search_graph(vectors, edges, start, asked, beam)
            ids, cosines = ids[:, :keep], cosines[:, :keep]
            some = ids >= 0
            yield pd.DataFrame({
                "question": np.repeat(questions, some.sum(axis=1)), "point": points[ids[some]], "cosine": cosines[some]
            })
