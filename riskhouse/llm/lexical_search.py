"""Ranked search by words: every query item against all documents, scored by word rarity.

The terms of all items are dealt to owners by how many documents hold them, the rarest first.
An item travels from owner to owner as one bundle per block of documents, and the bundle carries
the scores so far of the documents that matter.  At each stage a cogroup brings bundles and the
postings of one owner together, block by block, and integer contributions are added.

After each stage, the k-th best score so far of an item is a floor: a document that can't reach
it with all terms to come leaves the bundle, so the many documents that share only frequent
words with an item are seldom carried.  This drops no document that belongs in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskhouse.llm.numbering import number_rows
from riskhouse.llm.scratch import Scratch
from riskhouse.llm.text_hashes import blocks, mix, span_hashes, words

BLOCK_DOCUMENTS = 4_096
GROUP_ITEMS = 256
OWNERS = 4  # an owner's terms are in up to 10 times as many documents as those of the one before it

_TERM_BYTES = np.full(256, 32, np.uint8)  # all bytes between terms count as blanks
_TERM_BYTES[128:] = np.arange(128, 256)
_TERM_BYTES[48:58] = np.arange(48, 58)
_TERM_BYTES[65:91] = _TERM_BYTES[97:123] = np.arange(97, 123)


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``k`` best documents of each item.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z taken as a-z; both
    tables have a ``text``.  Only documents with a score above 0 are ranked, equal scores by the
    smaller ``doc_id``.  NULL and empty texts have no terms.  Rows that repeat an id are documents
    (or items) of their own, and a NULL id ranks before others.
    """
    scratch = Scratch(documents.sparkSession, "lexical_search")
    number = lambda df, id_column, name: number_rows(df.select(id_column, "row"), [id_column, "row"], scratch, name)
    texts = scratch.save(_profiles(documents, "doc_id"), "texts")
    total, length = texts.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    doc_places = scratch.save(number(texts, "doc_id", "doc_order"), "doc_places")
    asked = scratch.save(_profiles(items, "item_id"), "asked")
    item_places = scratch.save(number(asked, "item_id", "item_order"), "item_places")
    asked = asked.join(item_places.select("row", F.col("position").alias("item")), "row").select("item", F.explode("terms").alias("term"))
    asked = scratch.save(asked.withColumn("item_group", _block("item", GROUP_ITEMS)), "asked_terms")

    # Only terms that some item asks for are kept; Spark broadcasts them if they are few.
    found = texts.select("row", "length", F.explode(F.arrays_zip("terms", "counts")).alias("hit"))
    found = found.select("row", "length", F.col("hit.terms").alias("term"), F.col("hit.counts").alias("tf"))
    found = found.join(asked.select("term").distinct(), "term").join(doc_places.select("row", "position"), "row")
    share = F.expr(f"(1000000000L * tf) div (1000L * tf + 8 * (10 + (90 * length * {total}) div {max(length, 1)}))")
    postings = scratch.save(found.select("term", F.col("position").alias("doc"), share.alias("share")), "postings")
    scratch.drop("texts", "doc_order", "item_order", "asked")

    terms = postings.groupBy("term").agg(F.count("*").alias("df"), F.max("share").alias("most"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total + 2) / (2 * F.col("df") + 1)))
    owner = F.greatest(F.lit(0), OWNERS - 1 - F.floor(F.log10(total / F.col("df")))).cast("int")
    terms = scratch.save(terms.select("term", "most", weight.alias("weight"), owner.alias("owner")), "terms")
    scored = postings.join(terms, "term").join(asked.select("term", "item_group").distinct(), "term").select(
        "owner", _block("doc", BLOCK_DOCUMENTS).alias("block"), "item_group", "term", "doc", (F.col("share") * F.col("weight")).alias("points")
    )
    # What an item may still gain from the owners after each one.
    wanted = asked.join(terms, "term").groupBy("item", "item_group")
    of_owner = lambda i, value: F.when(F.col("owner") == i, value)
    later = lambda i: F.coalesce(F.sum(F.when(F.col("owner") > i, F.col("most") * F.col("weight"))), F.lit(0))
    wanted = scratch.save(
        wanted.agg(*[F.struct(F.collect_list(of_owner(i, F.col("term"))).alias("terms"), later(i).alias("later")).alias(f"owner_{i}") for i in range(OWNERS)]),
        "wanted",
    )

    blocks_of_all = F.explode(F.sequence(F.lit(0), F.lit(max(total - 1, 0) // BLOCK_DOCUMENTS))).alias("block")
    bundles, floors = None, None
    for stage in range(OWNERS):
        sent = wanted.select("item", "item_group", f"owner_{stage}.*")
        if bundles is None:
            sent = sent.select("*", F.lit(0).cast("long").alias("floor"), blocks_of_all)
            sent = sent.select("*", *[F.lit(None).cast("binary").alias(c) for c in ("docs", "scores")])
        else:
            sent = sent.join(floors, "item", "left").select("*", blocks_of_all).join(bundles.select("item", "block", "docs", "scores"), ["item", "block"], "left")
        keys = ["block", "item_group"]
        added = sent.groupBy(*keys).cogroup(scored.where(F.col("owner") == stage).groupBy(*keys)).applyInPandas(
            lambda left, right: _add_points(left, right, k), _BUNDLE
        )
        bundles = scratch.save(added, f"bundles_{stage}")
        best = Window.partitionBy("item").orderBy(F.desc("score"))
        floors = bundles.select("item", F.explode("best").alias("score")).withColumn("nth", F.row_number().over(best))
        floors = floors.where(F.col("nth") == k).select("item", F.col("score").alias("floor"))

    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "position")
    top = (
        bundles.select("item", F.explode(F.arrays_zip("best_docs", "best")).alias("hit"))
        .select("item", F.col("hit.best_docs").alias("position"), F.col("hit.best").alias("score"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
    )
    return (
        top.join(doc_places.select("position", "doc_id"), "position")
        .join(item_places.select(F.col("position").alias("item"), "item_id"), "item")
        .select("item_id", "rank", "doc_id", "score")
    )


def _block(column: str, size: int) -> Column:
    return F.expr(f"{column} div {size}").cast("int")


def _profiles(table: DataFrame, id_column: str) -> DataFrame:
    """The distinct terms of each text that has any, how often each occurs, and how many there are in all."""
    texts = table.where("text <> ''").select(
        F.col(id_column).cast("long").alias(id_column), F.monotonically_increasing_id().alias("row"), "text"
    )
    schema = f"{id_column} long, row long, length long, terms array<long>, counts array<int>"
    return texts.mapInArrow(_count_terms, schema).where("length > 0")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, body, bounds in blocks(batch.column("text")):
            body = _TERM_BYTES[body]
            starts, ends, first = words(body, bounds)
            hashes, lengths = span_hashes(body, starts, ends), np.diff(first)
            text = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((hashes, text))
            hashes, text = hashes[order], text[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            at = np.flatnonzero(new)
            offsets = pa.array(np.searchsorted(at, first).astype(np.int32))
            counts = np.diff(np.append(at, len(order))).astype(np.int32)
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    part.column("row"),
                    pa.array(lengths),
                    pa.ListArray.from_arrays(offsets, pa.array(hashes[at].view(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts)),
                ],
                names=[batch.schema.names[0], "row", "length", "terms", "counts"],
            )


_BUNDLE = "item long, block int, docs binary, scores binary, best_docs array<long>, best array<long>"


def _add_points(bundles: pd.DataFrame, postings: pd.DataFrame, k: int) -> pd.DataFrame:
    """The bundles of one block after its postings are added, without what can't reach the ``k`` best."""
    postings = postings.sort_values("term", ignore_index=True)
    terms, points = postings["term"].to_numpy(np.int64), postings["points"].to_numpy(np.int64)
    places = postings["doc"].to_numpy(np.int64) % BLOCK_DOCUMENTS
    rows = []
    for bundle in bundles.itertuples():
        scores = np.zeros(BLOCK_DOCUMENTS, np.int64)
        if bundle.docs is not None:
            scores[np.frombuffer(bundle.docs, np.uint16)] = np.frombuffer(bundle.scores, np.int64)
        for start, end in zip(*(np.searchsorted(terms, bundle.terms, side) for side in ("left", "right"))):
            scores[places[start:end]] += points[start:end]
        floor = 0 if np.isnan(bundle.floor) else int(bundle.floor)
        left = np.flatnonzero((scores > 0) & (scores + bundle.later >= floor))
        best = left[np.lexsort((left, -scores[left]))[:k]]
        if len(best) == k:
            left = left[scores[left] + bundle.later >= scores[best[-1]]]
        first = bundle.block * BLOCK_DOCUMENTS
        rows.append((bundle.item, bundle.block, left.astype(np.uint16).tobytes(), scores[left].tobytes(), best + first, scores[best]))
    return pd.DataFrame(rows, columns=["item", "block", "docs", "scores", "best_docs", "best"])
