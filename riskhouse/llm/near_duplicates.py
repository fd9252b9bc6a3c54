"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks, union-find.

1. A document is the set of its word shingles.  Documents with equal sets are one node.
2. SuperMinHash gives each set a signature.  Element by element, a random permutation of
   the slots and ranks that rise with each step spread the minima evenly over the slots,
   which lowers the variance; a step that can't lower any slot ends the work early.
3. Sets that agree in a whole band of the signature are candidates.  Each bucket has a
   hub, the member that shares the most buckets, and every member is compared with it.
   This joins nearly all of a large group of copies at the cost of one check per member.
4. Where the members around a hub still form several components, those outside the largest
   are compared with those of other components, in blocks of bounded size, so no candidate
   goes unchecked.  A block reports only links that join components, never all its pairs.
5. Every link is confirmed on the full shingle sets; linked nodes form the components.

Candidates are missed only if no band agrees: at the default 24 bands of 5 slots, about
7 in 100,000 pairs at a similarity of 0.8, and less than 1 in a million at 0.85.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskhouse.llm.components import connected_components
from riskhouse.llm.scratch import Scratch
from riskhouse.llm.text_hashes import blocks, mix, shingle_sets

BANDS, ROWS = 24, 5
BLOCK_MEMBERS = 256
BLOCK_QUERIES = 512

_GOLDEN_INT = 0x9E3779B97F4A7C15
_GOLDEN = np.uint64(_GOLDEN_INT)
_LOW = np.uint64(0xFFFFFFFF)


def near_duplicates(documents: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between documents
    whose shingle sets have at least this Jaccard similarity.  Documents without words
    (NULL and empty texts among them) have no shingles and are their own component.
    """
    scratch = Scratch(documents.sparkSession, "near_duplicates")
    percent = round(similarity * 100)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = scratch.save(texts.mapInArrow(lambda batches: _sketch(batches, shingle), _SKETCH), "sketches")

    same_set = ["set_a", "set_b", "n_shingles"]
    sets_found = sketches.where("n_shingles > 0").groupBy(*same_set)
    nodes = scratch.save(sets_found.agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")), "nodes")
    keys = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = scratch.save(keys.join(shared, "bucket"), "members")

    # The most central member: copies with few changes share the most buckets.
    central = members.groupBy("node").agg(F.sum(F.log2("members")).alias("weight"))
    weighed = members.join(central, "node")
    hubs = weighed.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("node")).alias("negated"), "n_shingles")).alias("hub"))
    # Who shares a bucket with whom, by hub; the hub is in its own group.
    groups = members.join(hubs, "bucket").select(
        (-F.col("hub.negated")).alias("hub"), "node", "n_shingles", F.col("hub.n_shingles").alias("hub_shingles")
    )
    groups = scratch.save(groups.distinct(), "groups")
    tests = groups.where(
        f"node <> hub and 100 * least(n_shingles, hub_shingles) >= {percent} * greatest(n_shingles, hub_shingles)"
    ).select("node", "hub")

    # Merged by sorting at every size: texts are never planned around a small list of ids.
    candidates = members.select("node").distinct().hint("merge")
    sets = texts.join(candidates, F.col("doc_id") == F.col("node"), "left_semi")
    sets = scratch.save(sets.mapInArrow(lambda batches: _sets(batches, shingle), "node long, shingles binary"), "sets")
    pairs = tests.join(sets, "node").join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_set")), "hub")
    links = pairs.mapInArrow(lambda batches: _linked_pairs(batches, percent), "a long, b long")
    links = scratch.save(links, "hub_links")

    grown = scratch.save(connected_components(links, scratch, "hub_components"), "grown")
    rest = _links_across(groups.select("hub", "node"), grown, percent, scratch)
    components = connected_components(links.union(rest), scratch, "components")

    placed = nodes.join(components, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    placed = scratch.save(placed, "placed")
    scratch.drop("members", "groups", "sets", "hub_links", "grown", "nodes")
    return sketches.select("doc_id", *same_set).join(placed, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _links_across(groups: DataFrame, grown: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links between components that meet in a hub's group.

    Of any two components of a group, one isn't its largest.  So all nodes outside the
    largest are compared with the whole group, block by block.
    """
    labelled = groups.join(grown, "node", "left").select("hub", "node", F.coalesce("component", "node").alias("component"))
    labelled = scratch.save(labelled, "labelled")
    sizes = labelled.groupBy("hub", "component").agg(F.count("*").alias("size"))
    # A group of two has been compared already.
    parted = sizes.groupBy("hub").agg(
        F.max(F.struct("size", "component")).getField("component").alias("largest"),
        F.max("size").alias("most"),
        F.sum("size").alias("size"),
    ).where("size > 2 and most < size")
    parts = lambda count, size: F.ceil(count / size).cast("int")
    parted = parted.select(
        "hub",
        "largest",
        parts(F.col("size"), BLOCK_MEMBERS).alias("member_parts"),
        parts(F.col("size") - F.col("most"), BLOCK_QUERIES).alias("query_parts"),
    )
    scratch.save(parted, "parted")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    part = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    block = ["hub", "member_part", "query_part"]

    def side(own: str, other: str, only: str) -> DataFrame:
        # Read anew for each side, since the cogroup joins the two.
        rows = scratch.read("labelled").join(scratch.read("parted"), "hub").where(only).join(scratch.read("sets"), "node")
        dealt = rows.select("hub", part(f"{own}_parts").alias(f"{own}_part"), every(f"{other}_parts").alias(f"{other}_part"), "component", "shingles")
        return dealt.select(*block, "component", "shingles")

    members, queries = side("member", "query", "true"), side("query", "member", "component <> largest")
    links = members.groupBy(*block).cogroup(queries.groupBy(*block)).applyInPandas(
        lambda left, right: _linked_blocks(left, right, percent), "a long, b long"
    )
    return scratch.save(links, "across_links")


_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, body, bounds in blocks(batch.column("text")):
            shingles, edges = shingle_sets(body, bounds, shingle)
            sums = [np.concatenate([[0], mix(shingles ^ salt).cumsum(dtype=np.uint64)]) for salt in (_GOLDEN, _LOW)]
            bands = band_keys(super_minhash(shingles, edges, BANDS * ROWS))
            full = np.diff(edges) > 0
            offsets = np.concatenate([[0], (full * BANDS).cumsum()]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(rows.start, rows.stop - rows.start),
                    pa.array(np.diff(edges)),
                    *(pa.array((s[edges[1:]] - s[edges[:-1]]).view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[full].ravel().view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def super_minhash(elements: np.ndarray, edges: np.ndarray, slots: int) -> np.ndarray:
    """One signature row per set; ``elements[edges[i]:edges[i + 1]]`` is set ``i``.

    All elements take step ``j`` together.  A step's ranks start at ``j``, so a set whose
    slots all hold smaller ranks is complete and leaves.
    """
    signatures = np.full((len(edges) - 1) * slots, np.iinfo(np.uint64).max, np.uint64)
    sets = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    order = np.empty((0, slots), np.uint8 if slots <= 256 else np.uint16)
    first = None
    for step in range(slots):
        drawn = mix(elements + np.uint64((step + 1) * _GOLDEN_INT % 2**64))
        pick = step + (((drawn & _LOW) * np.uint64(slots - step)) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            slot, first = pick, pick
        else:
            if step == 1:
                order = np.tile(np.arange(slots, dtype=order.dtype), (len(elements), 1))
                rows = np.arange(len(elements))
                order[rows, first], order[rows, 0] = 0, first
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
            order[:, step] = slot
        np.minimum.at(signatures, sets * slots + slot, np.uint64(step << 32) | (drawn >> np.uint64(32)))
        worst = signatures.reshape(-1, slots).max(axis=1)
        going = (worst >= np.uint64((step + 1) << 32))[sets]
        if not going.any():
            break
        if not going.all():
            elements, sets, first, order = elements[going], sets[going], first[going], order[going] if step else order
            rows = np.arange(len(elements))
    return signatures.reshape(-1, slots)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band and set; equal bands have equal keys."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for row in range(ROWS):
        keys = mix(keys * _GOLDEN + signatures[:, row::ROWS])
    return keys


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, body, bounds in blocks(batch.column("text")):
            shingles, edges = shingle_sets(body, bounds, shingle)
            found = [shingles[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
            ids = batch.column("doc_id").slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], names=["node", "shingles"])


def _linked_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("shingles"), batch.column("hub_set")):
            a, b = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            common = np.count_nonzero(b[at] == a)
            keep.append(100 * common >= percent * (len(a) + len(b) - common))
        links = batch.select(["node", "hub"]).filter(pa.array(keep, pa.bool_()))
        yield pa.RecordBatch.from_arrays(links.columns, names=["a", "b"])


def _linked_blocks(members: pd.DataFrame, queries: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The fewest links that join all components of a block with near members."""
    if members.empty or queries.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    lengths = np.array([len(s) for s in sets])
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    components = members["component"].to_numpy()
    joined = components.copy()  # each member's component after the links found so far
    found = []
    for component, asking in queries.groupby("component")["shingles"]:
        own = joined[components == component]
        now = own[0] if len(own) else component
        flat, owner = shingles, owners
        if len(asking) > 1:
            other = (joined != now)[owners]
            flat, owner = shingles[other], owners[other]
        for query in asking:
            apart = joined != now
            if not apart.any():
                break
            asked = np.frombuffer(query, np.uint64)
            low, high = np.searchsorted(flat, asked, "left"), np.searchsorted(flat, asked, "right")
            hits = high - low
            at = np.repeat(low - (hits.cumsum() - hits), hits) + np.arange(hits.sum())
            common = np.bincount(owner[at], minlength=len(sets))
            near = apart & (100 * common >= percent * (len(asked) + lengths - common))
            for linked in np.unique(joined[near]):
                found.append((component, linked))
                joined[joined == linked] = now
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
