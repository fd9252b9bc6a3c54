"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf; the leaves of a tree stand in order of their ids.  Runs of ``fanout``
nodes are hashed into their parent, level by level, until one node remains.  The root vouches
for every row: a reader who holds one row and the digests of its siblings on the way up can
recompute the root, without the rest of the table.  Digests are hashed as hexadecimal text, and
stored as bytes.

Each level is one self-join.  A node offers its digest to the computed places of its siblings
and the offers are joined with the nodes that stand there, so a join key has at most
``fanout - 1`` offers however large a tree is.  The nodes in the first place of their run then
emit the parents.  Proofs go down the same way: a parent hands its own to its children.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskhouse.llm.numbering import number_rows
from riskhouse.llm.scratch import Scratch

FANOUT = 8
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: Column) -> Column:
    """Digest of the fields, each as its length in bytes, a colon and its text; ``-`` if NULL."""
    texts = [f.cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def as_text(digests: Column) -> Column:
    """An array of digests in a row, in lower-case hexadecimal."""
    return F.array_join(F.transform(digests, lambda d: F.lower(F.hex(d))), "")


def run_digest(digests: Column) -> Column:
    """The parent of a run of nodes."""
    return F.unhex(F.sha2(as_text(digests), 256))


def sibling_places(place: Column, fanout: int) -> Column:
    """Places of the other nodes of a run: the last bit flipped in a binary tree, else the other slots."""
    if fanout == 2:
        return F.array(place.bitwiseXOR(F.lit(1)))
    slot = place % fanout
    return F.array(*[place - slot + (slot + step) % fanout for step in range(1, fanout)])


def build_trees(leaves: DataFrame, scratch: Scratch, name: str, fanout: int = FANOUT) -> list[DataFrame]:
    """The levels of all trees over ``leaves`` (``tree``, ``place``, ``digest``), lowest first.

    A level has ``tree``, ``place``, ``digest`` and ``siblings``: the other nodes of the run, as
    ``(slot, digest)`` in order.  A tree's last level is the one where it has a single node.
    Further columns of ``leaves`` stay in the lowest level.
    """
    levels, nodes = [], leaves
    while True:
        slot = (F.col("place") % fanout).cast("int")
        offers = nodes.select(
            "tree",
            F.struct(slot.alias("slot"), "digest").alias("offer"),
            F.explode(sibling_places(F.col("place"), fanout)).alias("place"),
        )
        level = nodes.join(offers, ["tree", "place"], "left").groupBy("tree", "place").agg(
            *[F.any_value(c).alias(c) for c in nodes.columns if c not in ("tree", "place")],
            F.sort_array(F.collect_list("offer")).alias("siblings"),
        )
        levels.append(scratch.save(level, f"{name}_{len(levels)}"))
        parent = run_digest(F.concat(F.array("digest"), "siblings.digest"))
        first = levels[-1].where(f"place % {fanout} = 0").where(f"not ({_IS_ROOT})")
        nodes = first.select("tree", F.expr(f"place div {fanout}").alias("place"), parent.alias("digest"))
        if nodes.isEmpty():
            return levels


_IS_ROOT = "place = 0 and size(siblings) = 0"


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every root."""
    return reduce(DataFrame.union, [level.where(_IS_ROOT).select("tree", "digest") for level in levels])


def proofs(levels: list[DataFrame], fanout: int = FANOUT) -> DataFrame:
    """Every leaf (the lowest level but its ``siblings``) with ``root`` and ``proof``.

    A proof has an entry for each level below the root: the node's slot and its siblings.  It
    comes down from parent to child, so each join has as many rows as its level has nodes.
    """
    above = None
    for level in reversed(levels):
        own = [c for c in level.columns if c != "siblings"]
        roots = level.where(_IS_ROOT).select(*own, F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
        if above is None:
            above = roots
            continue
        parents = above.select("tree", F.col("place").alias("up"), "root", F.col("proof").alias("rest"))
        step = F.array(F.struct((F.col("place") % fanout).cast("int").alias("slot"), "siblings"))
        below = level.where(f"not ({_IS_ROOT})").withColumn("up", F.expr(f"place div {fanout}")).join(parents, ["tree", "up"])
        above = roots.union(below.select(*own, "root", F.concat(step, "rest").alias("proof")))
    return above


_PROOF = "array<struct<slot:int,siblings:array<struct<slot:int,digest:binary>>>>"


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""

    def parent(digest: Column, level: Column) -> Column:
        def side(keep: Callable[[Column], Column]) -> Column:
            return F.filter(level["siblings"], keep)["digest"]

        left, right = side(lambda s: s["slot"] < level["slot"]), side(lambda s: s["slot"] > level["slot"])
        return run_digest(F.concat(left, F.array(digest), right))

    return F.aggregate(proof, leaf, parent)


def proof_text(proof: Column) -> Column:
    """All sibling digests of a proof in a row, from the leaf's level upwards."""
    return as_text(F.flatten(F.transform(proof, lambda level: level["siblings"]["digest"])))


def manifest(documents: DataFrame, received: Column | None = None, fanout: int = FANOUT) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root`` of every row.

    Each language is a tree; the roots of these (``subroot``), in order of the language with NULL
    first, are the leaves of the last tree.  ``received`` is each row's text as someone else holds
    it (by default the text itself): ``folded_root`` equals ``root`` only if it is unchanged.

    Rows with a NULL or repeated ``doc_id`` are leaves like others: NULL comes first, and ties
    stand in order of their digests.  Columns beside ``LEAF_FIELDS`` play no part.  An empty table
    gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "merkle_manifest")
    fields = {name: F.col(name) for name in LEAF_FIELDS}
    seen = fields if received is None else fields | {"text": received}
    leaves = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        leaf_digest(*fields.values()).alias("digest"),
        leaf_digest(*seen.values()).alias("seen"),
        F.monotonically_increasing_id().alias("stored_at"),  # spreads rows that are equal in all else
    )
    order = ["doc_id", "digest", "stored_at"]
    leaves = number_rows(scratch.save(leaves, "leaves"), order, scratch, "ordered", within=("tree",))
    leaves = scratch.save(leaves.withColumnRenamed("position", "place"), "placed")
    scratch.drop("leaves", "ordered")
    levels = build_trees(leaves.drop("stored_at"), scratch, "level", fanout)
    scratch.drop("placed")
    subroots = number_rows(tree_roots(levels), ["tree"], scratch, "subroots")
    top = build_trees(subroots.select(F.lit("").alias("tree"), F.col("position").alias("place"), "digest"), scratch, "top", fanout)

    upper = proofs(top, fanout).select(F.col("place").alias("position"), F.col("root").alias("top"), F.col("proof").alias("rest"))
    upper = scratch.save(subroots.join(upper, "position").select("tree", "top", "rest"), "upper")
    proof = F.concat("proof", "rest")
    hexed = lambda digest: F.lower(F.hex(digest))
    return proofs(levels, fanout).join(upper, "tree").select(
        "doc_id",
        hexed("digest").alias("leaf"),
        hexed("root").alias("subroot"),
        hexed("top").alias("root"),
        proof.alias("proof"),
        hexed(folded_root(F.col("seen"), proof)).alias("folded_root"),
    )
