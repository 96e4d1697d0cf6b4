"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every row.

Each row is hashed to a leaf. The leaves of a group (here a source) lie in the order of their
keys; every few consecutive ones are hashed to a parent, and so on up to the group's root. The
groups' roots are the leaves of one more tree. Whoever knows the last root can check a single
row with the digests beside its way up, and needs none of the other rows.

A level finds the siblings of its nodes by joining it to itself on computed positions. The first
node of each run then emits the parent. Only digests are shuffled, never the rows' contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.numbering import numbered
from riskweave.llm.tables import read_table, stored

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' bytes in a row, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row. Lengths before the values keep neighbouring fields apart; null is ``-``."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[framed(f) for f in fields])


def _runs(nodes: DataFrame, arity: int) -> DataFrame:
    """Parents of one level's nodes: ``tree, at, nodes, digests, digest``.

    ``nodes`` counts the tree's nodes on its level and ``at`` is the place among them.
    """
    place = F.col("at") % arity
    runs = nodes.filter(place == 0).withColumnRenamed("digest", "d0")
    for slot in range(1, arity):
        sibling = nodes.filter(place == slot).select("tree", (F.col("at") - slot).alias("at"), F.col("digest").alias(f"d{slot}"))
        runs = runs.join(sibling, ["tree", "at"], "left")
    digests = F.array_compact(F.array(*[f"d{slot}" for slot in range(arity)]))
    return runs.select(
        "tree", F.floor(F.col("at") / arity).alias("at"), F.ceil(F.col("nodes") / arity).alias("nodes"),
        digests.alias("digests"), F.sha2(F.array_join(digests, ""), 256).alias("digest"),
    )


def _beside(child: DataFrame, above: DataFrame | None, arity: int) -> DataFrame:
    """Add ``path`` to nodes: per level up to the root, the digests before and after the way up."""
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    if above is None:
        return child.withColumn("path", nothing)
    parents = above.select("tree", F.col("at").alias("_parent"), F.col("digests").alias("_digests"), F.col("path").alias("_path"))
    slot = (F.col("at") % arity).cast("int")
    here = F.struct(
        F.array_join(F.slice("_digests", F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice("_digests", slot + 2, F.lit(arity)), "").alias("after"),
    )
    joined = child.withColumn("_parent", F.floor(F.col("at") / arity)).join(parents, ["tree", "_parent"], "left")
    path = F.when(F.col("_digests").isNull(), nothing).otherwise(F.concat(F.array(here), F.col("_path")))
    return joined.withColumn("path", path).drop("_parent", "_digests", "_path")


def with_paths(leaves: DataFrame, arity: int = ARITY) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``tree, at, nodes, digest``: the leaves with ``path``, and ``tree, root``."""
    level = leaves.select("tree", "at", "nodes", "digest")
    roots = level.filter("nodes = 1").select("tree", F.col("digest").alias("root"))
    levels = []
    largest = leaves.agg(F.max("nodes")).first()[0] or 0
    while largest > 1:
        level = stored(_runs(level.filter("nodes > 1"), arity), "manifest-level")
        levels.append(level)
        roots = roots.unionAll(level.filter("nodes = 1").select("tree", F.col("digest").alias("root")))
        largest = -(-largest // arity)
    above = None
    for level in reversed(levels):
        above = _beside(level, above, arity)
    return _beside(leaves, above, arity), roots


def with_proofs(rows: DataFrame, group: str, key: str, arity: int = ARITY) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with a ``leaf`` digest.

    Leaves of one ``group`` lie in the order of ``key``, and groups in byte order, nulls first.
    Rows with equal keys are ordered by their leaves, and equal rows are separate leaves.
    """
    placed = stored(numbered(rows, [group, key, "leaf"], [group], "at"), "manifest-leaves")
    groups = numbered(placed.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("nodes")), ["_group"], name="tree")
    leaves = placed.join(stored(groups, "manifest-groups"), F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    leaves = stored(leaves.withColumnRenamed("leaf", "digest"), "manifest-placed")
    inside, subroots = with_paths(leaves, arity)

    subroots = stored(subroots, "manifest-subroots")
    n_groups = subroots.count()
    top, root = with_paths(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(n_groups).alias("nodes"), F.col("root").alias("digest")), arity)
    # One row: the digest of everything.
    root_digest = [r.root for r in root.take(1)]
    above = stored(top.select(F.col("at").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("_above")), "manifest-top")
    return inside.join(above, "tree").select(
        *[F.col("digest").alias("leaf") if c == "leaf" else F.col(c) for c in rows.columns],
        "subroot", F.lit(root_digest[0] if root_digest else None).cast("string").alias("root"), F.concat("path", "_above").alias("path"),
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to, given the digests beside its way up."""
    return F.aggregate(path, leaf, lambda below, beside: digest(beside["before"], below, beside["after"]))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on the way up."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def check_received(docs: DataFrame, received_text: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy against it.

    ``received_text`` gives the text that arrived for a row. Returns ``doc_id, leaf, subroot,
    root, proof_sha256, folded_root, verified``: ``folded_root`` follows from the received row and
    the manifest's siblings, and ``verified`` tells whether it is the root. Any column may be null.
    Repeated rows are leaves of their own; an empty table gives an empty result; columns other
    than ``FIELDS`` are ignored.
    """
    received = [received_text if name == "text" else F.col(name) for name in FIELDS]
    leaves = docs.select("doc_id", "source", leaf_digest([F.col(name) for name in FIELDS]).alias("leaf"), leaf_digest(received).alias("_received"))
    proven = with_proofs(leaves, "source", "doc_id").withColumn("folded_root", folded(F.col("_received"), F.col("path")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def without_line_breaks() -> Column:
    """The text as a careless copy would deliver it: half of the rows, by id, lose their line breaks."""
    hit = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    return F.when(hit, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of all documents, and a check that finds copies without their line breaks."""
    return check_received(read_table(spark, source_dir, "documents", *FIELDS), without_line_breaks())
