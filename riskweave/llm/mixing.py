"""Mix documents so that each source meets its target share of all words.

Targets: the sources, in code-point order of their names with the null source last, weigh 5,
2, 1, 5, 2, 1, ... and share the size of the whole corpus by weight. No source may give more
than three times what it has; what is cut is shared again among the others by weight.

Sampling is systematic. Every document of a source expects ``target / source size`` copies.
The expected copies are summed up over the documents of the source in a fixed order, one
random offset per source is added, and a document is taken once for each whole number that
the sum crosses. The order goes by size, so every size of document is taken in proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.tables import read_table, stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Expected copies are summed as whole numbers of 1 / COPY, so that reruns agree exactly.
COPY = 1 << 24
#: The documents of one source and size band are numbered in so many separate groups.
GROUPS = 64


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per source: ``source, source_size, target``, from rows of ``source, size``.

    The targets are ``min(most_copies * source_size, level * weight)``, with the one level at
    which they add up to the whole corpus. In the order in which sources reach their limit as the
    level rises, each source's ``own_level`` supposes that exactly the earlier ones are at
    their limit; the highest that keeps the source's own limit is the level. The windows run
    over one row per source, not over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limited = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_copies))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    share = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = share / F.sum("weight").over(rest)
    levels = limited.withColumn("own_level", level)
    fits = F.when(F.col("own_level") * F.col("weight") <= F.col("limit"), F.col("own_level"))
    return levels.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size",
        F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def copies_to_take(sized: DataFrame, targets: DataFrame, seed: int = 11) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with ``doc_id, source, size, text_hash``.

    The hash of the text orders documents with a null id or with one and the same.
    """
    same_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    docs = sized.alias("d").join(targets.alias("t"), same_source, "left").select("d.*", "t.source_size", "t.target")
    per_document = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    docs = docs.withColumns({
        "_expected": F.least(F.round(per_document * COPY).cast("long"), F.lit(MOST_COPIES * COPY)),
        "_band": F.floor(F.log2(F.col("size") + 1) * 4).cast("int"),
        "_order": F.xxhash64("doc_id", "text_hash", F.lit(seed)),
    }).withColumn("_group", F.pmod("_order", F.lit(GROUPS)).cast("int"))

    # Running sums per (source, band, group), on top of the totals of all earlier groups.
    group = ["source", "_band", "_group"]
    earlier = Window.partitionBy("source").orderBy("_band", "_group").rowsBetween(Window.unboundedPreceding, -1)
    totals = docs.groupBy(*group).agg(F.sum("_expected").alias("_total"))
    starts = totals.select(*group, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    same_group = (
        F.col("d.source").eqNullSafe(F.col("s.source"))
        & (F.col("d._band") == F.col("s._band")) & (F.col("d._group") == F.col("s._group"))
    )
    up_to_here = Window.partitionBy(*group).orderBy("_order", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed + 1)), F.lit(COPY))
    end = offset + F.col("_start") + F.sum("_expected").over(up_to_here)
    placed = docs.alias("d").join(starts.alias("s"), same_group).select("d.*", "s._start").withColumn("_end", end)
    crossed = F.floor(F.col("_end") / COPY) - F.floor((F.col("_end") - F.col("_expected")) / COPY)
    return placed.withColumn("copies", crossed.cast("long")).drop("_expected", "_order", "_start", "_end", "_band", "_group")


def _sizes(docs: DataFrame, *others: Column) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_hash"), *others), "document-sizes")


def mix_sources(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies, taken`` for every document.

    ``size`` counts the words of ``text`` (null: 0) and ``taken`` is ``copies * size``. A
    document without words is taken like any other of its source, at no cost; if the whole
    source has no words, it is not taken. Repeated rows count and are taken separately. Other
    columns are ignored, and an empty table gives an empty result.
    """
    sized = _sizes(docs)
    taken = copies_to_take(sized, stored(source_targets(sized), "source-targets"))
    return taken.withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document with ``copies`` of 1 or more once per copy.

    Returns the columns of ``docs`` and ``copy`` (1, 2, ...), which makes the repeats distinct;
    if ``docs`` has a column of that name, the new one is ``copy_``, and so on.
    Documents with a null ``doc_id`` or one and the same are told apart by a row key.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "documents-to-mix")
    sized = _sizes(keyed, F.col("_row"))
    copies = copies_to_take(sized, stored(source_targets(sized), "source-targets"))
    taken = keyed.join(copies.filter(F.col("copies") > 0).select("_row", F.col("copies").alias("_copies")), "_row")
    name = "copy"
    while name in docs.columns:
        name += "_"
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias(name))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mixed = mix_sources(read_table(spark, source_dir, "documents", "doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
