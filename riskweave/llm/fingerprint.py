"""Fingerprints of texts that do not depend on the order of their paragraphs.

Every paragraph (line) is hashed to a wide vector of numbers, and the fingerprint of a text is
the sum of its paragraphs' vectors. So the fingerprint of a text with a paragraph inserted or
deleted is the old one plus or minus that paragraph's vector, and two texts with the same
paragraphs in any order have the same fingerprint.

The vector has two parts:

* four numbers modulo 2**32 from two 64-bit hashes of the whole paragraph. They tell unequal
  paragraphs apart;
* for each of 64 bits, in how many hashes of the paragraph's neighbouring word pairs the bit
  is set, and the number of pairs. For unequal pairs the bits are independent coins, so the
  centred counts of two texts correlate as much as the texts share word pairs.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.tables import read_table, stored

BITS = 64
#: Bits j and j + 32 of a hash, which one sum of longs counts side by side.
TWO_BITS = (1 << 32) + 1
LOW_HALF = (1 << 32) - 1
IDENTITY = ["identity_0", "identity_1", "identity_2", "identity_3"]


def text_vectors(texts: DataFrame, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by its ``fingerprint`` vector, an array of longs.

    The other columns have to identify a row. Null counts as empty, which is one empty
    paragraph.
    """
    keys = [c for c in texts.columns if c != text]
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("_paragraph"))
    words = paragraphs.withColumn("_words", F.split("_paragraph", " "))
    pair_hashes = F.transform("_words", lambda w, i: F.xxhash64(w, F.get(F.col("_words"), i + 1)))
    pairs = words.select(
        *keys, F.xxhash64("_paragraph").alias("_a"), F.xxhash64("_paragraph", F.lit(1)).alias("_b"),
        F.posexplode(pair_hashes).alias("_i", "_h"),
    )
    first = F.col("_i") == 0

    def identity(part: Column) -> Column:
        return F.sum(F.when(first, part).otherwise(0)).bitwiseAND(LOW_HALF)

    sums = pairs.groupBy(*keys).agg(
        identity(F.col("_a").bitwiseAND(LOW_HALF)).alias("identity_0"),
        identity(F.shiftrightunsigned("_a", 32)).alias("identity_1"),
        identity(F.col("_b").bitwiseAND(LOW_HALF)).alias("identity_2"),
        identity(F.shiftrightunsigned("_b", 32)).alias("identity_3"),
        F.count(F.lit(1)).alias("_pairs"),
        *[F.sum(F.shiftrightunsigned("_h", j).bitwiseAND(TWO_BITS)).alias(f"_s{j}") for j in range(BITS // 2)],
    )
    low = [F.col(f"_s{j}").bitwiseAND(LOW_HALF) for j in range(BITS // 2)]
    high = [F.shiftrightunsigned(f"_s{j}", 32) for j in range(BITS // 2)]
    return sums.select(*keys, F.array(*IDENTITY, "_pairs", *low, *high).alias("fingerprint"))


def as_text(vector: Column) -> Column:
    return F.concat_ws("-", F.transform(vector, lambda x: F.lower(F.hex(x))))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing shared) to 1 (equal fingerprints): correlation of the centred bit counts."""
    offset = len(IDENTITY)

    def centred(v: Column) -> Column:
        return F.transform(F.slice(v, offset + 2, BITS), lambda c: (2 * c - F.get(v, F.lit(offset))).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    x, y = centred(a), centred(b)
    scale = F.sqrt(dot(x, x) * dot(y, y))
    near = F.when(scale > 0, dot(x, y) / scale).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(near, F.lit(0.0)), F.lit(1.0)))


def with_next_text(docs: DataFrame, ranges: int) -> DataFrame:
    """Add ``place`` (1, 2, ... by descending ``doc_id``) and ``next_text``, the text that follows.

    The documents are dealt into ranges of ``doc_id`` with about equal numbers of rows, which
    are ordered one by one. Between ranges, only the first text of each is passed on.
    """
    steps = [i / ranges for i in range(1, ranges)]
    edges = sorted({float(e) for e in docs.approxQuantile("doc_id", steps, 0.2 / ranges)}) if steps else []
    splits = [float("-inf"), *(edges or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_id", outputCol="_split", handleInvalid="keep").transform(
        docs.withColumn("_id", F.col("doc_id").cast("double"))
    )
    last_range = F.lit(len(splits))  # documents without an id come last
    ranged = ranged.withColumn("_range", F.when(F.col("doc_id").isNull(), last_range).otherwise(len(splits) - 1 - F.col("_split")).cast("int"))
    ranged = ranged.drop("_id", "_split")

    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    # One row per range, so these windows stay small.
    by_range, everything = Window.orderBy("_range"), Window.partitionBy(F.lit(1))
    before = by_range.rowsBetween(Window.unboundedPreceding, -1)
    found = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.max("doc_id").alias("_first_id"))
    found = found.withColumns({
        "_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)),
        "_previous": F.coalesce(F.lag("_range").over(by_range), F.max("_range").over(everything)),
    })
    firsts = ranged.join(
        F.broadcast(found.select(F.col("_range").alias("_r"), "_first_id", "_previous")),
        (F.col("_range") == F.col("_r")) & F.col("doc_id").eqNullSafe(F.col("_first_id")),
    )
    firsts = firsts.groupBy("_previous").agg(F.min("text").alias("_first_text"))

    within = Window.partitionBy("_range").orderBy(*order)
    placed = ranged.withColumns({"_n": F.row_number().over(within), "_lead": F.lead("text").over(within)})
    placed = placed.join(F.broadcast(found.select("_range", "_rows", "_before")), "_range")
    placed = placed.join(firsts, (F.col("_range") == F.col("_previous")), "left")
    return placed.select(
        *docs.columns,
        (F.col("_before") + F.col("_n")).alias("place"),
        F.when(F.col("_n") == F.col("_rows"), F.col("_first_text")).otherwise(F.col("_lead")).alias("next_text"),
    )


def fingerprint_edits(docs: DataFrame, documents_per_range: int = 5_000) -> DataFrame:
    """Fingerprint every text, and the text with its second half replaced.

    The last ``floor(n_chars / 2)`` characters of a text give way to as many characters from
    the start of the next document's text (all of it if it is shorter), in descending order of
    ``doc_id``; the first document follows the last. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next`` for each row of
    ``docs``. A null text counts as empty; documents without an id come last; among equal ids
    the texts are in order. Columns other than ``doc_id`` and ``text`` are ignored. An empty
    table gives an empty result. About ``documents_per_range`` texts are ordered in one task.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), n_chars - half)
    edited = F.concat(kept, F.substring(F.col("next_text"), F.lit(1), half))
    ranges = -(-texts.count() // documents_per_range)
    pairs = with_next_text(texts, ranges).select("place", "doc_id", n_chars.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    versions = F.array(
        F.struct(F.lit(0).alias("version"), F.col("text")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"))
    )
    both = pairs.select("place", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.inline(versions))
    vectors = stored(text_vectors(both), "fingerprints")

    own = vectors.filter("version = 0").select("place", "doc_id", "n_chars", F.col("fingerprint").alias("own"))
    changed = vectors.filter("version = 1").select("place", "edited_sha256", F.col("fingerprint").alias("changed"))
    # The document that follows the one at this place; the first follows the last.
    last = own.agg(F.max("place").alias("_last"))
    follows = F.when(F.col("place") == 1, F.col("_last")).otherwise(F.col("place") - 1)
    following = own.join(F.broadcast(last)).select(follows.alias("place"), F.col("own").alias("following"))
    return own.join(changed, "place").join(following, "place").select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how near they are."""
    return fingerprint_edits(read_table(spark, source_dir, "documents", "doc_id", "text"))
