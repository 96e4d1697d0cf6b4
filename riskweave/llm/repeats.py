"""Remove word sequences that occur more than once in the corpus.

A match of 35 words or more always shares an anchor: of every 20 successive 16-word runs the one
with the lowest hash is an anchor, and equal stretches of 35 words choose equal anchors.

1. Seed: each distinct text's anchors are counted. Those of two texts or more are seeds.
2. Extend: around its seeds, each text lists the hashes of the 35-word windows that chose them.
   A window found in two texts is a match; neighbouring ones form a maximal repeat.
3. Every word of a match is removed from every text that has it. Texts that occur as a whole in
   several documents, and matches within one text, need no seeds: they are found on the spot.

Anchors and windows are counted by grouping, so no pair of occurrences is ever formed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.llm.tables import read_table, stored
from riskweave.llm.word_hashes import sequence_hashes, word_hashes

WINDOW = 35
SEED = 16
#: Over so many groups the documents with one and the same text are spread.
SPREAD = 32
HASHES = T.ArrayType(T.LongType())
REPORT = [
    T.StructField("n_words", T.LongType()), T.StructField("removed", T.ArrayType(T.IntegerType())), T.StructField("kept_sha256", T.StringType()),
]


def _chosen_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor hash that each window chooses."""
    seeds = sequence_hashes(words, SEED)
    return np.lib.stride_tricks.sliding_window_view(seeds, WINDOW - SEED + 1).min(axis=1)


def _report(text: bytes, words: np.ndarray, windows: np.ndarray, matched: np.ndarray) -> tuple[int, list[int], str]:
    """Number of words, removed runs (start, end, ...) and digest of what is kept."""
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    if len(windows):
        _, where, count = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero((count[where] > 1) | np.isin(windows, matched))
        steps[starts] += 1
        steps[starts + WINDOW] -= 1
    covered = np.cumsum(steps) > 0
    kept = b" ".join([w for w, gone in zip(text.split(), covered.tolist()) if not gone])
    runs = np.flatnonzero(np.diff(np.concatenate(([False], covered)).astype(np.int8)))
    return len(words), runs.tolist(), hashlib.sha256(kept).hexdigest()


@F.pandas_udf(T.StructType([*REPORT, T.StructField("anchors", HASHES)]))
def _seed(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = word_hashes(text)
        long_enough = len(words) >= WINDOW
        anchors = np.unique(_chosen_anchors(words)) if long_enough else words[:0]
        rows.append((*_report(text, words, sequence_hashes(words, WINDOW), words[:0]), anchors.view(np.int64)))
    return pd.DataFrame(rows, columns=["n_words", "removed", "kept_sha256", "anchors"])


@F.pandas_udf(HASHES)
def _extend(texts: pd.Series, seeds: pd.Series) -> pd.Series:
    found = []
    for text, shared in zip(texts, seeds):
        words = word_hashes(text)
        near_seed = np.isin(_chosen_anchors(words), np.asarray(shared, dtype=np.int64).view(np.uint64))
        found.append(np.unique(sequence_hashes(words, WINDOW)[near_seed]).view(np.int64))
    return pd.Series(found)


@F.pandas_udf(T.StructType(REPORT))
def _remove(texts: pd.Series, matches: pd.Series) -> pd.DataFrame:
    rows = []
    for text, matched in zip(texts, matches):
        words = word_hashes(text)
        rows.append(_report(text, words, sequence_hashes(words, WINDOW), np.asarray(matched, dtype=np.int64).view(np.uint64)))
    return pd.DataFrame(rows, columns=["n_words", "removed", "kept_sha256"])


def _in_several_texts(lists: DataFrame, column: str) -> DataFrame:
    """For each text ``t`` the values of its array ``column`` that other texts have as well."""
    each = lists.select("t", F.explode(column).alias("value"))
    shared = each.groupBy("value").agg(F.min("t").alias("first"), F.max("t").alias("last")).filter("first < last").select("value")
    return each.join(shared, "value").groupBy("t").agg(F.collect_set("value").alias(f"shared_{column}"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_words, removed, kept_sha256`` for every row of ``docs``.

    Words are runs of characters other than spaces and line, tab and page breaks. ``removed``
    lists word positions (start, end, start, end, ...; ends exclusive) that lie in a window of
    35 words whose sequence also starts elsewhere, in this or another document.
    ``kept_sha256`` is the digest of the other words, joined by one space. A null text has no
    words; repeated rows repeat each other; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("t"), text.cast("binary").alias("text"))
    seeded = stored(keyed.select("doc_id", "t", _seed("text").alias("s")).select("doc_id", "t", "s.*"), "repeat-seeds")

    shared_anchors = _in_several_texts(seeded, "anchors")
    # The first document stands for all with its text, so a group of copies is not gathered.
    texts = seeded.groupBy("t").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    first = (F.col("d.t") == F.col("s.t")) & F.col("d.doc_id").eqNullSafe(F.col("s.first_id"))
    around = keyed.alias("d").join(texts.join(shared_anchors, "t").alias("s"), first).select("s.*", "d.text").dropDuplicates(["t"])
    found = around.select("t", "first_id", "copies", "text", _extend("text", "shared_anchors").alias("windows"))
    windows = stored(found, "repeat-windows")

    def spread(doc_id: str) -> Column:
        return F.pmod(F.hash(doc_id), F.lit(SPREAD)).alias("part")

    # A long text that has copies goes as a whole, so only single texts need their matches.
    matched = windows.filter("copies = 1").join(_in_several_texts(windows, "windows"), "t")
    changed = matched.select("t", spread("first_id"), _remove("text", "shared_windows").alias("c"))
    copied = texts.filter("copies > 1").select("t", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    results = changed.select("t", "part", F.lit(False).alias("copied"), "c.removed", "c.kept_sha256").unionByName(
        copied.withColumn("copied", F.lit(True)), allowMissingColumns=True
    )
    joined = seeded.select("*", spread("doc_id")).alias("s").join(results.alias("r"), ["t", "part"], "left")
    goes = F.coalesce("r.copied", F.lit(False)) & (F.col("s.n_words") >= WINDOW)
    everything = F.array(F.lit(0), F.col("s.n_words").cast("int"))
    return joined.select(
        "doc_id", "s.n_words",
        F.when(goes, everything).otherwise(F.coalesce("r.removed", "s.removed")).alias("removed"),
        F.when(goes, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("r.kept_sha256", "s.kept_sha256")).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses when repeated passages are removed."""
    found = find_repeats(read_table(spark, source_dir, "documents", "doc_id", "text"))
    signed = F.transform("removed", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    n_removed = F.aggregate(signed, F.lit(0), lambda total, x: total + x)
    return found.select("doc_id", "n_words", n_removed.cast("long").alias("n_removed"), "kept_sha256")
