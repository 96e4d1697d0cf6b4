"""Stupid-backoff language-model scores of documents, from counts over the whole corpus.

The probability of a word after another is the share of the pair among the first word's
occurrences. A pair seen only once says nothing about other text, so there the score backs off
to a fixed fraction of the word's own share of the corpus.

Documents are dealt into blocks of text. Every block sends each of its different words and
pairs once, with its count, to the count table, which is partitioned by hash. The table joins
the counts of all blocks and answers each block, which sums the logarithms per document. So
a word in every document costs one entry a block, not one an occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.llm.tables import read_table, stored
from riskweave.llm.word_hashes import BASE, mix, word_hashes

BACKOFF = 0.4
LEAST_COUNT = 2
BLOCK_CHARS = 16_000_000


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, then of all pairs; words per text; which words follow another."""
    hashed = [word_hashes(t) for t in texts.to_pylist()]
    lengths = np.array([len(h) for h in hashed])
    words = np.concatenate(hashed)
    follows = np.ones(len(words), dtype=bool)
    follows[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    second = np.flatnonzero(follows)
    return np.concatenate((words, mix(words[second - 1] * np.uint64(BASE) + words[second]))), lengths, follows


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), values)


def _count_block(parts: int):
    def count(block: pa.Table) -> pa.Table:
        grams, counts = np.unique(_grams(block["text"])[0], return_counts=True)
        part, sizes = np.unique((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), return_counts=True)
        ends = np.cumsum(sizes)
        return pa.table({
            "block": pa.array(np.full(len(part), block["block"][0].as_py(), dtype=np.int64)), "part": part.astype(np.int64),
            "grams": _lists(grams.view(np.int64), ends), "counts": _lists(counts, ends),
        })

    return count


def _total(part: pa.Table) -> pa.Table:
    """Replace each block's counts by those of the corpus, in the order of its grams."""
    part = part.combine_chunks()
    grams, counts = (np.concatenate([c.flatten().to_numpy() for c in part[name].chunks]) for name in ("grams", "counts"))
    different, where = np.unique(grams, return_inverse=True)
    totals = np.zeros(len(different), dtype=np.int64)
    np.add.at(totals, where, counts)
    ends = np.cumsum([len(g) for g in part["grams"]])
    return pa.table({"block": part["block"], "part": part["part"], "totals": _lists(totals[where], ends)})


def _score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    grams, lengths, follows = _grams(block["text"])
    answers = answers.sort_by("part")
    totals = np.concatenate([grams[:0].view(np.int64), *[c.flatten().to_numpy() for c in answers["totals"].chunks]])
    n = totals[np.unique(grams, return_inverse=True)[1]]
    single, together = n[: len(follows)], np.zeros(len(follows), dtype=np.int64)
    together[follows] = n[len(follows) :]
    seen = together >= LEAST_COUNT
    logs = np.log10(np.where(follows, BACKOFF, 1.0) * single)
    at = np.flatnonzero(seen)
    logs[at] = np.log10(together[at] / single[at - 1])
    text = np.repeat(np.arange(len(lengths)), lengths)
    return pa.table({
        "doc_id": block["doc_id"], "n_words": lengths.astype(np.int64),
        "logs": np.bincount(text, logs, len(lengths)).astype(float), "alone": np.bincount(text[~seen], minlength=len(lengths)),
    })


def backoff_scores(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return ``doc_id, n_words, log10_score, log10_per_word`` for every row of ``docs``.

    Words are runs of characters other than spaces and line, tab and page breaks. All rows are
    counted, repeated ones too. A text without words (or null) has score 0 and no score per
    word. Columns other than ``doc_id`` and ``text`` are ignored; an empty table gives an empty
    result. A task holds about ``block_chars`` characters of text, or one longer document.
    """
    text = F.coalesce("text", F.lit(""))
    n_chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = n_chars // block_chars + 1
    blocks = docs.select(F.pmod(F.xxhash64("doc_id", text), F.lit(n_blocks)).alias("block"), "doc_id", text.cast("binary").alias("text"))

    sent = blocks.groupBy("block").applyInArrow(_count_block(n_blocks), "block long, part long, grams array<long>, counts array<long>")
    answers = sent.groupBy("part").applyInArrow(_total, "block long, part long, totals array<long>")
    result = T.StructType([
        docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("logs", T.DoubleType()), T.StructField("alone", T.LongType()),
    ])
    scored = stored(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score_block, result), "backoff")

    # Words that were scored on their own are shares of all words.
    corpus = scored.agg(F.sum("n_words").alias("corpus"))
    score = F.when(F.col("n_words") > 0, F.col("logs") - F.col("alone") * F.log10("corpus"))
    return scored.join(F.broadcast(corpus)).select(
        "doc_id", "n_words", F.coalesce(score, F.lit(0.0)).alias("log10_score"), (score / F.col("n_words")).alias("log10_per_word"),
    )


def document_backoff_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return backoff_scores(read_table(spark, source_dir, "documents", "doc_id", "text"))
