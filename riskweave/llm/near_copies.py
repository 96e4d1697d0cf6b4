"""Join documents whose sets of word 5-grams are alike (Jaccard similarity of 0.8 or more).

1. Equal texts are one text with several documents. Each text gets a MinHash signature, cut
   into bands. Two texts with the asked similarity agree in at least one band with the asked
   probability, which sets the number of bands.
2. Texts that meet in a band are linked to the first text of that band only. The components of
   these links are the groups within which similar texts can lie.
3. Within a group, all pairs are verified on the full sets of 5-grams. Large groups are dealt
   into blocks, and each pair of blocks is one small matrix problem. What leaves a task is a
   number of links per text and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.components import connected_components
from riskweave.llm.contamination import WORD_BYTES
from riskweave.llm.tables import read_table, stored
from riskweave.llm.word_hashes import mix, sequence_hashes, word_hashes

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9995
MOST_HASHES = 128
#: Limits of a block: texts and 5-grams.
BLOCK_TEXTS = 1024
BLOCK_NGRAMS = 1_000_000
#: 5-grams in more texts of a block than this are counted by matrix products, others by pairs.
COMMON = 24

_IS_WORD = np.array([b != 0x20 for b in WORD_BYTES])


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """The longest bands that still find a pair of ``similarity`` with probability ``recall``."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("no number of bands reaches this recall")
    return best


def ngrams(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's word 5-grams; a shorter text is one n-gram."""
    words = word_hashes(text.translate(WORD_BYTES), _IS_WORD)
    return np.unique(sequence_hashes(words, min(NGRAM, len(words)))) if len(words) else words


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature."""
    keys = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))[:, None]
    lowest = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(grams), 4096):
        part = grams[None, start : start + 4096]
        np.minimum(lowest, ((part ^ keys) * (keys | np.uint64(1))).min(axis=1), out=lowest)
    lowest = mix(lowest).reshape(bands, rows)
    out = np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        out = mix(out * np.uint64(31) + lowest[:, k])
    return out.view(np.int64)


def _shared_ngrams(grams: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each pair of texts shares."""
    n = len(grams)
    shared = np.zeros((n, n), dtype=np.float32)
    owner = np.repeat(np.arange(n), [len(g) for g in grams])
    every = np.concatenate(grams)
    order = np.argsort(every, kind="stable")
    owner, every = owner[order], every[order]
    starts = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
    counts = np.diff(np.append(starts, len(every)))
    for count in np.unique(counts[(counts > 1) & (counts <= COMMON)]):
        texts = owner[starts[counts == count][:, None] + np.arange(count)]
        i, j = np.triu_indices(count, 1)
        for k in range(0, len(texts), 65536):
            part = texts[k : k + 65536]
            shared += np.bincount((part[:, i] * n + part[:, j]).ravel(), minlength=n * n).reshape(n, n)
    shared += shared.T
    common = np.flatnonzero(counts > COMMON)
    for k in range(0, len(common), 4096):
        has = np.zeros((n, min(4096, len(common) - k)), dtype=np.float32)
        for column, c in enumerate(common[k : k + 4096]):
            has[owner[starts[c] : starts[c] + counts[c]], column] = 1
        shared += has @ has.T
    return shared


def _forest(linked: np.ndarray) -> np.ndarray:
    """For every text the first text of its component."""
    root = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while len(a):
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    return root


def _verify(similarity: float):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        grams = [np.frombuffer(g, dtype=np.uint64) for g in block["grams"]]
        size = np.array([len(g) for g in grams], dtype=np.float32)
        shared = _shared_ngrams(grams)
        linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-3
        np.fill_diagonal(linked, False)
        part = block["part"].to_numpy()
        if block["i"].iat[0] != block["j"].iat[0]:
            linked &= part[:, None] != part[None, :]
        text = block["t"].to_numpy()
        return pd.DataFrame({
            "t": text, "root": text[_forest(linked)], "texts": linked.sum(axis=1), "documents": linked @ block["copies"].to_numpy(),
        })

    return links


def _signed(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id, t, n, bands`` per document: text hash, number of n-grams, signature."""

    @F.pandas_udf("n long, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        grams = [ngrams(t) for t in texts]
        return pd.DataFrame({"n": [len(g) for g in grams], "bands": [band_hashes(g, bands, rows) if len(g) else [] for g in grams]})

    keyed = docs.select("doc_id", _text_hash().alias("t"), sign(_text().cast("binary")).alias("s"))
    return stored(keyed.select("doc_id", "t", "s.*"), "signatures")


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _text_hash() -> Column:
    return F.xxhash64(_text())


def _text_classes(docs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """``t, first_id, class_id, is_first, n_links, n_text_links`` per different text.

    ``is_first`` holds for the one text of the class that has the smallest ``doc_id``.
    """
    texts = signed.groupBy("t").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.max("n").alias("n"), F.first("bands").alias("bands")
    )
    texts = stored(texts, "texts")
    met = texts.select("t", F.posexplode("bands").alias("band", "h"))
    first = met.groupBy("band", "h").agg(F.min("t").alias("first"), F.max("t").alias("last")).filter("first < last")
    groups = connected_components(met.join(first, ["band", "h"]).select(F.col("t").alias("a"), F.col("first").alias("b")))

    links = _links(docs.select("doc_id", _text_hash().alias("t"), _text().cast("binary").alias("text")), texts, groups, similarity)
    classes = connected_components(links.select(F.col("t").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("t").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    joined = texts.select("t", "copies", "first_id").join(counted, "t", "left").join(classes.withColumnRenamed("node", "t"), "t", "left")
    joined = joined.withColumn("class", F.coalesce("component", "t"))
    firsts = joined.groupBy("class").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "t")).alias("first"))
    return joined.join(firsts, "class").select(
        "t", "first_id", F.col("first.first_id").alias("class_id"), (F.col("t") == F.col("first.t")).alias("is_first"),
        (F.col("copies") - 1 + F.coalesce("documents", F.lit(0))).alias("n_links"),
        F.coalesce("texts", F.lit(0)).cast("long").alias("n_text_links"),
    )


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Return ``doc_id, class_id, n_links, n_text_links`` for every row of ``docs``.

    Documents are linked if their texts are equal or their sets of word 5-grams have the asked
    Jaccard similarity; words are runs of letters, digits and non-ASCII characters, A-Z counting
    as a-z. ``n_links`` counts the other documents linked to this one, ``n_text_links`` the
    different texts among them. Linked documents, directly or through others, share a
    ``class_id``, the smallest ``doc_id`` of the class. A null text counts as empty. Texts
    without words are linked to equal texts only. Repeated rows are copies of each other, and
    an empty table gives an empty result.
    """
    signed = _signed(docs, *bands_and_rows(similarity, recall))
    classes = _text_classes(docs, signed, similarity)
    return signed.select("doc_id", "t").join(classes, "t").select("doc_id", "class_id", "n_links", "n_text_links")


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row of ``docs`` per class of near copies: the one with the smallest ``doc_id``."""
    classes = _text_classes(docs, _signed(docs, *bands_and_rows(similarity, recall)), similarity)
    firsts = stored(classes.filter("is_first").select("t", "first_id"), "first-documents")
    is_first = (_text_hash() == F.col("t")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    plain = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    return plain.join(firsts, is_first).dropDuplicates(["t"]).select("row.*")


def _links(docs: DataFrame, texts: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Links and a spanning forest of the texts in ``groups``: ``t, root, texts, documents``."""
    members = texts.join(groups.withColumnRenamed("node", "t"), "t").select("t", "first_id", "component", "copies", "n")
    parts = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n") / BLOCK_NGRAMS)).cast("int").alias("parts")
    )
    members = members.join(parts, "component").withColumn("part", F.pmod(F.hash("t"), "parts"))
    # The first document stands for all with its text, so a group of copies is not gathered.
    first = (F.col("d.t") == F.col("m.t")) & F.col("d.doc_id").eqNullSafe(F.col("m.first_id"))
    once = docs.alias("d").join(members.alias("m"), first).select("d.text", "m.*").dropDuplicates(["t"])

    @F.pandas_udf("binary")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t).tobytes() for t in texts])

    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    paired = once.select("t", "component", "copies", "part", "parts", grams("text").alias("grams")).select("*", others)
    blocks = paired.select(
        "t", "component", "copies", "part", "grams", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")
    )
    verified = blocks.groupBy("component", "i", "j").applyInPandas(
        _verify(similarity), "t long, root long, texts long, documents long"
    )
    return stored(verified, "links")


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_copies(read_table(spark, source_dir, "documents", "doc_id", "text"))
