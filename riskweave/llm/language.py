"""Language of a text as a mixture of learned languages.

Each language is a table of n-gram probabilities. A text is taken as a mixture: every n-gram
comes from one of the languages, in proportions that expectation-maximisation estimates. The
set of languages grows by one, in order of proportion, as long as the likelihood gains more
than a penalty per language, and the largest proportion names the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.tables import read_table

UNKNOWN = "und"
NGRAM = 4
#: Rows of a probability table; n-grams are hashed to them.
TABLE_BITS = 16
#: ASCII letters are folded to lower case, other ASCII bytes to a space; the rest are letters' bytes.
LETTER_BYTES = np.array([b | 32 if chr(b & 0x7F).isalpha() and b < 0x80 else b if b >= 0x80 else 32 for b in range(256)], dtype=np.uint8)


def ngram_codes(text: bytes) -> np.ndarray:
    """Table rows of the text's n-grams of bytes, runs of non-letters counting as one space."""
    folded = LETTER_BYTES[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    space = folded == 32
    folded = folded[~(space & np.concatenate(([False], space[:-1])))].astype(np.uint32)
    if len(folded) <= NGRAM:
        folded = np.concatenate((folded, np.full(NGRAM, 32, dtype=np.uint32)))
    codes = folded[: len(folded) - NGRAM + 1].copy()
    for k in range(1, NGRAM):
        codes = codes << np.uint32(8) | folded[k : len(folded) - NGRAM + 1 + k]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


@dataclass
class LanguageModel:
    """``probability`` has a row per hashed n-gram and a column per language."""

    languages: list[str]
    probability: np.ndarray

    def mixture(self, text: bytes, rounds: int = 12, penalty: float = 1.0) -> tuple[str, float]:
        """The main language of ``text`` and its share, 0 to 1."""
        p = self.probability[ngram_codes(text)]
        share = _em(p, rounds)
        order = np.argsort(-share, kind="stable")
        best_of_one = np.log(p).sum(axis=0)
        first = int(np.argmax(best_of_one))
        chosen, shares, score = [first], np.ones(1), float(best_of_one[first])
        cost = penalty * np.log(len(p) + 1)
        for language in order:
            if language == first:
                continue
            wider = [*chosen, int(language)]
            wider_share = _em(p[:, wider], rounds)
            wider_score = float(np.log(p[:, wider] @ wider_share).sum()) - cost * (len(wider) - 1)
            if wider_score <= score:
                break
            chosen, shares, score = wider, wider_share, wider_score
        top = int(np.argmax(shares))
        return self.languages[chosen[top]], float(min(1.0, shares[top]))


def _em(p: np.ndarray, rounds: int) -> np.ndarray:
    share = np.full(p.shape[1], 1.0 / p.shape[1], dtype=p.dtype)
    for _ in range(rounds):
        share = share * (p.T @ (1.0 / (p @ share))) / len(p)
    return share / share.sum()


def fit_languages(labelled: DataFrame, texts_per_language: int = 1000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``texts_per_language`` whole texts per language.

    The texts are chosen by a hash of themselves. ``lang`` and ``text`` must not be null.
    """
    by_hash = Window.partitionBy("lang").orderBy("_hash")
    keyed = labelled.select("lang", F.xxhash64("text").alias("_hash")).distinct()
    chosen = keyed.withColumn("_n", F.row_number().over(by_hash)).filter(F.col("_n") <= texts_per_language).drop("_n")
    # At most texts_per_language rows per language.
    sample = labelled.withColumn("_hash", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "_hash"]).select(
        "lang", "_hash", F.col("text").cast("binary").alias("text")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = counts.setdefault(lang, np.zeros(1 << TABLE_BITS, dtype=np.int64))
                total += np.bincount(ngram_codes(text), minlength=1 << TABLE_BITS)
        for lang, total in counts.items():
            rows = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "row": rows, "n": total[rows]})

    counted = sample.dropDuplicates(["lang", "_hash"]).drop("_hash").mapInPandas(count, "lang string, row int, n long")
    # One row per language and used table row.
    table = counted.groupBy("lang", "row").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    n = np.zeros((1 << TABLE_BITS, len(languages)))
    n[table["row"], table["lang"].map({lang: i for i, lang in enumerate(languages)})] = table["n"]
    n += 0.01 * n.sum(axis=0) / n.shape[0] + 1e-9
    return LanguageModel(languages, (n / n.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of the text) to ``docs``.

    A null text, one without any letter, or any text if no language was learned is ``und``
    with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        learned = shared.value
        return pd.DataFrame([learned.mixture(t) if t is not None and learned.languages else (UNKNOWN, 0.0) for t in texts], columns=["lang", "score"])

    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    # Marked so that a later filter on the prediction doesn't predict a second time.
    return docs.withColumn("_predicted", predict.asNondeterministic()(text)).select(
        *docs.columns, F.col("_predicted.lang").alias("lang_pred"), F.col("_predicted.score").alias("score")
    )


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, with ``lang`` filled in where it is null."""
    plain = [F.col(c) if c in ("text", "lang") else F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)]
    named = identify_languages(docs.select(*plain), model).filter(F.col("lang_pred") != UNKNOWN)
    named = named.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return named.select(*[F.col(c if c in ("text", "lang") else f"_{i}").alias(c) for i, c in enumerate(docs.columns)])


def is_held_out() -> Column:
    """A quarter of the documents, by id, never teaches the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    return fit_languages(docs.filter(~is_held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang"))


def language_report(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    Only ``text`` decides a prediction. Repeated rows stay repeated; an empty table gives an
    empty result.
    """
    model = learn_from_documents(docs)
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    return language_report(read_table(spark, source_dir, "documents", "doc_id", "text", "lang"))
