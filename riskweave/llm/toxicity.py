"""Toxicity of texts, also of texts that disguise their words.

Misspelt words are first restored (see ``spelling``). A text is then scored by the different
words it holds. Which words tell toxic texts from others comes from labelled examples: those
that are far more frequent in one kind than chance allows. A logistic regression weighs them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.numbering import first_of_each
from riskweave.llm.spelling import Speller, learn_spelling
from riskweave.llm.tables import read_table, stored

#: A word counts as telling if its likelihood ratio statistic reaches this: a chance below one in a million.
LEAST_EVIDENCE = 25.0


@dataclass
class ToxicityModel:
    """``weights`` of telling words, each counted once per text, as log-odds."""

    weights: dict[str, float]
    intercept: float

    def score(self, words: set[str]) -> float:
        log_odds = self.intercept + sum(self.weights[w] for w in words.intersection(self.weights))
        return 1.0 / (1.0 + math.exp(-max(-500.0, min(500.0, log_odds))))


def _evidence(both: Sequence[Column]) -> Column:
    """Likelihood ratio statistic of a 2 x 2 table: with and without the word, toxic and not."""
    in_toxic, in_clean, toxic, clean = both

    def term(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    texts, having = toxic + clean, in_toxic + in_clean
    return 2 * (
        term(in_toxic, toxic * having / texts) + term(in_clean, clean * having / texts)
        + term(toxic - in_toxic, toxic * (texts - having) / texts) + term(clean - in_clean, clean * (texts - having) / texts)
    )


def fit_toxicity(labelled: DataFrame, speller: Speller, most_words: int = 2000) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1), neither of them null.

    At most ``most_words`` words get a weight. Without examples of both kinds, or without a
    telling word, the score is the share of toxic examples, or 0 without any.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(speller)

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(shared.value.words(text)) for text in texts])

    examples = stored(labelled.select(F.col("toxic").cast("double").alias("label"), words("text").alias("words")), "toxicity-examples")
    toxic, texts = examples.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    share = (toxic + 0.5) / (texts + 1) if texts else 0.0
    constant = ToxicityModel({}, math.log(share / (1 - share)) if texts else -500.0)
    if not 0 < toxic < texts:
        return constant
    by_word = examples.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("label").alias("in_toxic"), F.sum(1 - F.col("label")).alias("in_clean")
    )
    evidence = _evidence([F.col("in_toxic"), F.col("in_clean"), F.lit(toxic), F.lit(texts - toxic)])
    telling = by_word.select("word", evidence.alias("evidence")).filter(F.col("evidence") >= LEAST_EVIDENCE)
    # At most ``most_words`` rows.
    chosen = [r.word for r in telling.orderBy(F.desc("evidence"), "word").limit(most_words).collect()]
    if not chosen:
        return constant
    vectors = CountVectorizerModel.from_vocabulary(chosen, inputCol="words", outputCol="features", minTF=1.0)
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors.setBinary(True).transform(examples))
    return ToxicityModel(dict(zip(chosen, fitted.coefficients.toArray().tolist())), float(fitted.intercept))


def score_toxicity(docs: DataFrame, speller: Speller, model: ToxicityModel) -> DataFrame:
    """Add ``_toxicity``, 0 to 1, to ``docs``; a null text is scored like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast((speller, model))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        restore, learned = shared.value
        return pd.Series([learned.score(restore.words(text)) for text in texts], dtype=float)

    return docs.withColumn("_toxicity", score(F.coalesce("text", F.lit(""))))


def is_held_out() -> Column:
    """A fifth of the documents, by id, never teaches the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def examples_of(docs: DataFrame, labels: DataFrame, most_per_label: int = 50_000) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents that aren't held out.

    At most ``most_per_label`` labels of each value are used, chosen by a hash of the document's
    id. Null ids, labels and texts teach nothing.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out()).select("doc_id", "toxic")
    chosen = first_of_each(usable, "toxic", [F.xxhash64("doc_id"), "doc_id"], most_per_label, "_n").drop("_n")
    # At most twice ``most_per_label`` rows.
    return docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Only ``text`` decides a score. Repeated rows stay repeated, null and empty texts are scored
    as texts without words, other columns are ignored and an empty table gives an empty result.
    """
    speller = learn_spelling(docs)
    model = fit_toxicity(examples_of(docs, labels), speller)
    scored = score_toxicity(docs.select("doc_id", "text"), speller, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), F.col("_toxicity").alias("score"), (F.col("_toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    return toxicity_report(read_table(spark, source_dir, "documents", "doc_id", "text"), read_table(spark, source_dir, "labels", "doc_id", "toxic"))
