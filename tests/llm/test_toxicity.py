"""Restored spelling, held-out accuracy, disguised words and odd rows.

The insults and their misspellings are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from riskweave.llm.spelling import learn_spelling
from riskweave.llm.tables import read_table
from riskweave.llm.toxicity import document_toxicity, examples_of, fit_toxicity, score_toxicity, toxicity_report

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def speller(spark, sf001):
    return learn_spelling(read_table(spark, sf001, "documents"))


@pytest.mark.parametrize(
    "written, meant",
    [("m0r0n", "moron"), ("i d i o t", "idiot"), ("s.t.u.p.i.d", "stupid"), ("stuuupid", "stupid"), ("tr@sh", "trash"), ("C L O W N", "clown"), ("Idiooooot!!!", "idiot")],
)
def test_restored_words(speller, written, meant):
    assert meant in speller.words(f"and the {written} of it")


def test_plain_words_stay(speller):
    assert speller.words("The book, 12 bottles -- and ünder 3 trees!") == {"the", "book", "bottles", "and", "ünder", "trees"}
    assert speller.words("") == set() and speller.words("\n 12 ... !!!") == set()


def test_held_out_accuracy(spark, sf001):
    scored = document_toxicity(spark, sf001).join(read_table(spark, sf001, "labels", "doc_id", "toxic"), "doc_id").filter("held_out")
    found = scored.groupBy("toxic").agg(F.avg("predicted").alias("share"), F.count("*").alias("n"))
    share = {r.toxic: r.share for r in found.collect()}
    assert share[0] <= 0.02 and share[1] >= 0.6


def test_disguised_like_plain(spark, sf001, speller):
    model = fit_toxicity(examples_of(read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")), speller)
    texts = ["and the moron of this stupid trash", "and the m0r0n of this s t u p i d tr@sh", "and the man of this large house", "", None]
    rows = score_toxicity(spark.createDataFrame(list(enumerate(texts)), SCHEMA), speller, model).orderBy("doc_id").collect()
    plain, disguised, clean, empty, missing = [r._toxicity for r in rows]
    assert plain > 0.5 and disguised > 0.5 and clean < 0.2 and empty == missing < 0.2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, None), (2, ""), (3, "x" * 100_000)], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    rows = toxicity_report(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert [r.predicted for r in toxicity_report(docs, labels.limit(0)).collect()] == [0] * 5
    assert toxicity_report(docs.limit(0), labels).count() == 0
