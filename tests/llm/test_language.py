"""Language identification: held-out accuracy, mixtures and odd texts."""

from pyspark.sql import functions as F

from riskweave.llm.language import document_languages, identify_languages, language_report, learn_from_documents
from riskweave.llm.tables import read_table


def test_held_out_accuracy(spark, sf001):
    predicted = document_languages(spark, sf001).join(read_table(spark, sf001, "documents", "doc_id", "lang"), "doc_id")
    right = predicted.filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_mixtures_and_odd_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = learn_from_documents(docs)
    plain = {r.lang: r.text for r in docs.filter("n_chars between 3000 and 4000").collect()}
    mixed = plain["en"][:2000] + "\n" + plain["fr"][:1000]
    texts = [None, "", "123 !?", "%%% ###\n", mixed, plain["de"], "é", "a" * 300_000]
    rows = identify_languages(spark.createDataFrame(list(enumerate(texts)), "score int, text string").withColumnRenamed("score", "i"), model).collect()
    assert [r.lang_pred for r in rows[:4]] == ["und"] * 4 and all(r.score == 0 for r in rows[:4])
    assert rows[4].lang_pred == "en" and 0.5 < rows[4].score < 0.85
    assert rows[5].lang_pred == "de" and rows[5].score > 0.9
    assert all(r.lang_pred in model.languages and 0 <= r.score <= 1 for r in rows[6:])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (None, None, "en"), (1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_report(docs).collect()] == ["und"] * 3
    assert language_report(docs.limit(0)).count() == 0
