"""The corpus pipeline on whole tables, with missing values and repeated rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskweave.llm.tables import read_table, stored


@pytest.fixture(scope="module")
def stages(spark, odd):
    docs = [read_table(spark, odd, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        docs.append(stored(stage(spark, docs[-1], odd), "pipeline-test"))
    return docs


def test_stages_keep_the_columns(stages):
    columns = stages[0].columns
    assert all(d.columns == columns for d in stages[1:-1]) and stages[-1].columns == [*columns, "copy"]


def test_stages_drop_what_they_should(stages):
    raw, known, single, clean, masked, mix = [d.toPandas() for d in stages]
    assert known["text"].notna().all() and known["lang"].notna().all()
    assert 0.9 * len(raw) < len(known) < len(raw)
    assert len(single) < len(known) and not single["text"].duplicated().any()
    assert len(clean) < len(single) and set(clean["doc_id"]) < set(single["doc_id"])
    assert sorted(masked["doc_id"]) == sorted(clean["doc_id"])
    assert masked["text"].str.contains("[credential]", regex=False).any()
    assert not masked["text"].str.contains(r"AKIA[A-Z0-9]{12,}").any()
    assert set(mix["doc_id"]) <= set(masked["doc_id"]) and not mix.duplicated(["doc_id", "copy"]).any()
    assert mix["copy"].max() <= 3


def test_run_is_repeatable(spark, odd, stages):
    again = corpus_pipeline.run(spark, odd)
    key = lambda d: sorted((r.doc_id, r["copy"]) for r in d.select("doc_id", "copy").collect())
    assert key(again) == key(stages[-1])


def test_clashing_column_names(spark, odd):
    names = ["score", "lang_pred", "copy", "_0", "size", "credentials", "target", "n_words", "start"]
    docs = read_table(spark, odd, "documents").limit(300)
    wide = docs.select("*", *[F.lit(name).alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES:
        wide = stored(stage(spark, wide, odd), "pipeline-test")
    assert wide.columns == [*docs.columns, *names, "copy_"]
    assert 0 < wide.count() and all(wide.filter(F.col(name) != name).count() == 0 for name in names)
