"""Mixing sources: targets, systematic sampling, odd rows."""

import re

import pytest

from riskweave.llm.mixing import mix_sources, mixed_documents, source_mix

SCHEMA = "doc_id long, text string, source string, copies string, target string"


def targets(sizes):
    """Share by weight, stop at three times the size, share the excess again, until nothing is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not above:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 3.0 * sizes[s] for s in above}
        left -= sum(3 * sizes[s] for s in above)
        open_ -= above
    return target


def check(rows, texts):
    sizes = {}
    for _, text, source in texts:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    return taken, want


def test_small_sources_stop_at_their_limit(spark):
    texts = [(i, " ".join(["w"] * (i % 40)), ("a", "b", "ß", None, "z", "c")[0 if i % 3 else i % 6]) for i in range(3000)]
    texts += [(9001, None, "a"), (9002, "", "only-empty"), (9003, "\u00a0", "one\tword"), (5, "again", "a"), (5, "again", "a")]
    docs = spark.createDataFrame([(*t, "x", "y") for t in texts], SCHEMA)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    taken, want = check(rows, texts)
    for source, words in taken.items():
        assert abs(words - want[source]) <= 40 + 0.02 * want[source], (source, words, want[source])
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)


def test_mixed_documents_repeat_by_copy(spark):
    docs = spark.createDataFrame([(i, "one two", "big" if i else "a", None, "t") for i in range(50)], SCHEMA)
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    mix = mixed_documents(docs.drop("copies"))
    assert mix.columns == ["doc_id", "text", "source", "target", "copy"]
    assert sorted((r.doc_id, r["copy"]) for r in mix.collect()) == sorted((d, k) for d, n in copies.items() for k in range(1, n + 1))


def test_documents_with_null_and_equal_ids(spark):
    docs = spark.createDataFrame([((None, 7, i)[i % 3], f"text {i}", "a", None, "t") for i in range(60)], SCHEMA)
    mix = mixed_documents(docs).collect()  # a single source is taken as it is
    assert sorted((r.text, r["copy"]) for r in mix) == sorted((f"text {i}", 1) for i in range(60))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_corpus_meets_its_targets(spark, sf001):
    rows = source_mix(spark, sf001).collect()
    assert sum(r.taken for r in rows) == pytest.approx(sum(r.size for r in rows), rel=0.1)
