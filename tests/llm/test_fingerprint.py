"""Paragraph fingerprints: edits, order independence, insertion and likeness."""

import hashlib

from pyspark.sql import functions as F

from riskweave.llm.fingerprint import fingerprint_edits, likeness, text_vectors

SCHEMA = "doc_id long, text string, source string"


def edited_texts(rows):
    """Plain-Python statement of the edit: (doc_id, text) -> edited text, in descending order."""
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    out = []
    for k, (i, text) in enumerate(rows):
        half, following = len(text) // 2, rows[(k + 1) % len(rows)][1]
        out.append((i, len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    return out


def test_edits_match_plain_python(spark):
    texts = [None, "", "a", "ab", "één twee 𝒳𝒴", "one two three\nfour five", "x" * 5000, "\n\n", "one two three\nfour five"]
    rows = [(i * 7 % 50, t) for i, t in enumerate(texts)] + [(-(10**15), "far away"), (None, "no id"), (3, "same id"), (3, "same id too")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], SCHEMA)
    for per_range in (1, 4, 5000):
        got = fingerprint_edits(docs, per_range).collect()
        assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=str) == sorted(edited_texts(rows), key=str)
        for r in got:
            assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert len({r.fingerprint for r in got}) == len({t or "" for _, t in rows})


def test_one_document_follows_itself(spark):
    (row,) = fingerprint_edits(spark.createDataFrame([(1, "abcd", None)], SCHEMA)).collect()
    assert row.near_next == 1.0 and row.edited_sha256 == hashlib.sha256(b"abab").hexdigest()


def test_empty_table(spark):
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprint_is_a_sum_over_paragraphs(spark):
    a, b, c = "the first line", "a second one here", "third"
    texts = {"abc": f"{a}\n{b}\n{c}", "cab": f"{c}\n{a}\n{b}", "ab": f"{a}\n{b}", "c": c, "abb": f"{a}\n{b}\n{b}"}
    rows = text_vectors(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    v = {r["name"]: r["fingerprint"] for r in rows}
    assert v["abc"] == v["cab"] and v["ab"] != v["abb"]
    inserted = [x + y for x, y in zip(v["ab"], v["c"])]
    assert [x % 2**32 for x in inserted[:4]] + inserted[4:] == v["abc"]


def test_likeness_follows_the_shared_part(spark):
    words = [f"word{i}" for i in range(2000)]
    texts = {0: words[:1000], 1: words[:750] + words[1000:1250], 2: words[:500] + words[1000:1500], 3: words[1000:]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "i int, text string")
    v = text_vectors(docs)
    first = v.filter("i = 0").select(F.col("fingerprint").alias("first"))
    near = {r.i: r.near for r in v.crossJoin(first).select("i", likeness(F.col("first"), F.col("fingerprint")).alias("near")).collect()}
    assert near[0] == 1.0 and near[3] < 0.4 and abs(near[2] - 0.5) < 0.35 and near[1] > near[3]
