"""Benchmark windows in documents against a brute-force search."""

import hashlib
import random
import re

import pytest

from riskweave.llm.contamination import contamination_report, without_contaminated

DOCS = "doc_id long, text string, item_id string, n_words string"
ITEMS = "item_id long, text string, doc_id string"


def split(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(text, items):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    ids = ",".join(sorted(found))
    return len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_against_brute_force(spark, block_bytes):
    rng = random.Random(3)
    vocabulary = ["a", "B", "ß", "É", "naïve", "x1", "don't", "𝒳", "the", "of"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 4, 12, 13, 14, 40]))) for i in range(12)] + [(3, text(20)), (77, None), (5, ""), (3, "a b c d e f g")]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "the " * 4000)]
    for i in range(4, 60):
        item = rng.choice(items)[1] or ""
        cut = rng.randrange(len(item) + 1)
        docs.append((i, text(rng.randrange(30)) + (item if i % 2 else item[cut:]) + text(rng.choice([0, 5, 400]))))
    docs.append(docs[-1])
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS)
    benchmark = spark.createDataFrame([(*i, "z") for i in items], ITEMS)
    rows = contamination_report(frame, benchmark, block_bytes).collect()
    assert sorted(tuple(r) for r in rows) == sorted((i, *brute_force(t, items)) for i, t in docs)
    clean = without_contaminated(frame, benchmark)
    assert clean.columns == frame.columns
    assert sorted(map(str, clean.collect())) == sorted(str(r) for r in frame.collect() if not brute_force(r.text, items)[-1])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], DOCS)
    none = spark.createDataFrame([], ITEMS)
    assert [tuple(r)[1:3] for r in contamination_report(docs, none).collect()] == [(2, 0)]
    assert contamination_report(docs.limit(0), none).count() == 0
