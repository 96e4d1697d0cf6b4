"""Removal of repeated passages against a brute-force search over all windows."""

from collections import Counter
import hashlib
import random
import re

from pyspark.sql import functions as F

from riskweave.llm.repeats import WINDOW, find_repeats

SCHEMA = "doc_id long, text string, t string, n_words string"


def brute_force(texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    starts = [[tuple(w[i : i + WINDOW]) for i in range(len(w) - WINDOW + 1)] for w in split]
    count = Counter(window for windows in starts for window in windows)
    out = []
    for words, windows in zip(split, starts):
        gone = {k for i, window in enumerate(windows) if count[window] > 1 for k in range(i, i + WINDOW)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_against_brute_force(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(["a", "B", "ß,", "the", "of x", "𝒳", "don't"]) + rng.choice([" ", "\n", "\t\r "]) for _ in range(n))
    shared = [text(n) for n in (34, 35, 36, 60, 300)]
    texts = [None, "", " \n", "word", "The " * 34, "The " * 35, "The " * 36, "La " * 5000, text(34), text(35)]
    texts += [text(rng.randrange(50)) + rng.choice(shared) + text(rng.randrange(50)) + rng.choice([*shared, ""]) for _ in range(60)]
    texts += texts[-6:] + [texts[9]] + [shared[4][: len(shared[4]) // 2]]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    want = brute_force(texts + [texts[20]])
    docs = spark.createDataFrame([*rows, rows[20]], SCHEMA)
    lost = lambda runs: sum(end - start for start, end in zip(runs[::2], runs[1::2]))
    got = sorted((r.doc_id, r.n_words, lost(r.removed), r.kept_sha256) for r in find_repeats(docs).collect())
    assert got == sorted((i, *w) for i, w in zip([*range(len(texts)), 20], want))


def test_empty_table(spark):
    assert find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
