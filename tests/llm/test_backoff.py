"""Stupid-backoff scores against plain counting."""

from collections import Counter
from math import log10
import random

import pytest

from riskweave.llm.backoff import backoff_scores

SCHEMA = "doc_id long, text string, word string, n string"


@pytest.mark.parametrize("block_chars", [100, 1_000_000])
def test_against_plain_counts(spark, block_chars):
    rng = random.Random(4)
    texts = [None, "", " \n", "once", "the the the"] + [" ".join(rng.choices(["a", "b,", "ß", "the", "of", "x y"], k=rng.randrange(60))) for _ in range(40)]
    texts += texts[-3:]
    split = [(t or "").split() for t in texts]
    words = Counter(w for t in split for w in t)
    pairs = Counter(p for t in split for p in zip(t, t[1:]))

    def score(text):
        total = 0.0
        for k, w in enumerate(text):
            pair = (text[k - 1], w)
            if k and pairs[pair] >= 2:
                total += log10(pairs[pair] / words[pair[0]])
            else:
                total += log10((0.4 if k else 1.0) * words[w] / sum(words.values()))
        return total

    rows = backoff_scores(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA), block_chars).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_words == len(split[r.doc_id]) and r.log10_score == pytest.approx(score(split[r.doc_id]))
        assert (r.log10_per_word is None) == (r.n_words == 0)


def test_empty_table(spark):
    assert backoff_scores(spark.createDataFrame([], SCHEMA)).count() == 0
