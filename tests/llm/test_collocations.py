"""Quotient filters give back what went in; collocations equal a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np

from riskweave.llm import collocations as module
from riskweave.llm.collocations import collocations, document_collocations
from riskweave.llm.quotient_filter import QuotientFilter, merged, permute, restore, sum_sorted
from riskweave.llm.tables import read_table


def test_filters_are_exact():
    rng = np.random.default_rng(1)
    for bits, n in ((1, 50), (7, 1000), (17, 20_000), (40, 5000), (64, 5000), (9, 0)):
        expected, filters = Counter(), []
        for _ in range(3):
            left, right = (rng.integers(0, 1 << min(bits, 12), n, dtype=np.uint64) << np.uint64(max(0, bits - 12)) for _ in range(2))
            assert all((a == b).all() for a, b in zip(restore(*permute(left, right, bits), bits), (left, right)))
            expected.update(zip(left.tolist(), right.tolist()))
            packed = QuotientFilter.of_sorted(*sum_sorted(*permute(left, right, bits), np.ones(n, np.int64)), bits)
            filters.append(QuotientFilter.from_bytes(packed.to_bytes()))
        left, right, counts = merged(filters)
        assert dict(zip(zip(*[a.tolist() for a in restore(left, right, bits)]), counts.tolist())) == expected


def plain(rows, least, best):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                count[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        found = []
        for p, a in often.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_like_a_plain_count(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["New", "york", "CITY", "of", "the", "é", "É", "a-b", "x y", " ", "of,", "the.", "\tin\t", "\n"]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 60))) for _ in range(300)]
    rows = [(("en", "de", None, "und")[i % 4], t, i) for i, t in enumerate(texts)]
    rows += [("en", None, 0), ("en", "", 0), ("fr", "...", 0), ("fr", "alone", 0), ("en", "new york city of the " * 2000, 1)] + rows[:5]
    docs = spark.createDataFrame(rows, "lang string, text string, a int")
    expected = plain([r[:2] for r in rows], 5, 40)
    assert sorted(tuple(r) for r in collocations(docs, least=5, best=40).collect()) == expected
    assert collocations(docs.limit(0)).count() == 0


def test_whole_table(spark, sf0001):
    rows = read_table(spark, sf0001, "documents", "lang", "text").collect()
    assert sorted(tuple(r) for r in document_collocations(spark, sf0001).collect()) == plain(rows, 30, 2000)


def test_many_blocks_and_ranges(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").filter("lang is not null and text is not null").selectExpr("lang", "cast(text as binary) text")
    assert docs.repartition(5).mapInArrow(module._to_blocks, module.BLOCKS_SQL).count() >= 5
    left, right = np.arange(1, 5000, dtype=np.uint64), np.full(4999, 7, dtype=np.uint64)
    parts = module._filters("b", left, right, 13, 9)
    assert parts["range"].to_pylist() == list(range(9))
    back = merged([QuotientFilter.from_bytes(f) for f in parts["filter"].to_pylist()])
    assert sorted(restore(back[0], back[1], 13)[0].tolist()) == left.tolist()
