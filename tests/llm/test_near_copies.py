"""The near-copy join against all pairs."""

import random
import re

import pytest

from riskweave.llm import near_copies as nc
from riskweave.llm.components import connected_components

SCHEMA = "doc_id long, text string, t string, n string, class_id string"


def grams(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    """Links by comparing every pair; classes by merging linked rows."""
    sets = [grams(t) for _, t in rows]
    linked = [set() for _ in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if (rows[i][1] or "") == (rows[j][1] or "") or a and b and len(a & b) >= 0.8 * len(a | b):
                linked[i].add(j)
                linked[j].add(i)
    class_of = list(range(len(rows)))
    for _ in rows:
        class_of = [min([class_of[i], *(class_of[j] for j in linked[i])]) for i in range(len(rows))]
    first = {}
    for i, c in enumerate(class_of):
        first[c] = min(first.get(c, rows[i][0]), rows[i][0])
    return sorted((rows[i][0], first[class_of[i]], len(linked[i]), len({rows[j][1] or "" for j in linked[i]} - {rows[i][1] or ""})) for i in range(len(rows)))


@pytest.mark.parametrize("block", [1024, 10])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nc, "BLOCK_TEXTS", block)
    monkeypatch.setattr(nc, "COMMON", 4)
    rng = random.Random(9)
    word = lambda: rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice(["x", "ß", "é", ""])
    texts = [None, "", "!!!", "???", "one", "One!", "one two three", "one two four"]
    for _ in range(12):
        first = [word() for _ in range(rng.choice([6, 60, 200]))]
        texts.append(" ".join(first))
        for _ in range(rng.randrange(12)):
            words = texts[-1].split()
            for _ in range(max(1, len(words) // 70)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    texts += [texts[9], texts[9].upper(), texts[12], texts[12].replace(" ", ", ")]
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(1000, None), (980, texts[20])]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    got = nc.near_copies(docs).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows)
    kept = nc.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in got})


def test_empty_table(spark):
    assert nc.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = nc.bands_and_rows(0.8, 0.9995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9995 and bands * rows <= nc.MOST_HASHES


def test_components_of_a_long_chain(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10**6), 300)
    edges = list(zip(nodes, nodes[1:])) + [(-5, -7), (3 * 10**6, 3 * 10**6)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, rows)) == sorted([(n, min(nodes)) for n in nodes] + [(-5, -7), (-7, -7)])
