"""The Merkle manifest against a plain Python version that hashes lists."""

import zlib
from hashlib import sha256

from riskweave.llm.manifest import check_received, document_manifest, without_line_breaks
from riskweave.llm.tables import read_table

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, path string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(digests):
    """The root, and per leaf the digests before and after it on every level."""
    ways, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
        for way, i in zip(ways, at):
            way.append(("".join(runs[i // 3][: i % 3]), "".join(runs[i // 3][i % 3 + 1 :])))
        digests, at = [h(*run) for run in runs], [i // 3 for i in at]
    return digests[0], ways


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"], leaf(row, row["text"]), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: climb([g[2] for g in sorted(groups[name], key=lambda g: (g[0], g[1] or 0, g[2]))]) for name in names}
    root, above = climb([trees[name][0] for name in names])
    out = []
    for name, way_up in zip(names, above):
        subroot, ways = trees[name]
        for (_, doc_id, own, row), way in zip(sorted(groups[name], key=lambda g: (g[0], g[1] or 0, g[2])), ways):
            way = way + way_up
            tampered = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0 and row["text"] is not None
            end = leaf(row, row["text"].replace("\n", "")) if tampered else own
            for before, after in way:
                end = h(before, end, after)
            out.append((doc_id, own, subroot, root, h(*[a + b for a, b in way]), end, end == root))
    return sorted(out, key=str)


def found(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_like_plain_hashing(spark):
    texts = ["a\nb", "", None, "ß\n", "long " * 500]
    rows = [(i, f"s{i % 3}" if i % 7 else None, "en" if i % 2 else None, None if i % 5 == 0 else i, texts[i % 5], 1, "x") for i in range(100)]
    rows += [(1000, "alone", "de", 3, "x\ny", 1, "x"), (None, "s1", None, None, None, 1, "x"), (None, "s1", None, None, None, 1, "x"), rows[4], rows[4]]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(check_received(docs, without_line_breaks())) == expected([r.asDict() for r in docs.collect()])


def test_single_and_no_row(spark):
    one = spark.createDataFrame([(1, None, None, None, "a", 0, "")], SCHEMA)
    assert found(check_received(one, without_line_breaks())) == expected([r.asDict() for r in one.collect()])
    assert check_received(one.limit(0), one.text).count() == 0


def test_whole_table(spark, sf0001):
    assert found(document_manifest(spark, sf0001)) == expected([r.asDict() for r in read_table(spark, sf0001, "documents").collect()])
