"""Credential spans against Python's regular expressions. All credentials here are made up for the tests."""

import hashlib
import re

from riskweave.llm.credentials import credential_report, mask_credentials

SCHEMA = "doc_id long, source string, text string, kind string, value string, n_chars long"
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
TEXTS = [
    None, "", "nothing here", "password=abcdefgh", "password=short", "Token : 'abc.def/ghi='", "password: token: abcdefghijk",
    "é𝒳 secret=12345678 and secret=12345678 again", "AKIA" + "A" * 12, "AKIA" + "A" * 11, "xAKIAAKIA" + "B" * 12 + "!", "f" * 32, "f" * 31,
    "token=" + "0a" * 20, "token=secret=abcdefgh api_key = \"abcdefgh\" APIKEY:abcdefgh", "password\n=abcdefgh", "a" * 100_000 + " passwd=12345678",
    "ghp_" + "a1B2" * 10, " ".join(f"secret={i:08d}" for i in range(300)),
]


def base_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def documents(spark, texts):
    return spark.createDataFrame([(i, f"s{i % 3}" if i % 4 else None, t, "k", "v", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_base_spans(spark):
    rows = credential_report(documents(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = base_spans(TEXTS[r.doc_id])
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in want)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in want) for i in range(3)], TEXTS[r.doc_id][:80]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_ownership_tells_examples_from_live_credentials(spark):
    own, copied = "ghp_" + "Ab12" * 9, "ghp_" + "Cd34" * 9
    texts = [own, own, copied, copied]
    docs = spark.createDataFrame([(i, ("x", "x", "x", "y")[i], t, "", "", 0) for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in credential_report(docs).collect()}
    assert [rows[i].n_live for i in range(4)] == [1, 1, 0, 0]
    assert rows[0].spans == "issued:0:40" and rows[2].spans == ""


def test_masking_changes_credentials_only(spark):
    docs = documents(spark, TEXTS).unionAll(documents(spark, TEXTS[:9]))
    rows = mask_credentials(docs).collect()
    assert len(rows) == len(TEXTS) + 9 and mask_credentials(docs).columns == docs.columns
    for r in rows:
        text = TEXTS[r.doc_id]
        if base_spans(text) or "ghp_" in (text or ""):
            assert not base_spans(r.text) and "credential]" in r.text and r.n_chars == len(r.text)
        else:
            assert r.text == text
    seven = next(r.text for r in rows if r.doc_id == 7)
    assert re.sub(r"\[[a-z ]+\]", "*", seven) == "é𝒳 * and * again"


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert credential_report(empty).count() == 0 and mask_credentials(empty).count() == 0


def test_text_with_very_many_matches(spark):
    # An invented list of checksums.
    text = "\n".join(f"{i:040x}  file{i}" for i in range(40_000))
    docs = documents(spark, [text])
    (row,) = credential_report(docs).collect()
    assert row.n_hex == 40_000 and row.spans.startswith("hex:0:40,hex:")
    (masked,) = mask_credentials(docs).collect()
    assert masked.text == re.sub("[0-9a-f]{40}", "[credential]", text)
