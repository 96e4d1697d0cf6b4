"""Find benchmark passages inside documents.

A window is 13 consecutive words of a benchmark item; a shorter item is one window as a whole.
One automaton (Aho-Corasick) holds all windows and reads every document once. It works on
words: each word of the benchmark stands for one character of a made-up alphabet and all other
words share one more, so a text becomes a string with one character per word, and a match in
it gives the positions of the words in the original.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.llm.tables import read_table

WINDOW = 13
#: Letters, digits and everything outside ASCII make up words; A-Z count as a-z.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
#: Code points from here on stand for words; the surrogates below can't be encoded.
FIRST_LETTER, LAST_LETTER = 0xE000, 0x10FFFF
OTHER_WORD = "\uFFFD"
#: Bytes of benchmark text that one automaton takes (over 100 MB of memory in a worker).
BLOCK_BYTES = 1_000_000


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Windows:
    """The windows of some benchmark items as an alphabet of words and an automaton."""

    def __init__(self, items: list[tuple[str | None, bytes]]) -> None:
        self.letters: dict[bytes, str] = {}
        owners: dict[str, set[str | None]] = {}
        free = itertools.filterfalse(lambda c: c == ord(OTHER_WORD), range(FIRST_LETTER, LAST_LETTER + 1))
        for item_id, text in items:
            spelled = "".join([self.letters.get(w) or self.letters.setdefault(w, chr(next(free))) for w in words(text)])
            for start in range(max(1, len(spelled) - WINDOW + 1) if spelled else 0):
                owners.setdefault(spelled[start : start + WINDOW], set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for window, ids in owners.items():
            self.automaton.add_word(window, (len(window), ids))
        self.automaton.make_automaton()

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """Number of words, runs of hit words (end exclusive) in order, and the items found."""
        found = words(text)
        runs: list[tuple[int, int]] = []
        ids: set[str | None] = set()
        if found and len(self.automaton):
            for last, (length, owners) in self.automaton.iter("".join([self.letters.get(w, OTHER_WORD) for w in found])):
                runs.append((last + 1 - length, last + 1))
                ids |= owners
        return len(found), merged(runs), ids


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


@lru_cache(maxsize=1)
def _windows(items: Broadcast) -> Windows:
    """Built once per worker process; a worker keeps one block at a time."""
    return Windows(items.value)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark in blocks of bounded size. An item goes to one block as a whole."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for k in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        yield [(row["item_id"], bytes(row["text"])) for row in part.collect() if row["text"] is not None]


def find_windows(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words, n_hit, hit_runs, hit_items`` to ``docs``.

    ``hit_runs`` lists the positions of the words that windows cover (start, end, start, end,
    ...; ends exclusive), ``n_hit`` is their number, and ``hit_items`` are the items found,
    sorted as text. A benchmark beyond ``block_bytes`` is split, and the documents are read once
    per block.
    """
    found = docs.select(
        "*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<int>").alias("hit_runs"), F.array().cast("array<string>").alias("hit_items"),
    )
    for block in _blocks(benchmark, block_bytes):
        found = _find_block(found, docs.sparkSession.sparkContext.broadcast(block))
    return found


def _find_block(found: DataFrame, items: Broadcast) -> DataFrame:
    at = found.columns.index("text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(items)
        for batch in batches:
            rows = []
            for text, runs, ids in zip(batch.column(at).cast(pa.binary()), batch.column(-2).to_pylist(), batch.column(-1).to_pylist()):
                n_words, new_runs, new_ids = windows.find(text.as_py())
                runs = merged([*zip(runs[::2], runs[1::2]), *new_runs])
                n_hit = sum(end - start for start, end in runs)
                rows.append((n_words, n_hit, [x for run in runs for x in run], sorted({*ids, *(i for i in new_ids if i is not None)})))
            columns = zip(*rows) if rows else [()] * 4
            types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()))
            new = [pa.array(values, kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *new], names=batch.schema.names)

    return found.mapInArrow(find, T.StructType(found.schema.fields))


def _is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` per document.

    A document is contaminated when windows cover a twentieth of its words or more. Null and
    word-free texts have no words and are clean; an item without words has no window; several
    rows of one item count as one item, and an item without an id marks words but is not
    counted. Columns other than the named ones are ignored. Repeated rows stay repeated.
    """
    return find_windows(docs.select("doc_id", "text"), benchmark, block_bytes).select(
        "doc_id", "n_words", "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        _is_contaminated().alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    plain = [F.col(c).alias(f"_{i}") if c != "text" else F.col(c) for i, c in enumerate(docs.columns)]
    found = find_windows(docs.select(*plain), benchmark).filter(~_is_contaminated())
    return found.select(*[F.col(c if c == "text" else f"_{i}").alias(c) for i, c in enumerate(docs.columns)])


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    benchmark = read_table(spark, source_dir, "benchmark", "item_id", "text")
    return contamination_report(read_table(spark, source_dir, "documents", "doc_id", "text"), benchmark)
