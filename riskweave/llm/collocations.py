"""Phrases whose words occur together much more often than apart, counted over a whole corpus.

A phrase can only be frequent if all its parts are. So words are counted first and frequent ones
get a number. Then pairs of frequent words are counted, and longer phrases only where all pairs
in them are frequent. Texts are read once, into blocks of word codes. Each block counts its
phrases in a quotient filter, cut into ranges of permuted keys. The filters of a range, from all
blocks, merge in one group. All counts are exact.

Every language is counted for itself: a number stands for a word in one language.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.numbering import first_of_each, numbered
from riskweave.llm.quotient_filter import QuotientFilter, merged, permute, restore, sum_sorted
from riskweave.llm.tables import read_table, stored

UNKNOWN = "und"
BLOCK_BYTES = 16_000_000
#: Words of text per group that merges filters; a group holds fewer different phrases than that.
WORDS_PER_RANGE = 1_000_000
#: What each byte is: part of a word, a space between words, or the end of a piece of text.
WORD, SPACE, END = 0, 1, 2
KIND = np.array([SPACE if b in b" \t" else END if b in b".,;:!?\n\x0b\x0c\r" else WORD for b in range(256)], dtype=np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

BLOCKS = pa.schema([
    ("block", pa.string()), ("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("codes", pa.binary()),
])
BLOCKS_SQL = "block string, lang string, words array<string>, counts array<long>, codes binary"
#: Counted pairs of numbers; a named ``block`` lists its own frequent pairs instead.
PAIRS = pa.schema([("block", pa.string()), ("left", pa.list_(pa.int64())), ("right", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])
PAIRS_SQL = "block string, left array<long>, right array<long>, n array<long>"
FILTERS = pa.schema([("range", pa.int64()), ("block", pa.string()), ("filter", pa.binary())])
FILTERS_SQL = "range long, block string, filter binary"


def _coded(lang: str, texts: list[bytes]) -> dict:
    """A block: its different words with counts, and codes, which are places in ``words`` from 1, or 0 between pieces."""
    data = LOWER[np.frombuffer(b"\n".join(texts), dtype=np.uint8)]
    kind = KIND[data]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = kind == WORD
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    letters = pa.py_buffer(data[kind == WORD].tobytes())
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()), letters]).dictionary_encode()
    places = words.indices.to_numpy(zero_copy_only=False)
    ended = np.cumsum(kind == END)[starts]
    gaps = np.cumsum(np.diff(ended, prepend=ended[:1]) > 0)
    codes = np.zeros(len(places) + int(gaps[-1]) if len(gaps) else 0, dtype=np.int32)
    codes[np.arange(len(places)) + gaps] = places + 1
    counts = np.bincount(places, minlength=len(words.dictionary))
    return {"block": uuid.uuid4().hex, "lang": lang, "words": words.dictionary.cast(pa.large_string()).to_pylist(), "counts": counts, "codes": codes.tobytes()}


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts of one language up to ``BLOCK_BYTES``, or one longer text."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def block(lang: str) -> pa.RecordBatch:
        del sizes[lang]
        return pa.RecordBatch.from_pylist([_coded(lang, waiting.pop(lang))], schema=BLOCKS)

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sum(sizes.values()) >= BLOCK_BYTES:
                yield block(max(sizes, key=sizes.get))
    for lang in list(waiting):
        yield block(lang)


def _number_words(block: pa.Table, words: pa.Table) -> pa.Table:
    """Turn a block's codes into word numbers, with 0 for rare words and between pieces."""
    codes = np.frombuffer(block["codes"][0].as_py(), dtype=np.int32)
    number = np.zeros(int(codes.max(initial=0)) + 1, dtype=np.uint32)
    number[words["place"].to_numpy() + 1] = words["id"].to_numpy()
    return pa.table({"block": block["block"], "ids": pa.array([number[codes].tobytes()], pa.binary())})


def _filters(block: str, left: np.ndarray, right: np.ndarray, bits: int, ranges: int) -> pa.Table:
    """Count pairs and pack them into a filter for each range of the permuted left number."""
    left, right, n = sum_sorted(*permute(left, right, bits), np.ones(len(left), dtype=np.int64))
    number = np.minimum((left.astype(float) * (ranges / 2.0**bits)).astype(np.int64), ranges - 1)
    numbers, starts = np.unique(number, return_index=True)
    ends = np.append(starts, len(left))[1:]
    packed = [QuotientFilter.of_sorted(left[s:e], right[s:e], n[s:e], bits).to_bytes() for s, e in zip(starts, ends)]
    return pa.table([pa.array(numbers, pa.int64()), pa.array([block] * len(packed), pa.string()), pa.array(packed, pa.binary())], schema=FILTERS)


def _pairs(ids: np.ndarray) -> np.ndarray:
    """Where a frequent word is followed by another one in the same piece."""
    return np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))


def _count_pairs(bits: int, ranges: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["ids"].to_pylist()):
                ids = np.frombuffer(data, dtype=np.uint32).astype(np.uint64)
                at = _pairs(ids)
                yield from _filters(block, ids[at], ids[at + 1], bits, ranges).to_batches()

    return count


def _merge_pairs(bits: int, least: int) -> Callable:
    def merge(filters: pa.Table) -> pa.Table:
        """The frequent pairs with their counts, and for each block those that it has, as one permuted number."""
        packed = [QuotientFilter.from_bytes(data) for data in filters["filter"].to_pylist()]
        left, right, n = merged(packed)
        often = n >= least
        left, right, n = left[often], right[often], n[often]
        frequent = left << np.uint64(bits) | right
        rows = [dict(zip(("left", "right", "n"), (*restore(left, right, bits), n)))]
        for block, one in zip(filters["block"].to_pylist(), packed):
            its_left, its_right, _ = one.sorted_pairs()
            own = np.intersect1d(its_left << np.uint64(bits) | its_right, frequent, assume_unique=True)
            rows.append({"block": block, "left": own.view(np.int64)})
        return pa.Table.from_pylist(rows, schema=PAIRS)

    return merge


def _count_longer(bits: int, ranges: int) -> Callable:
    def count(block: pa.Table, pairs: pa.Table) -> pa.Table:
        """Count phrases of three and four words in which all pairs are frequent, packed as two pairs."""
        ids = np.frombuffer(block["ids"][0].as_py(), dtype=np.uint32).astype(np.uint64)
        frequent = np.concatenate([np.zeros(0, np.int64), *[c.flatten().to_numpy() for c in pairs["left"].chunks]]).view(np.uint64)
        at = _pairs(ids)
        left, right = permute(ids[at], ids[at + 1], bits)
        starts = np.zeros(len(ids) + 2, dtype=bool)
        starts[at] = np.isin(left << np.uint64(bits) | right, frequent)
        three = np.flatnonzero(starts[:-1] & starts[1:])
        four = three[starts[three + 2]]
        first = np.concatenate((three, four))
        third = ids[first + 2] << np.uint64(bits)
        third[len(three) :] |= ids[four + 3]
        return _filters(block["block"][0].as_py(), ids[first] << np.uint64(bits) | ids[first + 1], third, 2 * bits, ranges)

    return count


def _merge_longer(bits: int, least: int) -> Callable:
    def merge(filters: pa.Table) -> pa.Table:
        left, right, n = merged([QuotientFilter.from_bytes(data) for data in filters["filter"].to_pylist()])
        often = n >= least
        left, right = restore(left[often], right[often], 2 * bits)
        low = np.uint64((1 << bits) - 1)
        words = (left >> np.uint64(bits), left & low, right >> np.uint64(bits), right & low)
        return pa.table({**{f"w{i + 1}": w.astype(np.int64) for i, w in enumerate(words)}, "a": n[often]})

    return merge


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words and phrases that occur ``least`` times or more in one language.

    Returns the languages, as ``lang, n`` with the number of all words; the frequent words, as
    ``lang, word, id``; and the phrases of one to four words, as word ids ``w1`` to ``w4`` (0 after
    the phrase's end) and their number of occurrences ``a``.
    """
    texts = docs.filter(F.col("text").isNotNull()).select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    blocks = stored(texts.mapInArrow(_to_blocks, BLOCKS_SQL), "phrase-blocks")
    counted = blocks.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("n"))))
    counted = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    words = stored(numbered(counted, ["lang", "word"], name="id").withColumn("id", F.col("id") + 1), "frequent-words")

    n_frequent, n_words = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits, ranges = n_frequent.bit_length() or 1, n_words // WORDS_PER_RANGE + 1
    # Blocks without a frequent word have no places and keep none.
    places = blocks.select("block", "lang", F.posexplode("words").alias("place", "word")).join(words, ["lang", "word"]).select(F.col("block").alias("of"), "place", "id")
    numbers = blocks.select("block", "codes").groupBy("block").cogroup(places.groupBy("of")).applyInArrow(_number_words, "block string, ids binary")
    numbers = stored(numbers, "phrase-numbers")

    pairs = numbers.mapInArrow(_count_pairs(bits, ranges), FILTERS_SQL).groupBy("range").applyInArrow(_merge_pairs(bits, least), PAIRS_SQL)
    pairs = stored(pairs, "frequent-pairs")
    own = pairs.filter(F.col("block").isNotNull()).select("block", "left")
    longer = numbers.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(_count_longer(bits, ranges), FILTERS_SQL)
    longer = longer.groupBy("range").applyInArrow(_merge_longer(bits, least), "w1 long, w2 long, w3 long, w4 long, a long")

    none = F.lit(0).cast("long")
    of_two = pairs.filter(F.col("block").isNull()).select(F.inline(F.arrays_zip("left", "right", "n")))
    phrases = words.select(F.col("id").alias("w1"), none.alias("w2"), none.alias("w3"), none.alias("w4"), F.col("n").alias("a")).unionAll(
        of_two.select("left", "right", none, none, "n")
    ).unionAll(longer)
    in_block = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    languages = blocks.groupBy("lang").agg(F.sum(in_block).alias("n"))
    return languages, words.select("lang", "word", "id"), stored(phrases, "frequent-phrases")


def _part(start: int, end: int) -> Column:
    """The words ``start`` to ``end`` (exclusive, from 1) of a phrase, as a phrase."""
    return F.struct(*[(F.col(f"w{start + i}") if start + i < end else F.lit(0).cast("long")).alias(f"w{i + 1}") for i in range(4)])


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """Return ``lang, rank, phrase, a, l, r, n, score`` of the ``best`` phrases of each language.

    A phrase of two to four words with ``a`` occurrences (``least`` or more) is cut in two where
    its parts, with ``l`` and ``r`` occurrences, bind it least: ``score`` is the lowest of
    ``2000000 * a / (l + r)``, rounded down. A phrase is left out if a longer one that holds it
    has at least 80 % of its occurrences. ``n`` counts all words of the language. A null ``lang``
    is a language of its own, a null text has no words, repeated rows count, and an empty table
    gives an empty result.
    """
    languages, words, phrases = frequent_phrases(docs, least)
    counts = phrases.select(_part(1, 5).alias("phrase"), "a")
    length = sum((F.col(f"w{i}") > 0).cast("int") for i in range(1, 5))
    longer = phrases.withColumn("length", length).filter(F.col("length") > 1)

    cuts = longer.select(_part(1, 5).alias("phrase"), "a", F.explode(F.filter(
        F.array(*[F.struct(F.lit(k).alias("k"), _part(1, k + 1).alias("left"), _part(k + 1, 5).alias("right")) for k in (1, 2, 3)]),
        lambda cut: cut["right"]["w1"] > 0,
    )).alias("cut")).select("phrase", "a", "cut.*")
    cuts = cuts.join(counts.select(F.col("phrase").alias("left"), F.col("a").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right")
    score = F.expr("CAST(a AS DECIMAL(28, 0)) * 2000000BD DIV CAST(l + r AS DECIMAL(20, 0))")
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = [(start, start + size) for size in (2, 3) for start in range(1, 5 - size + 1)]
    parts = F.explode(F.array(*[F.when((F.col("length") > end - start) & (F.col(f"w{end - 1}") > 0), _part(start, end)) for start, end in inner]))
    within = longer.select(parts.alias("phrase"), "a").filter(F.col("phrase").isNotNull()).groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(within, "phrase", "left").filter(F.coalesce(100 * F.col("longer") < 80 * F.col("a"), F.lit(True)))

    named = kept.select("phrase.*", "a", "cut.*")
    for i in range(1, 5):
        word = words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"t{i}"), *([F.col("lang")] if i == 1 else []))
        named = named.join(word, f"w{i}", "inner" if i < 3 else "left")
    named = named.withColumn("phrase", F.concat_ws(" ", "t1", "t2", "t3", "t4"))
    named = named.select("lang", "phrase", "a", "l", "r", "score")
    ranked = first_of_each(named, "lang", [F.desc("score"), F.desc("a"), "phrase"], best, "rank")
    return ranked.join(languages, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_table(spark, source_dir, "documents", "lang", "text"))
