"""Find credentials in documents and tell live-looking ones from widely copied examples.

Patterns find the candidates. How many owners (sources) hold the same value anywhere in the
corpus then decides what it looks like: an example from a manual is copied by many owners, a
live credential belongs to one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.tables import read_table, stored


@dataclass(frozen=True)
class Pattern:
    """``group`` holds the value, which needs ``shortest`` characters at least.

    Spans of a ``base`` pattern are always reported, others only if the value looks live.
    """

    kind: str
    regex: str
    group: int = 0
    shortest: int = 0
    base: bool = True


#: In the order in which spans with the same start are listed.
PATTERNS = (
    Pattern(
        "assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8
    ),
    Pattern("access", r"AKIA[A-Z0-9]{12,}"),
    Pattern("hex", r"[0-9a-f]{32,}"),
    # Formats of access tokens that well-known services publish, and of private keys.
    Pattern(
        "issued",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35}"
        r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}|-----BEGIN [A-Z ]*PRIVATE KEY-----",
        base=False,
    ),
)


def _matches(text: Column, number: int, pattern: Pattern) -> Column:
    """Every match: characters between it and the one before, its length, its value if long enough."""
    found = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    gaps = F.transform(F.split(text, pattern.regex, -1), lambda between: F.length(between))

    def match(written: Column, gap: Column) -> Column:
        value = F.regexp_extract(written, pattern.regex, pattern.group) if pattern.group else written
        kept = F.when(F.length(value) >= pattern.shortest, F.xxhash64(value))
        return F.struct(F.lit(number).alias("kind"), gap.alias("gap"), F.length(written).alias("length"), kept.alias("value"))

    # The text after the last match is a gap without a match.
    return F.filter(F.zip_with(found, gaps, match), lambda m: m["length"].isNotNull())


def candidates(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``matches``, those of each pattern in the order of the text."""
    text = F.coalesce("text", F.lit(""))
    matches = F.concat(*[_matches(text, i, p) for i, p in enumerate(PATTERNS)])
    return docs.select(*[c for c in docs.columns if c != "text"], matches.alias("matches"))


def _with_places(found: DataFrame) -> DataFrame:
    """``_row, owner, repository, start, kind, end, value`` of all candidates.

    A match starts where the lengths of all before it, and between them, have led to.
    """
    each = found.filter(F.size("matches") > 0).select(
        "_row", F.col("source").alias("owner"), F.col("doc_id").alias("repository"), F.posexplode("matches").alias("_at", "_match")
    ).select("*", "_match.*")
    up_to_here = Window.partitionBy("_row", "kind").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    placed = each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(up_to_here).cast("int")).filter(F.col("value").isNotNull())
    return placed.select("_row", "owner", "repository", (F.col("end") - F.col("length")).alias("start"), "kind", "end", "value")


def owner_counts(found: DataFrame) -> DataFrame:
    """``value, owners, repositories`` from rows of ``value, owner, repository``.

    Each step merges repeats before it shuffles, so a value in a third of all documents is
    spread by repository first.
    """
    once = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = once.groupBy("value", "owner").agg(F.sum("one").alias("repositories"))
    return by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def find_credentials(docs: DataFrame, most_owners: int = 1) -> DataFrame:
    """Add ``credentials`` to the columns of ``docs`` other than ``text``.

    ``credentials`` is an array of ``start, kind, end, live, free``: character offsets (``end``
    exclusive), the index in ``PATTERNS``, whether at most ``most_owners`` sources hold the
    value, and where all earlier ones have ended. A missing source is an owner of its own. The document is the repository. A null
    text has no credentials; repeated rows stay repeated.
    """
    found = stored(candidates(docs).withColumn("_row", F.monotonically_increasing_id()), "credential-candidates")
    each = _with_places(found)
    shared = owner_counts(each.select("value", "owner", "repository")).filter(F.col("owners") > most_owners)
    judged = each.join(shared.select("value", "owners"), "value", "left")
    before = Window.partitionBy("_row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    judged = judged.withColumn("free", F.coalesce(F.max("end").over(before), F.lit(0)))
    span = F.struct("start", "kind", "end", F.col("owners").isNull().alias("live"), "free")
    by_row = judged.groupBy("_row").agg(F.sort_array(F.collect_list(span)).alias("credentials"))
    none = F.array().cast(by_row.schema["credentials"].dataType)
    joined = found.drop("matches").join(by_row, "_row", "left").drop("_row")
    return joined.withColumn("credentials", F.coalesce("credentials", none))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(p.kind) for p in PATTERNS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def credential_report(docs: DataFrame) -> DataFrame:
    """Per document: counts and digest of the base spans, all reported spans, and what looks live.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_copied``.
    """
    found = find_credentials(docs.select("doc_id", "source", "text"))
    base = [i for i, p in enumerate(PATTERNS) if p.base]
    spans = F.col("credentials")

    def count(keep) -> Column:
        return F.size(F.filter(spans, keep)).cast("long")

    def of_kind(number: int) -> Column:
        return count(lambda s: s["kind"] == number)

    return found.select(
        "doc_id",
        *[of_kind(i).alias(f"n_{PATTERNS[i].kind}") for i in base],
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _listed(F.filter(spans, lambda s: s["kind"].isin(base) | s["live"])).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"),
    )


def _masked(text: Column, spans: Column, live: str, copied: str) -> Column:
    """``text`` with a mask for each span. Spans that overlap the ones before add none."""
    # A long text is cut once, so that taking out a part doesn't start from its first character.
    cut = 4096
    pieces = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / cut).cast("int")), lambda i: F.substring(text, i * cut + 1, F.lit(cut)))

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / cut).cast("int")
        holding = F.array_join(F.slice(pieces, first + 1, F.floor(end / cut).cast("int") - first + 1), "")
        return F.substring(holding, start - first * cut + 1, end - start)

    def masked(pieces: Column) -> Column:
        parts = F.transform(spans, lambda s: F.when(s["start"] >= s["free"], F.concat(
            between(pieces, s["free"], s["start"]), F.when(s["live"], live).otherwise(copied)
        )).otherwise(""))
        end = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), between(pieces, end, F.length(text)))

    # A list of one, so that the pieces are made once and not for every span.
    return F.get(F.transform(F.array(pieces), masked), F.lit(0))


def mask_credentials(docs: DataFrame, live: str = "[credential]", copied: str = "[example credential]") -> DataFrame:
    """Return ``docs`` with the credentials in ``text`` replaced and ``n_chars`` brought up to date.

    A live-looking credential becomes ``live`` and a widely copied one ``copied``; where spans
    overlap, the first one's mask stands for all of them. Rows without a credential come back
    as they are.
    """
    text_hash = F.xxhash64("text")
    found = find_credentials(docs.select("doc_id", "source", "text", text_hash.alias("_hash")))
    spans = found.filter(F.size("credentials") > 0).groupBy(F.col("doc_id").alias("_id"), "_hash").agg(
        F.max("credentials").alias("_spans")
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash"))
    joined = docs.join(stored(spans, "credentials"), same_text, "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_masked(F.col("text"), F.col("_spans"), live, copied))
    masked = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return masked.select(*docs.columns)


def document_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document."""
    return credential_report(read_table(spark, source_dir, "documents", "doc_id", "source", "text"))
