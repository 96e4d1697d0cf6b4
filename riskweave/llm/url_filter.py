"""Allow or block URLs: host and path rules first, gradient-boosted trees for the rest.

A rule such as ``example.com/en/`` fits the host and all its subdomains when the path of the
URL starts with the rule's path; the longest fitting rule decides. The URLs that rules decide
are the labelled examples. All of them count for the share of blocked URLs per suffix and domain.
A boosted-tree classifier learns from these shares and the lexical features of a sample and
judges every URL that no rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.tables import read_table, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = [
    "url_length", "host_length", "path_length", "host_labels", "path_depth", "parameters",
    "digit_ratio", "entropy", "suffix_block_share", "suffix_count", "domain_block_share", "domain_count",
]


@dataclass(frozen=True)
class Rule:
    """``text`` is ``host/path...``; ``verdict`` is ``allow`` or ``block``."""

    verdict: str
    text: str

    @property
    def host(self) -> str:
        return self.text.split("/", 1)[0]

    @property
    def path(self) -> str:
        return "/" + self.text.split("/", 1)[1]


RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null URL or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    return pages.withColumn("host", F.translate(F.regexp_extract(url, parts, 1), UPPER, UPPER.lower())).withColumn(
        "path", F.regexp_extract(url, parts, 2)
    )


def longest_rule(rules: Sequence[Rule], value: str) -> Column:
    """The ``value`` (``text`` or ``verdict``) of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    host, path = F.col("host"), F.col("path")
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    return F.coalesce(F.lit(None).cast("string"), *[F.when(f, F.lit(getattr(r, value))) for f, r in zip(fits, ordered)])


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the lexical features of ``url`` and the host's last label and last two labels."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(url)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)

    def share(char: Column) -> Column:
        return (length - F.length(F.replace(url, char, F.lit("")))) / length

    characters = F.array_distinct(F.filter(F.split(url, ""), lambda c: c != ""))
    entropy = F.aggregate(characters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return pages.withColumns({
        "url_length": length.cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "path_depth": F.size(F.filter(F.split("path", "/"), lambda s: s != "")).cast("double"),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda s: s != "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "entropy": F.coalesce(entropy, F.lit(0.0)),
        "suffix": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
    })


def _is_example() -> Column:
    """Half of the URLs may be examples; the other half tells what is known of their domains."""
    return F.pmod(F.xxhash64(F.lit("example"), "url"), F.lit(2)) == 0


def _suffix_statistics(judged: DataFrame) -> dict[str, DataFrame]:
    """Number of different URLs that rules decide, and of blocked ones, per suffix and per domain.

    ``n`` and ``blocked`` are half the numbers of all URLs, to match ``n_known`` and
    ``blocked_known``, which leave out all URLs that may be examples.
    """
    decided = judged.filter(F.col("rule_verdict").isNotNull()).select(
        "url", F.substring_index("host", ".", -2).alias("domain"), (F.col("rule_verdict") == "block").cast("long").alias("blocked")
    ).distinct()
    known = (~_is_example()).cast("long")
    domains = stored(decided.groupBy("domain").agg(
        (F.sum("blocked") / 2).alias("blocked"), (F.count(F.lit(1)) / 2).alias("n"),
        F.sum(F.col("blocked") * known).alias("blocked_known"), F.sum(known).alias("n_known"),
    ), "url-domains")
    numbers = ("blocked", "n", "blocked_known", "n_known")
    suffixes = domains.groupBy(F.substring_index("domain", ".", -1).alias("suffix")).agg(*[F.sum(c).alias(c) for c in numbers])
    return {"suffix": stored(suffixes, "url-suffixes"), "domain": domains}


def _with_suffix_statistics(features: DataFrame, statistics: dict[str, DataFrame], examples: bool = False) -> DataFrame:
    """Add the smoothed share of blocked URLs and the log count of each suffix and domain.

    An example's own verdict must not count, or else the share of a small domain would give it away.
    """
    end = "_known" if examples else ""
    for key, table in statistics.items():
        n, blocked = F.coalesce("_n", F.lit(0)), F.coalesce("_blocked", F.lit(0))
        features = features.join(table.select(key, F.col(f"n{end}").alias("_n"), F.col(f"blocked{end}").alias("_blocked")), key, "left")
        features = features.withColumns({f"{key}_block_share": (blocked + 1) / (n + 2), f"{key}_count": F.log1p(n)}).drop("_n", "_blocked")
    return features


def fit(labelled: DataFrame, iterations: int, depth: int) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="label", maxIter=iterations, maxDepth=depth, seed=7)
    return Pipeline(stages=[assembler, trees]).fit(labelled)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = RULES,
    examples_per_verdict: int = 10_000,
    iterations: int = 20,
    depth: int = 4,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, block_probability`` for every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. The classifier learns
    from at most ``examples_per_verdict`` different rule-decided URLs per verdict, chosen by hash; the
    statistics of suffixes and domains among its features come from all of them. If the
    rules yield examples of one verdict only, that verdict holds for all other URLs; without
    any example they are allowed. ``block_probability`` is null where a rule decides. Repeated
    rows stay repeated; a null URL has an empty host and path and is judged by the classifier.
    """
    judged = with_host_and_path(pages.select("page_id", "url")).withColumns({
        "rule": longest_rule(rules, "text"), "rule_verdict": longest_rule(rules, "verdict"),
    })

    def examples(verdict: str) -> DataFrame:
        chosen = judged.filter((F.col("rule_verdict") == verdict) & _is_example()).select("url", "host", "path").distinct()
        return chosen.orderBy(F.xxhash64("url"), "url").limit(examples_per_verdict)

    allowed = examples("allow").withColumn("label", F.lit(0.0))
    blocked = examples("block").withColumn("label", F.lit(1.0))
    labelled = stored(lexical_features(allowed.unionAll(blocked)), "url-examples")
    verdicts = {row["label"] for row in labelled.select("label").distinct().collect()}
    if len(verdicts) < 2:
        only = 1.0 if verdicts == {1.0} else 0.0
        scored = judged.withColumn("block_probability", F.lit(only))
    else:
        statistics = _suffix_statistics(judged)
        model = fit(_with_suffix_statistics(labelled, statistics, examples=True), iterations, depth)
        scored = model.transform(_with_suffix_statistics(lexical_features(judged), statistics))
        scored = scored.withColumn("block_probability", F.get(vector_to_array("probability"), F.lit(1)))
    by_method = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", by_method).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("block_probability")).alias("block_probability"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, source_dir, "pages", "page_id", "url"))
