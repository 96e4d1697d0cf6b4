"""URL rules against plain Python, and the classifier on held-out URLs."""

import re

from pyspark.sql import functions as F

from riskweave.llm.url_filter import RULES, Rule, judge_urls

SCHEMA = "page_id long, url string, host string, label string"


def by_rule(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best and best.verdict


def test_rules_and_parts(spark):
    urls = [
        None, "", "no scheme", "http://", "http://EXAMPLE.com", "http://EXAMPLE.com/", "http://a.example.com/en/x?q#f",
        "http://www.example.com/en/", "https://www.www.example.com/en/1", "http://xexample.com/en/", "http://b.net/es/1", "http://b.net/es",
        "http://net/fr/", "http://É.ÉX.net/fr/?a://b/c", "http://h?x/y", "http://h#x/y", "http://a.com:80/", "x://a.com/p\nq#\n", "http://c.org/de/",
    ]
    rows = judge_urls(spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], SCHEMA)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = by_rule(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_without_examples_urls_are_allowed(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = judge_urls(spark.createDataFrame([(1, "http://a.org/", "", ""), (1, None, "", "")], SCHEMA)).collect()
    assert [r.verdict for r in rows] == ["allow", "allow"]


def test_classifier_learns_from_lexical_features(spark):
    # Invented addresses: blocked ones lie deep, with many digits and parameters.
    good = F.format_string("http://site%d.com/story/page", F.pmod("id", F.lit(40)))
    bad = F.format_string("http://s%d.net/es/%d/%d/%d/?a=%d&b=%d", *[F.pmod(F.xxhash64("id", F.lit(k)), F.lit(10**6)) for k in range(6)])
    ruled = spark.range(1200).select(F.col("id").alias("page_id"), F.when(F.col("id") % 2 == 0, good).otherwise(bad).alias("url"))
    unseen = ruled.select((F.col("page_id") + 10_000).alias("page_id"), F.regexp_replace(F.regexp_replace("url", r"\.net/es/", ".org/xx/"), r"\.com/", ".org/").alias("url"))
    rows = judge_urls(ruled.unionAll(unseen)).filter("page_id >= 10000").collect()
    right = sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in rows)
    assert all(r.rule is None for r in rows) and right >= 0.9 * len(rows)


def test_domains_outside_the_sample_count(spark):
    # Invented addresses: nothing but the domain tells whether a page without a rule is like the blocked ones.
    rules = [Rule("allow", "net/ab/"), Rule("block", "net/ba/")]
    site, page = F.pmod("id", F.lit(400)) + 100, F.floor(F.col("id") / 400)
    folder = F.when(page == 5, "xy").when(F.pmod(F.xxhash64(site), F.lit(2)) == 0, "ab").otherwise("ba")
    pages = spark.range(2400).select(site.alias("page_id"), F.format_string("http://d%d.net/%s/%d", site, folder, page).alias("url"))
    rows = judge_urls(pages, rules, examples_per_verdict=50).collect()
    blocked = {r.page_id for r in rows if r.rule == "net/ba/"}
    unruled = [r for r in rows if r.rule is None]
    assert len(unruled) == 400 and sum((r.verdict == "block") == (r.page_id in blocked) for r in unruled) >= 380


def test_one_page_per_domain(spark):
    # Invented addresses: every page has a domain of its own, so only the URL's shape tells.
    rules = [Rule("allow", "net/"), Rule("block", "com/")]
    shape = F.when(F.col("id") % 2 == 0, F.lit("/read/story")).otherwise(F.format_string("/%d/%d/?a=%d&b=1", F.xxhash64("id") % 999, "id", "id"))
    end = F.when(F.col("id") >= 2000, "org").when(F.col("id") % 2 == 0, "net").otherwise("com")
    pages = spark.range(2600).select(F.col("id").alias("page_id"), F.concat(F.lit("http://d"), F.col("id"), F.lit("."), end, shape).alias("url"))
    repeated = pages.unionAll(pages.filter("page_id = 1").crossJoin(spark.range(5000)).select("page_id", "url"))
    rows = judge_urls(repeated, rules, examples_per_verdict=800).filter("rule is null").collect()
    assert len(rows) == 600 and sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in rows) >= 540
