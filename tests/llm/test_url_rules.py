"""URL verdicts against a plain loop over all rules."""

import os
import re

from pyspark.sql import functions as F

from clvforge.llm import url_rules as ur


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    best = None
    for rule in ur.HOST_RULES:
        name, path_start = rule.name.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + path_start) and (not best or len(rule.name) > len(best.name)):
            best = rule
    if best:
        return host, path, best.name, best.verdict
    unwanted = any(re.search(rf"(^|[./_-]){p}($|[./_-])", (host + path).lower()) for p in ur.UNWANTED_PHRASES)
    return host, path, None, "block" if unwanted else "allow"


URLS = [
    None, "", "no-scheme.com/x", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x", "https://a.example.com/en/", "https://example.com/EN/",
    "https://example.com/en", "https://notexample.com/en/", "https://example.com/en/?q=/x", "https://x.net/es/1", "https://x.net/fr/", "https://x.net/es", "https://net/es/a#b",
    "http://spam-farm.example.org/en/1", "http://example.org/cheap-pills/1", "http://cheap-pillsbury.org/", "http://É.org:80/A?x://y", "a://b://c/d", "x" * 100_000 + "://h.com/", "http://com./",
]


def test_odd_rows(spark):
    rows = [(i, u) for i, u in enumerate(URLS)] + [(1, ""), (None, "http://a.com/")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit(1)).withColumn("rule", F.lit(None))
    found = sorted(map(tuple, ur.judge_urls(pages).collect()), key=str)
    assert found == sorted(((i, *plain(u)) for i, u in rows), key=str)
    assert ur.judge_urls(pages.where("page_id = -1")).count() == 0


def test_unwanted_sites_of_any_name(spark):
    unwanted = ["poker-online.org", "a.org/buy-followers/", "x.org/best-betting", "adult-dating.org"]
    fine = ["a.org/essays", "a.org/best-practices", "pokerface.org", "a.org/loans-explained", "b.org/adult-education"]
    pages = spark.createDataFrame([(i, f"https://{u}") for i, u in enumerate(unwanted + fine)], "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in ur.judge_urls(pages).collect()}
    assert [verdicts[i] for i in range(len(verdicts))] == ["block"] * len(unwanted) + ["allow"] * len(fine)


def test_rules_are_filed_under_their_rarest_word():
    index = ur.RuleIndex(ur.HOST_RULES[:2], {"com": 9, "en": 5, "example": 7})
    assert {w: [r.name for r, _ in rules] for w, rules in index.by_word.items()} == {"com": ["com/"], "en": ["example.com/en/"]}


def test_pages_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(os.path.join(folder, "pages.parquet")).select("page_id", "url").collect()
    found = ur.judged_pages(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((r.page_id, *plain(r.url)) for r in rows), key=str)
    assert len({(r.rule, r.verdict) for r in found}) > 4
