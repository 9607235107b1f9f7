"""Verdicts on URLs from rules that are found through their rarest word.

Every rule has literal words that a URL must contain to fit it. A rule is filed under the one
of its words that the fewest URLs contain, so a URL's own words fetch the few rules that could
fit, and only those run their regular expression. The cost per URL hardly grows with the rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.tables import read_table

WORD = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path; ``words`` are those it cannot match without."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]


def host_rule(name: str, verdict: str) -> UrlRule:
    """A rule written as host and path, such as ``example.com/en/``: the host with all its
    subdomains, and every path that starts with the rule's."""
    host, slash, path = name.partition("/")
    # The last word of the path may go on in a URL unless the rule closes it.
    whole = path if path.endswith("/") else path[: path.rfind("/") + 1]
    words = re.findall(WORD, f"{host}/{whole}".lower())
    return UrlRule(name, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(words))


def phrase_rule(phrase: str, verdict: str = "block") -> UrlRule:
    """A rule for a hyphenated phrase that stands alone anywhere in a host or path."""
    return UrlRule(phrase, verdict, rf"(?i)(?:^|[./_-]){re.escape(phrase)}(?=$|[./_-])", tuple(re.findall(WORD, phrase)))


#: Of the rules that fit, the longest decides.
HOST_RULES = (
    host_rule("com/", "allow"),
    host_rule("example.com/en/", "block"),
    host_rule("www.example.com/en/", "allow"),
    host_rule("net/es/", "block"),
    host_rule("net/fr/", "block"),
)
#: Phrases of sites that are no use as text; they decide where no host rule fits. Some words are
#: enough by themselves, others only together with what is said of them.
UNWANTED_WORDS = (
    "casino", "casinos", "poker", "roulette", "blackjack", "bingo", "sportsbook", "jackpot", "porn", "porno", "xxx", "hentai", "escorts", "viagra", "cialis", "adserver",
)
OFFERS = ("free", "cheap", "buy", "online", "best", "instant", "discount")
GOODS = ("bets", "betting", "slots", "lottery", "pills", "pharmacy", "steroids", "loans", "followers", "likes", "backlinks", "essays", "replicas")
UNWANTED_PHRASES = (
    *UNWANTED_WORDS,
    *(f"{offer}-{goods}" for offer in OFFERS for goods in GOODS),
    *(f"{ad}-{use}" for ad in ("ad", "ads") for use in ("server", "track", "tracker", "click", "clicks", "network", "redirect")),
    *(f"adult-{kind}" for kind in ("x", "cams", "chat", "dating", "movies", "videos")),
    "payday-loans", "replica-watches", "spam-farm", "link-farm",
)
PHRASE_RULES = tuple(map(phrase_rule, UNWANTED_PHRASES))


class RuleIndex:
    """Rules under their rarest word; ``frequency`` has how many URLs contain each word."""

    def __init__(self, rules: tuple[UrlRule, ...], frequency: dict[str, int]):
        self.by_word: dict[str, list[tuple[UrlRule, re.Pattern]]] = {}
        for rule in rules:
            rarest = min(rule.words, key=lambda w: (frequency.get(w, 0), w))
            self.by_word.setdefault(rarest, []).append((rule, re.compile(rule.pattern)))

    def fitting(self, host: str, path: str) -> list[UrlRule]:
        place = host + path
        words = set(re.findall(WORD, place.lower())).intersection(self.by_word)
        return [rule for word in words for rule, pattern in self.by_word[word] if pattern.search(place)]


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty for a null or a URL without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def word_frequency(pages: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, int]:
    """How many URLs contain each word of the rules: one row per such word."""
    words = sorted({w for rule in rules for w in rule.words})
    found = F.array_intersect(F.regexp_extract_all(F.lower("url"), F.lit(WORD), F.lit(0)), F.array(*map(F.lit, words)))
    return {r.word: r["count"] for r in pages.select(F.explode(found).alias("word")).groupBy("word").count().collect()}


def judge_urls(pages: DataFrame, host_rules: tuple[UrlRule, ...] = HOST_RULES, phrase_rules: tuple[UrlRule, ...] = PHRASE_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    The longest host rule that fits gives ``rule`` and the verdict. Where none fits, ``rule``
    is null and a URL is blocked if a phrase rule fits and allowed if not. A null or malformed
    URL has an empty host and path and is allowed. Repeated rows and null page_ids are judged
    like any other row, and other columns are ignored.
    """
    rules = (*host_rules, *phrase_rules)
    frequency = word_frequency(pages, rules)
    by_host = {rule.name for rule in host_rules}

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(rules, frequency)
        for batch in batches:
            rows = []
            for url in batch["url"]:
                host, path = split_url(url)
                fitting = index.fitting(host, path)
                own = max((r for r in fitting if r.name in by_host), key=lambda r: len(r.name), default=None)
                verdict = own.verdict if own else "block" if any(r.verdict == "block" for r in fitting) else "allow"
                rows.append((host, path, own and own.name, verdict))
            out = pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)
            out.insert(0, "page_id", batch["page_id"].to_numpy())
            yield out

    return pages.select("page_id", "url").mapInPandas(each, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
