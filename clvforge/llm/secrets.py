"""Secrets in texts: clear ones by their form, weak ones by the company they keep.

Assignments to secret-sounding names, cloud access keys and long hexadecimal strings are
reported wherever they stand. An account name, a random-looking string or a server address
alone says little, so such a weak candidate is reported only when its counterparts lie within
the same scope: an account name with a secret, a random string with an account name, an
address with both. The scope is the paragraph or block of settings, which blank lines end, and
a stretch of text around the candidate beyond it. Finding them is an interval join on sorted spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.tables import read_table

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

ACCOUNT = re.compile(r"""\b(?:user(?:name|_id)?|login|account|client_?id|access_?(?:key_?)?id)["']?\s{0,4}[:=]\s{0,4}["']?[\w.@+-]{3,}""", re.ASCII | re.IGNORECASE)
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = re.compile(r"""\b(?:https?|ftp|ssh|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b""", re.ASCII)

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "account", "random", "endpoint")
BASE_KINDS = KINDS[:3]
# Characters around a candidate that belong to its scope in any case. White space that is longer
# than this ends a block like a blank line.
SCOPE = 200
REDACTED = "[redacted]"
SPAN = "struct<kind:string,start:int,end:int>"

Span = tuple[int, int]


def looks_random(value: str) -> bool:
    """At least two of capitals, small letters and digits, changing between them often."""
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" for c in value if c.isalnum()]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return len(set(kinds)) >= 2 and 4 * changes >= len(kinds)


def scopes(text: str, scope: int) -> Callable[[Span], Span]:
    """Gives a span's scope: its block, and ``scope`` characters to both sides at least."""
    gaps = [m.span() for m in re.finditer(rf"\n[^\S\n]*\n|\s{{{scope + 1},}}", text)]
    starts, ends = [s for s, _ in gaps], [e for _, e in gaps]

    def around(span: Span) -> Span:
        before, after = bisect_right(ends, span[0]), bisect_left(starts, span[1])
        low, high = ends[before - 1] if before else 0, starts[after] if after < len(starts) else len(text)
        return min(low, span[0] - scope), max(high, span[1] + scope)

    return around


def near(spans: list[Span], others: list[Span], around: Callable[[Span], Span]) -> list[Span]:
    """The ``spans`` with one of ``others``, not itself, in the scope that ``around`` gives.

    ``others`` are sorted by start. The one that reaches furthest among those starting before
    the scope ends decides, so long lists cost one search each.
    """
    starts, reach = [s for s, _ in others], []
    for _, end in others:
        reach.append(max(end, reach[-1]) if reach else end)
    out = []
    for span in spans:
        low, high = around(span)
        after = bisect_right(starts, high)
        if after and reach[after - 1] >= low:
            out.append(span)
    return out


def apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The ``spans`` that overlap none of ``taken``, which are sorted by start."""
    starts, reach = [s for s, _ in taken], []
    for _, end in taken:
        reach.append(max(end, reach[-1]) if reach else end)
    return [(s, e) for s, e in spans if not (n := bisect_left(starts, e)) or reach[n - 1] <= s]


def find_secrets(text: str | None, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start and then kind."""
    text = text or ""
    found: dict[str, list[Span]] = {
        "assign": [m.span() for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE],
        "access": [m.span() for m in ACCESS_KEY.finditer(text)],
        "hex": [m.span() for m in HEXADECIMAL.finditer(text)],
    }
    accounts = [m.span() for m in ACCOUNT.finditer(text)] if "=" in text or ":" in text else []
    if accounts or found["access"]:
        clear = sorted(span for spans in found.values() for span in spans)
        accounts = apart(accounts, clear)
        names = sorted(accounts + found["access"])
        random = apart([m.span() for m in RANDOM.finditer(text) if looks_random(m[0])], sorted(clear + accounts))
        secrets = sorted(random + found["assign"] + found["hex"])
        around = scopes(text, scope)
        found["account"] = near(accounts, secrets, around)
        found["random"] = near(random, names, around)
        endpoints = apart([m.span() for m in ENDPOINT.finditer(text)], sorted(clear + random))
        found["endpoint"] = near(near(endpoints, names, around), secrets, around)
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(((k, *span) for k, spans in found.items() for span in spans), key=lambda s: (s[1], order[s[0]], s[2]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every stretch covered by ``spans``, which are sorted by start, replaced."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column, scope: int = SCOPE) -> Column:
    """Array of (kind, start, end) of the secrets in a text; empty for null."""

    @F.pandas_udf(f"array<{SPAN}>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, scope)] for t in texts], dtype=object)

    return spans(text)


def redacted(text: Column, scope: int = SCOPE) -> Column:
    """The text without its secrets; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t, find_secrets(t, scope)) for t in texts], dtype=object)

    return clean(text)


def report_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Counts and places of the secrets in every row of ``docs`` (doc_id, text).

    n_assign, n_access and n_hex count the clear kinds, base_sha256 is the digest of their
    listed places, and ``spans`` lists the places of all kinds. A null or empty text has none:
    counts 0 and an empty list. Repeated rows and null doc_ids are reported like any other row,
    and other columns are ignored.
    """
    spans = docs.select("doc_id", secret_spans(F.col("text"), scope).alias("found"))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return spans.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return report_secrets(read_table(spark, folder, "documents"))
