"""The automaton scan finds the same documents as scoring every pair by itself."""

import math
import random
import re

import pytest

from clvforge.llm import term_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def plainly_ranked(docs, items, top=10):
    """Scores every query against every document, term by term."""
    listed = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs = sum(bool(t) for _, t in listed)
    n_all = sum(len(t) for _, t in listed)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, words in listed:
            score = 0
            for term in terms(text):
                df = sum(term in t for _, t in listed)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                damping = 25 + 75 * len(words) * n_docs // n_all if n_all else 25
                tf = words.count(term)
                score += weight * (10**9 * tf // (1000 * tf + 8 * damping)) if tf else 0
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:top], 1)]
    return rows


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1], r[3], r[2] is None, r[2] or 0))


@pytest.mark.parametrize("at_once", [3, 100_000])
def test_equals_scoring_every_pair(spark, monkeypatch, at_once):
    monkeypatch.setattr(term_search, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(term_search.query_blocks, "__defaults__", (at_once,))
    rng = random.Random(4)
    words = ["cat", "Cat", "category", "cät", "ÉTÉ", "été", "a", "b", "ab", "7", "x_y", "don't", "漢字", "\xa0z", "tie"]
    docs = [(i, rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=rng.randrange(0, 30)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (None, "cat tie"), (103, "cat tie"), (103, "cat tie"), (104, "tie " * 60_000)]
    items = [(1, "cat Cat category"), (2, "été, ab?"), (3, None), (4, ""), (5, "unheard"), (6, "tie x y"), (None, "漢字"), (7, "\xa0z a b")]
    found = term_search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as item"),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "2 as rank"),
    )
    assert in_order(found.collect()) == in_order(plainly_ranked(docs, items))


def test_without_rows(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert term_search.search_documents(docs.where("doc_id = 0"), items).count() == 0
    found = term_search.search_documents(docs, items.where("item_id = 0"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
