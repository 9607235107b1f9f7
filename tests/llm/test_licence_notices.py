"""Notices are found wherever a check of every place in a text finds them."""

import os
import random
import re

from clvforge.llm import licence_notices as licences
from clvforge.llm.licence_notices import Notice, NoticeFinder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def fewest_edits(words, notice):
    """The fewest edits that turn any run of whole words into the notice."""
    size = len(notice.text.split())
    spans = (" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 1, min(len(words), a + size + notice.edits + 1) + 1))
    return min((edits_between(s, notice.text) for s in spans if abs(len(s) - len(notice.text)) <= notice.edits), default=99)


def misspelt(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at : at + 1] = rng.choice([[], ["x"], [letters[at], "e"], [" "]])
    return "".join(letters)


def test_equals_a_check_of_every_place():
    rng = random.Random(5)
    notices = (Notice("a", "under the mit license", 2), Notice("b", "free software for any purpose", 4), Notice("c", "mit license"), Notice("d", "aaaa aaaa", 2))
    finder = NoticeFinder(notices)
    seen = 0
    for _ in range(400):
        notice = rng.choice(notices)
        parts = rng.choices(["this", "license", "the", "mit", "under", "free soft", "aaa"], k=rng.randrange(0, 5))
        parts.insert(rng.randrange(len(parts) + 1), misspelt(rng, notice.text, rng.randrange(0, notice.edits + 3)))
        words = " ".join(parts).split()
        found = {}
        for m in finder.find(f" {' '.join(words)} "):
            assert edits_between(" ".join(words[m.first : m.last + 1]), m.notice.text) == m.edits <= m.notice.edits
            found[m.notice] = min(m.edits, found.get(m.notice, 99))
        expected = {n: fewest_edits(words, n) for n in notices}
        assert found == {n: e for n, e in expected.items() if e <= n.edits}
        seen += len(found)
    assert seen > 200


def named_places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0], ",".join(sorted({p[1] for p in places}))


def test_documents_table(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    rows = licences.licences_of_documents(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == named_places(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and (r.score > 0) == (r.labels != "")


def test_odd_rows(spark):
    # Notices made up for this test, some misspelt on purpose.
    texts = [
        (1, None), (2, ""), (3, "MIT-License, mit license MIT  LICENSE"), (4, "Summit license"), (5, "é 漢 relased under teh MIT license!"),
        (6, "word " * 50_000 + "GNU General\nPublic licence"), (7, "Apache\x00License"), (7, "Apache\x00License"), (None, "mit license"),
        (2**60 + 1, "the mitlicense"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as n_words", "'x' as notices")
    rows = licences.find_notices(docs).collect()
    found = {r.doc_id: [(n.notice, text[n.start : n.end], n.edits) for n in r.notices] for r, (_, text) in zip(rows, texts)}
    assert [r.doc_id for r in rows] == [t[0] for t in texts]
    assert found[1] == found[2] == found[4] == found[2**60 + 1] == []
    assert found[3] == [("mit license", "MIT-License", 0), ("mit license", "mit license", 0), ("mit license", "MIT  LICENSE", 0)]
    assert found[5] == [("under the mit license", "under teh MIT license", 2), ("mit license", "MIT license", 0)]
    assert found[6] == [("gnu general public license", "GNU General\nPublic licence", 1)]
    assert found[7] == [("apache license", "Apache\x00License", 0)] and found[None] == [("mit license", "mit license", 0)]
    assert licences.find_notices(docs.where("doc_id = -1")).count() == 0
