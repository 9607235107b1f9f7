"""Finds licence notices in texts, also misspelt ones, and says where they are.

Each notice may be quoted with a bounded number of edits. Cut into one part more than that, at
least one part must stand in the text unchanged, so the exact places of all parts, found in one
pass with an automaton, are the only ones worth a closer look. There the ``regex`` library
matches the whole notice with its bounded number of errors and reports the span. A notice that
allows no edits is a single part.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
PLAIN = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))

FOUND = """n_words long, notices array<struct<
    label: string, notice: string, first_word: long, last_word: long, start: long, end: long, edits: int>>"""


@dataclass(frozen=True)
class Notice:
    """Words of a notice, in lower case with single spaces, and how many characters may differ."""

    label: str
    text: str
    edits: int = 0


# The names of licences as they are, and the sentences by which works are put under a licence.
NOTICES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
    Notice("mit", "under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "software distributed under the license is distributed on an as is basis", 7),
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu", 6),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 7),
    Notice("bsd", "under the bsd license", 1),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 7),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("unlicense", "free and unencumbered software released into the public domain", 6),
    Notice("cc", "licensed under cc by", 1),
    Notice("cc", "licensed under cc0", 1),
    Notice("cc", "creative commons attribution", 2),
    Notice("cc", "creative commons license", 2),
)


@dataclass(frozen=True)
class Match:
    """A notice in a text: the numbers of its first and last word, and the edits it took."""

    notice: Notice
    first: int
    last: int
    edits: int


class NoticeFinder:
    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        self.seeds = ahocorasick.Automaton()
        held: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            if notice.edits:
                cuts = [len(notice.text) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
                for a, b in zip(cuts, cuts[1:]):
                    held.setdefault(notice.text[a:b], []).append((number, a))
            else:
                held.setdefault(f" {notice.text} ", []).append((number, -1))
        for seed, uses in held.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()
        # Spaces stand outside the part that may have errors, so a match is made of whole words.
        self.patterns = [regex.compile(rf"(?b) (?:{regex.escape(n.text, literal_spaces=True)}){{e<={n.edits}}} ") for n in notices]

    def regions(self, text: str) -> dict[int, list[tuple[int, int]]]:
        """Of each notice, the parts of ``text`` that can hold it, by the seeds found there."""
        starts: dict[int, set[int]] = {}
        for end, (size, uses) in self.seeds.iter(text):
            for number, offset in uses:
                starts.setdefault(number, set()).add(end + 1 - size - offset)
        found: dict[int, list[tuple[int, int]]] = {}
        for number, places in starts.items():
            notice = self.notices[number]
            # Edits before the seed shift where the notice starts, edits after it where it ends.
            size, slack = len(notice.text) + notice.edits + 1, notice.edits + 1
            for start in sorted(places):
                low, high = max(0, start - slack), min(len(text), start + size)
                parts = found.setdefault(number, [])
                if notice.edits and parts and low <= parts[-1][0] + 2 * slack:
                    parts[-1] = (parts[-1][0], high)
                else:
                    parts.append((low, high))
        return found

    def find(self, text: str) -> list[Match]:
        """Every notice in a text of lower-case words that single spaces surround."""
        matches = {}
        for number, parts in self.regions(text).items():
            for low, high in parts:
                if m := self.patterns[number].search(text, low, high):
                    first = text.count(" ", 0, m.start() + 1) - 1
                    last = first + text.count(" ", m.start() + 1, m.end()) - 1
                    matches[number, first] = Match(self.notices[number], first, last, sum(m.fuzzy_counts))
        return sorted(matches.values(), key=lambda m: (m.first, m.last, m.notice.text))


@lru_cache(maxsize=4)
def notice_finder(notices: tuple[Notice, ...]) -> NoticeFinder:
    """One finder per worker process."""
    return NoticeFinder(notices)


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The licence notices in every row of ``docs`` (doc_id, text).

    The result has doc_id, n_words and, by place, an array of notices: label, the notice as
    listed, first_word and last_word (numbered from 0), start and end in the text (in code points,
    end exclusive), and edits. Letters and digits of any script make up words, and A-Z count as lower
    case. A null or empty text has no words and no notices. Repeated rows and null doc_ids are
    treated like any other row, and other columns are ignored.
    """

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        finder = notice_finder(notices)
        counts, listed = [], []
        for text in texts:
            words = (text or "").encode("utf-8").translate(PLAIN).split()
            matches = finder.find(f" {b' '.join(words).decode('utf-8')} ")
            # Only texts with a notice need the places of their words.
            spans = [m.span() for m in WORD.finditer(text)] if matches else []
            counts.append(len(words))
            listed.append([
                {"label": m.notice.label, "notice": m.notice.text, "first_word": m.first, "last_word": m.last,
                 "start": spans[m.first][0], "end": spans[m.last][1], "edits": m.edits}
                for m in matches
            ])
        return pd.DataFrame({"n_words": counts, "notices": listed})

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Of every document: the licences it names, where their exact names stand, and how sure that is.

    The score is 0 without a notice, else 1 less the share of the best one's characters that differ.
    """
    names = [n.text for n in NOTICES if not n.edits]
    found = find_notices(read_table(spark, folder, "documents"))

    def labels(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.withColumn("named", F.filter("notices", lambda n: n["notice"].isin(names))).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(F.transform("named", lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform("named", lambda n: n["first_word"])).alias("last_word"),
        labels("named").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["notice"]))), F.lit(0.0)).alias("score"),
        "notices",
    )
