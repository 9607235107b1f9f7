"""Ranked search of all documents for a set of query texts, without an index of the documents.

The terms of the queries form an Aho-Corasick automaton, in which a space guards both ends of
every term, so that only whole terms match. Spark sends it to the tasks, which read each text
once and get the counts of all query terms together. A first scan counts how many documents have
each term; a second one scores every document and keeps the best of each task. Both scans see
every document, and nothing about single documents is stored between them.

Queries are taken in blocks of a bounded number of terms, so the automaton has a bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvforge.llm.tables import gathered, read_table

# A term is made of letters and digits of any script; everything else in ASCII stands between terms.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
PLAIN = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))
TERMS_AT_ONCE = 100_000
SCORES_AT_ONCE = 2_000_000
BYTES_AT_ONCE = 8_000_000
TOP = 10
# How strongly a long document is marked down, in hundredths.
LENGTH_SHARE = 75
RESULT = "item_id long, rank int, doc_id long, score long"


def plain(text: str | None) -> bytes:
    """The text in UTF-8 with A-Z in lower case and one space for each separator, also at both ends."""
    return b" " + (text or "").encode("utf-8", "surrogatepass").translate(PLAIN) + b" "


def count_terms(spaced: bytes) -> int:
    inside = np.frombuffer(spaced, np.uint8) != 32
    return int(np.count_nonzero(inside[1:] & ~inside[:-1]))


@dataclass
class QueryBlock:
    """Queries, the automaton of their terms, and for each term the queries that have it.

    ``starts`` has where each term's part of ``places`` (query) and ``repeats`` begins.
    """

    item_ids: list[int | None]
    automaton: ahocorasick.Automaton
    starts: np.ndarray
    places: np.ndarray
    repeats: np.ndarray


def query_block(items: list[tuple[int | None, list[bytes]]]) -> QueryBlock:
    terms: dict[bytes, dict[int, int]] = {}
    for place, (_, words) in enumerate(items):
        for word in words:
            held = terms.setdefault(word, {})
            held[place] = held.get(place, 0) + 1
    automaton = ahocorasick.Automaton()
    for number, word in enumerate(terms):
        # One character for each byte, which is all the automaton has to tell apart.
        automaton.add_word(f" {word.decode('latin-1')} ", number)
    if terms:
        automaton.make_automaton()
    starts = np.cumsum([0, *map(len, terms.values())])
    pairs = np.array([pair for held in terms.values() for pair in held.items()], dtype=np.int64).reshape(-1, 2)
    return QueryBlock([i for i, _ in items], automaton, starts, pairs[:, 0], pairs[:, 1])


def query_blocks(items: DataFrame, most: int = TERMS_AT_ONCE) -> Iterator[QueryBlock]:
    """The queries in blocks of about ``most`` terms; a longer query is alone."""
    block: list[tuple[int | None, list[bytes]]] = []
    size = 0
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        words = plain(text).split()
        if block and size + len(words) > most:
            yield query_block(block)
            block, size = [], 0
        block.append((item_id, words))
        size += len(words) + 1
    if block:
        yield query_block(block)


@dataclass
class Counted:
    """Some documents: their rows, numbers of terms, and how often each has which query term."""

    rows: pd.DataFrame
    sizes: np.ndarray
    doc: np.ndarray
    term: np.ndarray
    times: np.ndarray


def counted_documents(batches: Iterator[pd.DataFrame], block: QueryBlock) -> Iterator[Counted]:
    number = itemgetter(1)
    n_terms = len(block.starts) - 1
    most_docs = max(1, SCORES_AT_ONCE // len(block.item_ids))

    def counted(rows: pd.DataFrame, sizes: list[int], found: list[np.ndarray]) -> Counted:
        doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
        pairs, times = np.unique(doc * n_terms + np.concatenate(found), return_counts=True)
        return Counted(rows, np.array(sizes), pairs // max(n_terms, 1), pairs % max(n_terms, 1), times)

    for batch in batches:
        first, size, sizes, found = 0, 0, [], []
        for at, text in enumerate(batch["text"]):
            spaced = plain(text)
            hits = map(number, block.automaton.iter(spaced.decode("latin-1"))) if n_terms else ()
            found.append(np.fromiter(hits, np.int64))
            sizes.append(count_terms(spaced))
            size += len(spaced)
            if size > BYTES_AT_ONCE or len(found) == most_docs:
                yield counted(batch.iloc[first : at + 1], sizes, found)
                first, size, sizes, found = at + 1, 0, [], []
        if found:
            yield counted(batch.iloc[first:], sizes, found)


def document_counts(docs: DataFrame, shipped) -> tuple[int, int, np.ndarray]:
    """How many documents have any term, how many terms all have, and how many have each query term."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shipped.value
        held = np.zeros(len(block.starts) + 1, dtype=np.int64)
        for some in counted_documents(batches, block):
            held[:-2] += np.bincount(some.term, minlength=len(held) - 2)
            held[-2:] += [np.count_nonzero(some.sizes), some.sizes.sum()]
        known = np.flatnonzero(held)
        yield pd.DataFrame({"term": known, "n": held[known]})

    counts = np.zeros(len(shipped.value.starts) + 1, dtype=np.int64)
    for row in docs.select("text").mapInPandas(each, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def term_weights(n_docs: int, held: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], dtype=np.int64)


class BestDocuments:
    """The ``top`` best documents of each query so far, equal scores by the smaller id."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        self.least = np.ones(n_items, dtype=np.int64)
        self.kept = pd.DataFrame({"item": [], "score": [], "missing": [], "doc_id": []}, dtype=np.int64)

    def add(self, scores: np.ndarray, rows: pd.DataFrame) -> None:
        doc, item = np.nonzero(scores >= self.least)
        if not len(doc):
            return
        new = pd.DataFrame({"item": item, "score": scores[doc, item], "missing": rows["missing"].to_numpy()[doc].astype(np.int64), "doc_id": rows["doc_id"].to_numpy()[doc]})
        every = pd.concat([self.kept, new]).sort_values(["item", "score", "missing", "doc_id"], ascending=[True, False, True, True])
        place = every.groupby("item").cumcount()
        self.kept = every[place < self.top]
        last = every[place == self.top - 1]
        self.least[last["item"]] = last["score"]


def best_of_block(docs: DataFrame, block: QueryBlock, top: int) -> DataFrame:
    """The best documents for each query of one block."""
    shipped = docs.sparkSession.sparkContext.broadcast(block)
    n_docs, n_all, held = document_counts(docs, shipped)
    weights = term_weights(n_docs, held)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shipped.value
        best = BestDocuments(len(block.item_ids), top)
        for some in counted_documents(batches, block):
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * some.sizes * n_docs // max(n_all, 1)
            share = weights[some.term] * (1_000_000_000 * some.times // (1000 * some.times + 8 * damping[some.doc]))
            # Each term of a document counts for every query that has it.
            first, fans = block.starts[some.term], np.diff(block.starts)[some.term]
            at = np.arange(fans.sum()) + np.repeat(first - (np.cumsum(fans) - fans), fans)
            scores = np.zeros(len(some.rows) * len(block.item_ids), dtype=np.int64)
            np.add.at(scores, np.repeat(some.doc * len(block.item_ids), fans) + block.places[at], np.repeat(share, fans) * block.repeats[at])
            best.add(scores.reshape(len(some.rows), -1), some.rows)
        yield best.kept

    ids = F.col("doc_id").cast("long")
    plain_docs = docs.select(ids.isNull().alias("missing"), F.coalesce(ids, F.lit(0)).alias("doc_id"), "text")
    found = plain_docs.mapInPandas(each, "item long, score long, missing long, doc_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "missing", "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame(list(enumerate(block.item_ids)), "item long, item_id long")
    return ranked.join(names, "item").select("item_id", "rank", F.when(F.col("missing") == 0, F.col("doc_id")).alias("doc_id"), "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best rows of ``docs`` (doc_id, text) for each
    row of ``items`` (item_id, text).

    A score sums, over the query's terms with repeats, the term's rarity times its count in the
    document, which saturates, and sooner in short documents. Documents without a term of the
    query have no score and are not returned, so a null or empty query or text finds nothing.
    Equal scores go by the smaller doc_id, a missing one last. Repeated rows of either table
    count, and are ranked, each for itself. Other columns are ignored. Without documents or
    queries the result is empty.
    """
    blocks = query_blocks(items)
    return gathered(docs.sparkSession, (best_of_block(docs, block, top) for block in blocks), RESULT)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are most like each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
