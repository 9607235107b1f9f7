"""Best-fit packing of tokenised documents into sequences of a fixed length.

The packing is planned on the histogram of piece lengths, which has at most one entry per
possible length however many documents there are. For the longest length left, the plan looks
up one, two or three available lengths that fill the gap exactly and uses that combination as
often as the counts allow. A gap without an exact complement is filled best-fit, with the longest
pieces that it still takes. The pieces are then numbered within their length across all
partitions, and the number alone says where a piece goes.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvforge.llm.tables import materialised, read_table

CAPACITY = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"

# Words that lower-casing and splitting treat alike wherever they stand: unaccented and Latin-1
# letters, digits, and ASCII punctuation without the apostrophe, which can open a contraction.
PLAIN_WORD = re.compile(r"(?:[A-Za-zÀ-ÖØ-öø-ÿ]|[0-9]|[!-&(-/:-@\[-`{-~])*")
PLAIN_PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")
REMEMBERED_WORDS = 800_000


class Remembered(dict):
    """Makes the value of a key it has not met, and keeps it."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value


class WordEncoder:
    """Token ids of whole texts, remembering the ids of words it has met.

    The tokenizer drops white space and never joins what it separates, so the ids of a text
    are those of its words in order.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words = Remembered(self.word)
        self.parts = Remembered(self.part)

    def part(self, part: str) -> bytes:
        spelled = part if part.isascii() else self.byte_letters.pre_tokenize_str(part)[0][0]
        ids = [t.id for t in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self.parts[word.lower()]
        if PLAIN_WORD.fullmatch(word):
            return b"".join(map(self.parts.__getitem__, PLAIN_PARTS.findall(word.lower())))
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.parts.clear()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so later tasks find the words that earlier ones met."""
    return WordEncoder(tokenizer_json)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of at most ``capacity`` ids, with its task and its place in that task's
    pieces of the same length. The tokenizer file is read once and sent to the tasks."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(shipped.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        task = TaskContext.get().partitionId()
        places = np.zeros(capacity + 1, dtype=np.int64)
        step = 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, places[length]))
                    places[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return plain.mapInPandas(each, PIECES)


@dataclass
class Bundle:
    """``times`` sequences with the same content: (length, copies) parts and the room left."""

    times: int
    room: int
    parts: list[tuple[int, int]]


def exact_complement(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, the largest ones first.

    ``counts[n]`` is how many pieces of length n are left. Looking up ``gap - n`` for every n at
    once answers a pair; a triple is a length whose remaining gap has a pair.
    """
    if counts[gap]:
        return (gap,)

    def pair(total: int) -> tuple[int, int] | None:
        low = np.arange(1, total // 2 + 1)
        fits = np.flatnonzero((counts[low] > 0) & (counts[total - low] > (low == total - low)))
        return (total - int(low[fits[0]]), int(low[fits[0]])) if fits.size else None

    if found := pair(gap):
        return found
    for largest in np.flatnonzero(counts[: max(gap - 1, 0)])[::-1].tolist():
        if 3 * largest < gap:
            break
        counts[largest] -= 1
        rest = pair(gap - largest)
        counts[largest] += 1
        if rest:
            return (largest, *rest)
    return None


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Bundle]:
    """Sequences for every piece counted in ``histogram`` (length to number of pieces)."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        counts[length] = n
    bundles: list[Bundle] = [Bundle(int(counts[capacity]), 0, [(capacity, 1)])] if counts[capacity] else []
    counts[capacity] = 0
    while (left := np.flatnonzero(counts)).size:
        longest = int(left[-1])
        counts[longest] -= 1
        lengths = (longest, *(exact_complement(counts, capacity - longest) or best_fit(counts, capacity - longest)))
        counts[longest] += 1
        copies = {n: lengths.count(n) for n in lengths}
        times = min(int(counts[n]) // k for n, k in copies.items())
        for n, k in copies.items():
            counts[n] -= times * k
        bundles.append(Bundle(times, capacity - sum(lengths), list(copies.items())))
    return bundles


def best_fit(counts: np.ndarray, gap: int) -> list[int]:
    """Available lengths that together fit into ``gap``: the longest first, each as often as it can."""
    chosen = []
    while (fits := np.flatnonzero(counts[: gap + 1])).size:
        length = int(fits[-1])
        copies = min(gap // length, int(counts[length]))
        chosen += [length] * copies
        gap -= copies * length
        # A length that is left over after this is longer than the gap, or used up.
        if gap >= length:
            counts = counts.copy()
            counts[length] = 0
    return chosen


def placements(bundles: list[Bundle]) -> pd.DataFrame:
    """Where pieces go: those of a length numbered from ``first`` up to the next row's ``first``
    fill sequences from ``sequence`` on, ``copies`` to each, starting at ``offset``."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for bundle in bundles:
        offset = 0
        for length, copies in bundle.parts:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset, copies))
            used[length] = first + copies * bundle.times
            offset += length * copies
        sequence += bundle.times
    table = pd.DataFrame(rows, columns=["length", "first", "sequence", "offset", "copies"], dtype=np.int64)
    return table.sort_values(["length", "first"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of ``docs``.

    A document is its ids followed by ``end_id``; only a longer one than ``capacity`` is cut. A
    null or empty text is the end id alone. Repeated rows and null doc_ids are packed like any
    other row; an empty table gives an empty result; other columns than doc_id and text are
    ignored. Sequences are gapless from offset 0 and hold at most ``capacity`` ids.
    """
    pieces = materialised(tokenised_pieces(docs, tokenizer_file, capacity, end_id))
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = docs.sparkSession.sparkContext.broadcast(placements(plan_packing(histogram, capacity)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("before") + F.col("place"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan = table.value
        keys = plan["length"].to_numpy() << 48 | plan["first"].to_numpy()
        for batch in batches:
            number = batch["number"].to_numpy()
            row = plan.iloc[np.searchsorted(keys, batch["length"].to_numpy() << 48 | number, side="right") - 1]
            nth, copies = number - row["first"].to_numpy(), row["copies"].to_numpy()
            batch["sequence_id"] = row["sequence"].to_numpy() + nth // copies
            batch["offset"] = row["offset"].to_numpy() + nth % copies * batch["length"].to_numpy()
            yield batch[[*columns, "sequence_id", "offset"]]

    return numbered.select(*columns, "number").mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into 2048-token sequences. ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, folder, "documents"), path)
