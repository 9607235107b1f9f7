"""Byte-level BPE over whole texts, merged and decoded by DuckDB inside each Spark task.

A text is cut by the split pattern, and each piece is encoded on its own. Pieces repeat, so a
task sends only those it has not met to DuckDB: one row per byte, joined with the table of
mergeable pairs. A recursive query then contracts the leftmost pair of lowest rank in every piece,
and looks up the two pairs that this makes with its neighbours, until no pair is left. Decoding joins the ids of a document with the vocabulary and strings
their bytes together in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from clvforge.llm.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space that starts a word or follows one is where pieces part. Only a space between
# two other white-space characters, or between one and the end, may lie inside a piece.
SPACE_WITHIN_PIECE = re.compile(r"\s \s|\s \Z")

# A piece is a row with its ids in order and, for each id, the rank of the pair that it makes with the
# next one; 2147483647 stands for no pair. Only the last state of each piece is kept.
MERGE = """
    WITH RECURSIVE state(piece, ids, ranks) USING KEY (piece) AS (
        SELECT piece, list(id ORDER BY place), list(coalesce(merged, 2147483647) ORDER BY place)
        FROM (SELECT piece, place, id, lead(id) OVER (PARTITION BY piece ORDER BY place) AS next_id FROM letters)
        LEFT JOIN merges ON left_id = id AND right_id = next_id
        GROUP BY piece
        UNION (
            WITH lowest AS (
                SELECT piece, ids, ranks, list_min(ranks) AS id, list_position(ranks, list_min(ranks)) AS place
                FROM state WHERE list_min(ranks) < 2147483647
            )
            SELECT piece, ids[:place - 1] || [lowest.id] || ids[place + 2:],
                ranks[:greatest(place - 2, 0)] || CASE WHEN place > 1 THEN [coalesce(b.merged, 2147483647)] ELSE [] END
                || [coalesce(a.merged, 2147483647)] || ranks[place + 2:]
            FROM lowest
            LEFT JOIN merges b ON place > 1 AND b.left_id = ids[greatest(place - 1, 1)] AND b.right_id = lowest.id
            LEFT JOIN merges a ON a.left_id = lowest.id AND a.right_id = ids[place + 2]
        )
    )
    SELECT piece, ids FROM state ORDER BY piece
"""
DECODE = """
    SELECT doc, string_agg(letters, '' ORDER BY place) AS letters
    FROM tokens JOIN vocabulary USING (id) GROUP BY doc ORDER BY doc
"""
LETTERS_AT_ONCE = 2_000_000
TOKENS_AT_ONCE = 1_000_000
REMEMBERED = 1_000_000
# The recursion takes a step per merge, so pieces beyond this many bytes, such as unspaced
# runs of thousands of letters, go to the tokenizer library, which gives the same ids.
LONGEST_MERGED_PIECE = 2048


class PairEncoder:
    """Encodes and decodes texts with the ranks of a .tiktoken file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        splits = [(self.ranks.get(t[:i]), self.ranks.get(t[i:]), r) for t, r in self.ranks.items() for i in range(1, len(t))]
        merges = pd.DataFrame([s for s in splits if None not in s], columns=["left_id", "right_id", "merged"], dtype=np.int32)
        # Each byte becomes the character with its number, so that strings carry bytes in order.
        vocabulary = pd.DataFrame({"id": np.array([*self.ranks.values()], np.int32), "letters": [t.decode("latin-1") for t in self.ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("made", pa.Table.from_pandas(table))
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM made")
        self.pieces: dict[str, bytes] = {}
        self.spans: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def query(self, sql: str, name: str, table: dict) -> pa.Table:
        self.db.register(name, pa.table(table))
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        sizes = np.array([len(p) for p in pieces])
        letters = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows = {"piece": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes), "place": place.astype(np.int32), "id": self.byte_ids[letters]}
        ids = self.query(MERGE, "letters", rows)["ids"].combine_chunks()
        return np.split(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1])

    def library_ids(self, piece: str) -> list[int]:
        import tiktoken

        if not hasattr(self, "library"):
            self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return self.library.encode_ordinary(piece)

    def learn_pieces(self, pieces: Iterable[str]) -> None:
        """Adds the ids of pieces it has not met; a piece that is a token as a whole stays one."""
        new: list[str] = []
        for piece in pieces:
            data = piece.encode("utf-8")
            if data in self.ranks:
                self.pieces[piece] = np.array([self.ranks[data]], dtype="<u4").tobytes()
            elif len(data) > LONGEST_MERGED_PIECE:
                self.pieces[piece] = np.array(self.library_ids(piece), dtype="<u4").tobytes()
            else:
                new.append(piece)
        for some in in_portions(new, LETTERS_AT_ONCE):
            for piece, ids in zip(some, self.merge([p.encode("utf-8") for p in some])):
                self.pieces[piece] = ids.tobytes()

    def learn(self, spans: set[str], known: dict[str, bytes], lead: str) -> None:
        """Adds the ids of ``lead`` + span to ``known`` for every new span."""
        cut = {span: self.pattern.findall(lead + span) for span in spans.difference(known)}
        self.learn_pieces({p for pieces in cut.values() for p in pieces}.difference(self.pieces))
        for span, pieces in cut.items():
            known[span] = b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for known in (self.pieces, self.spans, self.spaced):
            if len(known) > REMEMBERED:
                known.clear()
        first: list[list[str]] = []
        rest: list[list[str]] = []
        for text in texts:
            if SPACE_WITHIN_PIECE.search(text):
                first.append(self.pattern.findall(text))
                rest.append([])
            else:
                head, *tail = text.split(" ")
                first.append([head])
                rest.append(tail)
        self.learn({s for spans in first for s in spans}, self.spans, "")
        self.learn({s for spans in rest for s in spans}, self.spaced, " ")
        own, spaced = self.spans.__getitem__, self.spaced.__getitem__
        return [b"".join([*map(own, a), *map(spaced, b)]) for a, b in zip(first, rest)]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes of each list of ids."""
        ids = np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int32)
        doc = np.repeat(np.arange(len(encoded), dtype=np.int32), [len(e) // 4 for e in encoded])
        found = self.query(DECODE, "tokens", {"doc": doc, "place": np.arange(len(ids)), "id": ids})
        out = [b""] * len(encoded)
        for i, letters in zip(found["doc"].to_pylist(), found["letters"]):
            out[i] = letters.as_py().encode("latin-1")
        return out


@lru_cache(maxsize=1)
def pair_encoder(rank_file: bytes) -> PairEncoder:
    """One encoder per worker process, so later tasks find the pieces that earlier ones met."""
    return PairEncoder(rank_file)


def in_portions(texts: list[str], most: int) -> Iterator[list[str]]:
    """Consecutive texts of about ``most`` characters together; a longer text is alone."""
    some: list[str] = []
    size = 0
    for text in texts:
        if some and size + len(text) > most:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs`` (doc_id, text).

    The digests cover the ids as little-endian unsigned 32-bit integers and the bytes decoded
    from them. A null text counts as empty and has no tokens. Repeated rows and null doc_ids
    are encoded like any other row, and other columns are ignored.
    """
    with open(rank_file, "rb") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = pair_encoder(shipped.value)
        for batch in batches:
            rows = []
            for texts in in_portions([t or "" for t in batch["text"]], 3 * TOKENS_AT_ONCE):
                encoded = encoder.encode(texts)
                for ids, data in zip(encoded, encoder.decode(encoded)):
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(data).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(each, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded. ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_and_decode(read_table(spark, folder, "documents"), path)
