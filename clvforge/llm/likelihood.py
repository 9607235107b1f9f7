"""Log-probabilities of texts under an interpolated n-gram model of the corpus.

The chance of a word is a mixture of how often it follows the word before it, how often it
occurs at all, and a uniform share. How far each part is trusted depends on how often the word
before was seen, so the mixture weights are learned for each range of that frequency, by
expectation-maximisation on held-out counts: every document in turn is predicted from the
counts of all others (deleted interpolation).

Documents are tokenised once into blocks. A block asks for the corpus counts of each of its
different words and word pairs, not of each occurrence, so common words stay cheap to move.
Requests are split by hash range, summed there over all blocks, and answered in order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.tables import materialised, read_table

# Stands for the end of a text. It holds a space, so no word equals it.
END = b" end"
BLOCK_TOKENS = 2_000_000
# One range of hashes is summed at a time, so the ranges grow in number and not in size.
CHARS_PER_RANGE = 16_000_000
# Ranges of a context's frequency: unseen, 1, 2-3, 4-7 and so on.
CONTEXTS = 48
# For learning the weights, probability ratios are grouped by half powers of two.
STEPS_PER_OCTAVE = 2
UNSEEN = -999
START_WEIGHTS = (0.4, 0.5, 0.1)
LEAST_WEIGHT = 1e-6
# Words keep 56 bits of their hashes, and pairs all but the one that tells them from words.
WORD_BITS = np.uint64(2**64 - 2**8)
PAIR_BITS = np.uint64(2**64 - 2)
BLOCK = "block long, doc_ids array<long>, sizes binary, tokens binary, hashes binary"
COUNTED_BLOCK = f"{BLOCK}, counts array<binary>, seen_tokens long, seen_types long"


def packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, byte by byte of equal weight, which suits sorted ones."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 3)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def is_held_out(doc_id: int | None) -> bool:
    """A seventh of the documents, by checksum of the id, that the model never learns from."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def token_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: their ids, token counts, tokens as places in the block's own
    vocabulary, and the hash of each of its words."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids, parts, known, total = [], [], {}, 0

        def block() -> pd.DataFrame:
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in known), np.uint64, len(known)) & WORD_BITS
            row = (number, ids, packed(np.array([len(p) for p in parts])), packed(np.concatenate(parts)), packed(hashes))
            return pd.DataFrame([row], columns=["block", "doc_ids", "sizes", "tokens", "hashes"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                words = [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                parts.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint32, len(words)))
                total += len(words)
                if total >= BLOCK_TOKENS:
                    yield block()
                    number, ids, parts, known, total = number + 1, [], [], {}, 0
        if ids:
            yield block()

    return docs.select("doc_id", "text").mapInPandas(each, BLOCK)


class TokenBlock:
    """One block's tokens, with its different words and pairs as sorted 64-bit keys.

    Word keys are odd and pair keys even. ``own`` counts each key in the documents to learn from.
    """

    def __init__(self, row) -> None:
        self.doc_ids = [None if pd.isna(i) else int(i) for i in row.doc_ids]
        self.sizes = unpacked(row.sizes).astype(np.int64)
        self.tokens = unpacked(row.tokens).astype(np.int64)
        hashes = unpacked(row.hashes)
        self.held_out = np.array([is_held_out(i) for i in self.doc_ids])
        self.learned = np.repeat(~self.held_out, self.sizes)
        # Each text ends with the end token, so that is also what stands before the next one.
        self.before = np.roll(self.tokens, 1)
        mixed = hashes[self.before] * np.uint64(0x9E3779B97F4A7C15) + hashes[self.tokens]
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        pairs, self.pair = np.unique((mixed ^ mixed >> np.uint64(32)) & PAIR_BITS, return_inverse=True)
        keys = np.concatenate([hashes | np.uint64(1), pairs])
        own = np.concatenate([np.bincount(self.tokens[self.learned], minlength=len(hashes)), np.bincount(self.pair[self.learned], minlength=len(pairs))])
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.own, self.words = keys[self.order], own[self.order], len(hashes)

    def for_tokens(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token, the counts of the word, of the word before and of the pair."""
        placed = np.empty_like(counts)
        placed[self.order] = counts
        return placed[self.tokens], placed[self.before], placed[self.words :][self.pair]


    def without_own(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each token to learn from, the same counts without its own document, and that document's size."""
        document = np.repeat(np.arange(len(self.sizes)), self.sizes)

        def in_document(items: np.ndarray) -> np.ndarray:
            _, place, times = np.unique(document * (items.max() + 1) + items, return_inverse=True, return_counts=True)
            return times[place]

        word, before, pair = self.for_tokens(counts)
        own = in_document(self.tokens)
        # Before a document's first token stands an end token, of which each document has one.
        return tuple(
            c[self.learned] for c in (word - own, before - np.roll(own, 1), pair - in_document(self.pair), np.repeat(self.sizes, self.sizes))
        )


def count_requests(blocks: DataFrame, ranges: int) -> DataFrame:
    """Each block's keys and own counts, split into ``ranges`` equal ranges of the key."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = TokenBlock(row)
                cuts = [0, *np.searchsorted(block.keys, edges).tolist(), len(block.keys)]
                rows = [(i, row.block, packed(block.keys[a:b]), packed(block.own[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pd.DataFrame(rows, columns=["range", "block", "keys", "counts"])

    return blocks.mapInPandas(each, "range int, block long, keys binary, counts binary")


def summed_counts(asked: pd.DataFrame) -> pd.DataFrame:
    """Answers one range: the corpus count of every key asked for, in the order of asking."""
    keys = [unpacked(k) for k in asked["keys"]]
    different, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(different), dtype=np.int64)
    np.add.at(totals, place, np.concatenate([unpacked(c) for c in asked["counts"]]).astype(np.int64))
    words = totals[(different & np.uint64(1)) == 1]
    answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    out = pd.DataFrame({"range": asked["range"], "block": asked["block"], "counts": [packed(a) for a in answers], "tokens": 0, "types": 0})
    out.loc[out.index[0], ["tokens", "types"]] = [int(words.sum()), int((words > 0).sum())]
    return out


def with_counts(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """A block with the corpus counts of its keys, in the order of its ranges, and with its share
    of the corpus totals."""
    answers = answers.sort_values("range")
    return blocks.assign(counts=[answers["counts"].tolist()], seen_tokens=answers["tokens"].sum(), seen_types=answers["types"].sum())


def counted_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[TokenBlock, np.ndarray]]:
    for batch in batches:
        for row in batch.itertuples():
            yield TokenBlock(row), np.concatenate([unpacked(c) for c in row.counts]).astype(np.int64)


def context_range(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(count.astype(float))[1], CONTEXTS - 1)


def parts_of(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: int | np.ndarray, types: int) -> tuple[np.ndarray, np.ndarray]:
    """How much likelier than the uniform share each token is after its context, and at all."""
    uniform = 1 / (types + 1)
    return pair / np.maximum(before, 1) / uniform, word / np.maximum(tokens, 1) / uniform


def steps(ratio: np.ndarray) -> np.ndarray:
    return np.where(ratio > 0, np.rint(STEPS_PER_OCTAVE * np.log2(np.maximum(ratio, 1e-30))), UNSEEN).astype(np.int64)


def learn_weights(held: pd.DataFrame, rounds: int = 200) -> np.ndarray:
    """Mixture weights (pair, word, uniform) of each context range.

    ``held`` has (context, pair, word, n): n held-out tokens with these probability ratios.
    """
    weights = np.tile(np.array(START_WEIGHTS), (CONTEXTS, 1))
    for context, rows in held.groupby("context"):
        ratios = [np.where(rows[c] == UNSEEN, 0.0, 2.0 ** (rows[c] / STEPS_PER_OCTAVE)) for c in ("pair", "word")]
        parts, n = np.stack([*ratios, np.ones(len(rows))], axis=1), rows["n"].to_numpy()
        for _ in range(rounds):
            shares = parts * weights[context]
            new = np.maximum((n[:, None] * shares / shares.sum(axis=1, keepdims=True)).sum(axis=0) / n.sum(), LEAST_WEIGHT)
            moved = np.abs(new - weights[context]).max()
            weights[context] = new / new.sum()
            if moved < 1e-7:
                break
    # Nothing follows an unseen context, so its share goes to the other parts.
    weights[0] = [0.0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every row of ``docs`` (doc_id, text), learned from six sevenths of them.

    Words are split at ASCII white space after lower-casing A-Z, and each text ends with an end
    token. A null text counts as empty and is the end token alone. base_score is that of single
    words with one added to each count, and score that of the interpolated model. Repeated rows
    count and are scored each time, a null doc_id is learned from, and other columns are ignored.
    An empty table gives an empty result.
    """
    n_chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = 1 + n_chars // CHARS_PER_RANGE
    # Dealt out once, by block: the counts are asked for there, and the answers come back there.
    blocks = token_blocks(docs).repartition("block")
    answers = count_requests(blocks, ranges).groupBy("range").applyInPandas(
        summed_counts, "range int, block long, counts binary, tokens long, types long"
    )
    # Blocks meet their counts once; both later passes read the two side by side.
    counted = materialised(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(with_counts, COUNTED_BLOCK))
    seen = counted.agg(F.coalesce(F.sum("seen_tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("seen_types"), F.lit(0)).alias("types")).first()
    n_tokens, n_types = seen.tokens, seen.types

    def held_out_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, counts in counted_blocks(batches):
            word, before, pair, size = block.without_own(counts)
            after, alone = parts_of(word, before, pair, n_tokens - size, n_types)
            found = pd.DataFrame({"context": context_range(before), "pair": steps(after), "word": steps(alone)})
            yield found.groupby(["context", "pair", "word"]).size().reset_index(name="n")

    held = counted.mapInPandas(held_out_counts, "context int, pair int, word int, n long")
    # One row for each combination of three short ranges, however large the corpus.
    weights = learn_weights(held.groupBy("context", "pair", "word").agg(F.sum("n").alias("n")).toPandas())

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, counts in counted_blocks(batches):
            word, before, pair = block.for_tokens(counts)
            after, alone = parts_of(word, before, pair, n_tokens, n_types)
            mixture = weights[context_range(before)]
            chance = (mixture[:, 0] * after + mixture[:, 1] * alone + mixture[:, 2]) / (n_types + 1)
            starts = np.cumsum(block.sizes) - block.sizes
            yield pd.DataFrame({
                "doc_id": pd.array(block.doc_ids, dtype="Int64"),
                "held_out": block.held_out,
                "n_tokens": block.sizes,
                "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                "train_tokens": n_tokens,
                "base_score": np.add.reduceat(np.log10((word + 1) / (n_tokens + n_types + 1)), starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            })

    return counted.mapInPandas(
        scores, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document."""
    return score_texts(read_table(spark, folder, "documents"))
