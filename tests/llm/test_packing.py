"""Packing loses nothing, leaves no gaps and comes close to the fewest possible sequences."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clvforge.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    made = Tokenizer.from_file(TOKENIZER)
    made.encode_special_tokens = True
    return made


def plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@given(st.lists(st.sampled_from(["It's", "ÉTÉ,", "é", "Σας", "ΟΔΟΣ", "İ", "\n", "\t", "　", "", "12a", "don't!", "<|endoftext|>", "漢字", "\x1c", "\x85", "a.b'", "'s", "́x", "ß", "😀"]), max_size=12))
@settings(max_examples=300, deadline=None)
def test_word_by_word_ids_equal_the_tokenizer(words):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    text = " ".join(words)
    encoder = ENCODER.setdefault("one", packing.WordEncoder(tokenizer.to_str()) if "one" not in ENCODER else None)
    assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


ENCODER = {}


def check_plan(histogram, capacity):
    bundles = packing.plan_packing(histogram, capacity)
    packed = {}
    for b in bundles:
        size = sum(length * copies for length, copies in b.parts)
        assert b.times > 0 and size + b.room == capacity and b.room >= 0
        for length, copies in b.parts:
            packed[length] = packed.get(length, 0) + copies * b.times
    assert packed == {k: v for k, v in histogram.items() if v}
    return sum(b.times for b in bundles)


def plain_best_fit(histogram, capacity):
    """Longest pieces first, each into the fullest sequence that still takes it."""
    rooms = []
    for length in sorted((k for k, v in histogram.items() for _ in range(v)), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 50), max_size=25))
@settings(max_examples=300, deadline=None)
def test_plan_places_every_piece(histogram):
    assert check_plan(histogram, 40) >= sum(k * v for k, v in histogram.items()) / 40


def test_plan_hardly_ever_takes_more_sequences_than_plain_best_fit():
    assert check_plan({24: 12, 10: 12}, 40) == 12
    rng = random.Random(7)
    differences = []
    for _ in range(1500):
        histogram = {rng.randrange(1, 41): rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))}
        differences.append(check_plan(histogram, 40) - plain_best_fit(histogram, 40))
    assert max(differences) <= 2 and sum(differences) < 0
    assert sum(d > 0 for d in differences) <= 0.01 * len(differences)


def test_plan_is_near_the_lower_bound_for_mixed_lengths():
    rng = random.Random(3)
    histogram = {}
    for _ in range(50_000):
        n = min(2048, max(1, int(rng.lognormvariate(5.8, 1))))
        histogram[n] = histogram.get(n, 0) + 1
    bound = -(-sum(k * v for k, v in histogram.items()) // 2048)
    assert check_plan(histogram, 2048) <= 1.001 * bound + 1


def check_rows(rows, texts, tokenizer, capacity):
    ids = {doc_id: plain_ids(tokenizer, text) for doc_id, text in texts}
    pieces, sequences = {}, {}
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == r.piece * capacity and len(part) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(part, dtype="<u4").tobytes())
        pieces.setdefault(r.doc_id, []).append(r.length)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {k: sum(v) for k, v in pieces.items()} == {k: len(v) * [t[0] for t in texts].count(k) for k, v in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity


def test_odd_rows(spark, tokenizer):
    texts = [(1, None), (2, ""), (3, "word " * 9_000), (4, "two words"), (4, "two words"), (None, "no id"), (5, "x" * 50_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("length", F.lit("x")).withColumn("task", F.lit(None))
    check_rows(packing.pack_documents(docs, TOKENIZER).collect(), texts, tokenizer, 2048)
    assert packing.pack_documents(docs.where("doc_id = -1"), TOKENIZER).count() == 0


def test_documents_table(spark, small_dir, tokenizer):
    texts = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    rows = packing.packed_documents(spark, small_dir).collect()
    check_rows(rows, texts, tokenizer, 2048)
    assert len({r.sequence_id for r in rows}) <= 1.02 * sum(r.length for r in rows) / 2048 + 1
