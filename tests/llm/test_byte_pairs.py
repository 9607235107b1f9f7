"""Ids equal those of the tokenizer library, and decoding gives the text back."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clvforge.llm import byte_pairs as bp

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bp.RANK_FILE)
with open(RANKS, "rb") as f:
    CONTENT = f.read()
LIBRARY = tiktoken.Encoding(
    "own", pat_str=bp.SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, CONTENT.splitlines())}, special_tokens={}
)

PARTS = [" ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c", "\x00", "\u200b", "\u2028", "it's", "'ll", "''s", "Hello", "thblelyou", "12", "³", "!!", "é", "é", "漢字仮名", "สวัสดี", "😀", "<|endoftext|>", "a" * 300, "x.y,"]


@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=1, max_size=6))
@settings(max_examples=200, deadline=None)
def test_ids_equal_the_library(texts):
    encoder = bp.pair_encoder(CONTENT)
    encoded = encoder.encode(texts)
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [LIBRARY.encode_ordinary(t) for t in texts]
    assert encoder.decode(encoded) == [t.encode() for t in texts]


def test_long_words_are_merged_like_short_ones():
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinéß漢", k=k)) for k in (1, 2, 3, 50, 200, 600)] + ["x" * 1500, "ha" * 700, "aab" * 400]
    pieces = [w.encode() for w in words]
    assert max(map(len, pieces)) <= bp.LONGEST_MERGED_PIECE
    assert [ids.tolist() for ids in bp.pair_encoder(CONTENT).merge(pieces)] == [LIBRARY.encode_ordinary(w) for w in words]


def expected(doc_id, text):
    ids = LIBRARY.encode_ordinary(text or "")
    return doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "ab " * 100_000), (3, "ab"), (None, "q" * 100_000), (4, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("x")).withColumn("ids", F.lit(None))
    assert sorted(map(tuple, bp.encode_and_decode(docs, RANKS).collect()), key=str) == sorted((expected(*r) for r in rows), key=str)
    assert bp.encode_and_decode(docs.where("doc_id = -1"), RANKS).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_documents_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "text").collect()
    assert sorted(map(tuple, bp.encoded_documents(spark, path).collect())) == sorted(expected(*r) for r in rows)
