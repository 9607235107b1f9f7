"""Rule counts against plain Python, and the verdict on labelled documents."""

import math
import os
import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from clvforge.llm import text_rules as tr


def plain(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
    return (
        len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeated,
        len(words) < 50 or 100 * repeated > 50 * len(words),
    )


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_counts_equal_plain_rules(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "a b c", "a b c a b c", "a a a a", "a b a b a b a", "\x0bé  ü\n\né  ü\n# \x85 $&\n", "x y z " * 20_000, "\n" * 1000]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "d\t", "é  ", "## ", "\n"], k=rng.randrange(150))) for _ in range(150)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "one"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit(1)).withColumn("trusted", F.lit(None)).withColumn("hashes", F.lit("x"))
    judged = tr.judge_texts(docs, spark.createDataFrame([(5,), (5,), (-1,)], "doc_id long"))
    assert sorted((tuple(r) for r in judged.select("doc_id", *COUNTS).collect()), key=str) == sorted(((i, *plain(t)) for i, t in rows), key=str)
    assert judged.where("base_failed and kept or likeness is null").count() == 0
    nobody = spark.createDataFrame([], "doc_id long")
    assert tr.judge_texts(docs, nobody).where("likeness <> 0").count() == 0
    assert tr.judge_texts(docs.where("doc_id = -1"), nobody).count() == 0


def test_every_good_label_counts(spark):
    labels = spark.range(30_000).selectExpr("id as doc_id", "1 as quality")
    docs = labels.selectExpr("doc_id", "concat('w', doc_id % 7) as text")
    weights = tr.likeness_weights(docs, tr.trusted_documents(labels)).first()["weights"]
    # All documents are trusted, so trusted and raw text are the same.
    assert set(weights) == {0.0}


def test_labelled_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    texts = dict(spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect())
    found = tr.judged_documents(spark, folder).join(labels, "doc_id", "left").collect()
    assert {r.doc_id: tuple(r[c] for c in COUNTS) for r in found} == {i: plain(t) for i, t in texts.items()}
    for label in (0, 1):
        own = [r.kept == label for r in found if r.quality == label and not r.base_failed]
        assert sum(own) >= 0.95 * len(own) > 5


def spark_hash(word):
    return xxhash.xxh64_intdigest(word.encode(), 42)


def plain_ngrams(text):
    hashes = [spark_hash(w) for w in (text or "").split()]
    pairs = [xxhash.xxh64_intdigest(struct.pack("<Q", b), xxhash.xxh64_intdigest(struct.pack("<Q", a), 42)) for a, b in zip(hashes, hashes[1:])]
    return [h % tr.BUCKETS for h in hashes + pairs]


def test_likeness_equals_a_plain_version(spark):
    rng = random.Random(8)
    good, bad = ["été", *(f"g{i}" for i in range(60))], ["the", *(f"b{i}" for i in range(60))]
    texts = {i: " ".join(rng.choices(good if i % 3 else bad, k=rng.randrange(40, 90))) for i in range(60)} | {60: None, 61: ""}
    trusted = {i for i in texts if i % 3} - {1, 2}
    raw = Counter(n for t in texts.values() for n in plain_ngrams(t))
    target = Counter(n for i in trusted for n in plain_ngrams(texts[i]))
    totals = sum(raw.values()) + tr.BUCKETS, sum(target.values()) + tr.BUCKETS

    likeness = {}
    for i, text in texts.items():
        ratios = [math.log((target[n] + 1) / totals[1]) - math.log((raw[n] + 1) / totals[0]) for n in plain_ngrams(text)]
        likeness[i] = sum(ratios) / len(ratios) if ratios else 0.0
    least = sorted(likeness.values())[20] - 1e-5
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = tr.judge_texts(docs, spark.createDataFrame([(i,) for i in [*trusted, 5, 999, 10**15]], "doc_id long"), least).collect()
    assert {r.doc_id: r.likeness for r in found} == pytest.approx(likeness, abs=1e-6)
    assert all(r.kept == (not r.base_failed and likeness[r.doc_id] >= least) for r in found)
    assert {r.kept for r in found if r.n_words >= 50} == {True, False}
