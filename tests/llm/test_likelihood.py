"""Counts and base scores against plain Python, and the model on documents it has not seen."""

import math
import os
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clvforge.llm import likelihood as lm


def plain(rows):
    texts = [(i, [*(t or "").encode().lower().split(), lm.END]) for i, t in rows]
    counts = Counter(w for i, words in texts if not lm.is_held_out(i) for w in words)
    total, types = sum(counts.values()), len(counts)
    return sorted(
        ((str(i), lm.is_held_out(i), len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 1) / (total + types + 1)) for x in w), 6)) for i, w in texts)
    )


def found(rows):
    return sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows)


def test_odd_rows(spark, monkeypatch):
    rows = [(1, None), (2, ""), (3, "A b\x0bé"), (3, "A b\x0bé"), (None, "b É"), (4, "the end " * 60_000), (5, "\x85 a")] + [(i, f"word{i} the a") for i in range(6, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit(1)).withColumn("score", F.lit(None))
    scored = lm.score_texts(docs).collect()
    assert found(scored) == plain(rows)
    assert all(r.score < 0 and math.isfinite(r.score) for r in scored)
    assert lm.score_texts(docs.where("doc_id = -1")).count() == 0


def plainly_scored(texts):
    """The interpolated score of each text, from whole counts and without grouping any ratios."""
    tokens = {i: [*t.split(), "<end>"] for i, t in texts.items()}
    pairs = {i: list(zip(["<end>", *t], t)) for i, t in tokens.items()}
    learned = [i for i in texts if not lm.is_held_out(i)]
    words, both = Counter(w for i in learned for w in tokens[i]), Counter(p for i in learned for p in pairs[i])
    total, uniform = sum(words.values()), 1 / (len(words) + 1)

    def parts(pair, n_before, n_word, n_pair, n_all):
        return n_before.bit_length(), (n_pair / max(n_before, 1), n_word / n_all, uniform)

    held = {}
    for i in learned:
        own, own_pairs = Counter(tokens[i]), Counter(pairs[i])
        for a, b in pairs[i]:
            context, chances = parts((a, b), words[a] - own[a], words[b] - own[b], both[a, b] - own_pairs[a, b], total - len(tokens[i]))
            held.setdefault(context, []).append(chances)
    weights = {}
    for context, rows in held.items():
        w = lm.START_WEIGHTS
        for _ in range(200):
            shares = [[x * y for x, y in zip(w, row)] for row in rows]
            w = [sum(s[k] / sum(s) for s in shares) / len(rows) for k in range(3)]
        weights[context] = w if context else [0, w[1] / (w[1] + w[2]), w[2] / (w[1] + w[2])]
    scores = {}
    for i in texts:
        found = [parts((a, b), words[a], words[b], both[a, b], total) for a, b in pairs[i]]
        scores[i] = sum(math.log10(sum(x * y for x, y in zip(weights[context], chances))) for context, chances in found)
    return scores


@pytest.mark.parametrize("chars", [50, 16_000_000])
def test_score_equals_a_plain_version(spark, monkeypatch, chars):
    monkeypatch.setattr(lm, "CHARS_PER_RANGE", chars)
    rng = random.Random(9)
    after = {w: rng.choices("abcdefghijklmnopqrst", k=3) for w in "abcdefghijklmnopqrst"}
    texts = {}
    for i in range(400):
        words = [rng.choice("abcdefghijklmnopqrst")]
        while len(words) < 12:
            words.append(rng.choice(after[words[-1]] if rng.random() < 0.8 else "abcdefghijklmnopqrst"))
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    expected = plainly_scored(texts)
    for r in lm.score_texts(docs).collect():
        # The ratios that weights are learned from are rounded to half powers of two.
        assert r.score == pytest.approx(expected[r.doc_id], rel=0.01)


def test_weights_follow_the_held_out_counts():
    # Context 3 is always predicted by the pair, context 5 never.
    held = pd.DataFrame([(3, 20, 4, 100), (5, lm.UNSEEN, 4, 100)], columns=["context", "pair", "word", "n"])
    weights = lm.learn_weights(held)
    assert weights[3][0] > 0.99 and weights[5][0] < 0.01 and weights.sum(axis=1) == pytest.approx(1)


def test_weights_do_not_depend_on_the_blocks(spark, monkeypatch):
    learned, real = [], lm.learn_weights
    monkeypatch.setattr(lm, "learn_weights", lambda held: learned.append(real(held.sort_values(["context", "pair", "word"]))) or learned[-1])
    # Each word has one successor, so the word before tells nearly everything.
    docs = spark.createDataFrame([(i, " ".join(f"w{(i + k) % 50}" for k in range(20))) for i in range(300)], "doc_id long, text string")
    for parts in (1, 8):
        lm.score_texts(docs.repartition(parts)).count()
    assert learned[0] == pytest.approx(learned[1], abs=1e-4)
    assert learned[0][7][0] > 0.9


def test_documents_table_and_held_out_gain(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]
    scored = lm.scored_documents(spark, folder).collect()
    assert found(scored) == plain(rows)
    held = [r for r in scored if r.held_out]
    assert len(held) > 50 and sum(r.score for r in held) > sum(r.base_score for r in held)
