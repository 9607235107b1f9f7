"""Near-duplicate groups against a plain comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from clvforge.llm import near_duplicates as nd


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    label = {i: i for i, _ in prints}
    moved = True
    while moved:
        moved = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], moved = label[j], True
    return label


def test_fingerprint_follows_the_definition():
    texts = [None, "", " \t\n", "One", "one TWO", "a b c", "É é A\x0bb  c a b c", "x " * 70_000, "\x85a b c d"]
    assert [nd.simhash(t) for t in texts] == [plain_simhash(t) for t in texts]


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_groups_equal_all_pairs_on_crowded_fingerprints(spark, distance, monkeypatch):
    rng = random.Random(distance)
    seeds = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    prints = [(i, rng.choice(seeds) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2**64 - 1)) for i in range(260)]
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints]
    monkeypatch.setattr(nd, "fingerprints", lambda docs, width: spark.createDataFrame(signed, "doc_id long, fingerprint long"))
    found = {r.doc_id: r.component_id for r in nd.near_duplicate_groups(None, 3, distance).collect()}
    assert found == plain_components(prints, distance)


def test_odd_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame(
        [(4, None, 1), (2, "", 1), (9, "same words here now", 1), (9, "same words here now", 1), (None, "same words here now", 1), (None, "alone in this text", 1)],
        "doc_id long, text string, fingerprint int",
    ).withColumn("component_id", F.lit("x")).withColumn("key", F.lit(None))
    found = sorted(((r.doc_id, r.component_id) for r in nd.near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(4, 2), (2, 2), (9, 9), (9, 9), (None, 9), (None, None)], key=str)
    assert nd.near_duplicate_groups(docs.where("doc_id = -1")).count() == 0
