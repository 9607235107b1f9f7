"""Near-duplicate groups by SimHash, with candidates pruned by the pigeonring principle.

A fingerprint is cut into a ring of ``max_distance + 1`` segments. If two fingerprints differ
in at most ``max_distance`` bits, the ring has a segment from which every chain of n
consecutive segments differs in at most n - 1 bits: the first segment is equal and the next
adds at most one bit, so one half of that next segment is equal too. Fingerprints that meet
nobody under these keys have no near copy and go no further.

The full Hamming check then runs without forming pairs. Two fingerprints differ in at most two
bits exactly when flipping at most one bit of each gives the same value, so every remaining
fingerprint lists those 65 values and those who share one are linked. The rows grow with the
number of different fingerprints, also where thousands of them lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.functions.components import component_labels
from clvforge.llm.tables import materialised, read_table

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Shingle hashes whose bits are counted at once, so a very long text needs little memory.
HASHES_AT_ONCE = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a whole text; 0 when it has no word.

    Words are split at ASCII white space after lower-casing A-Z. A text with fewer words than a
    shingle counts as one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    ends = (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([simhash(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(each, "doc_id long, fingerprint long")


def ring_keys(fingerprint: Column, max_distance: int) -> Column:
    """Array of (start, half, bits): the segment at ``start`` and one half of the next one."""
    segments = max_distance + 1
    edges = [BITS * i // segments for i in range(segments + 1)]

    def mask(low: int, high: int) -> int:
        return ((1 << (high - low)) - 1) << low

    def signed(value: int) -> int:
        return value - (1 << BITS) if value >> (BITS - 1) else value

    keys = []
    for start in range(segments):
        own = mask(edges[start], edges[start + 1])
        if segments == 1:
            halves = [0]
        else:
            low, high = edges[(start + 1) % segments], edges[(start + 1) % segments + 1]
            middle = (low + high) // 2
            halves = [mask(low, middle), mask(middle, high)]
        for half, other in enumerate(halves):
            bits = fingerprint.bitwiseAND(F.lit(signed(own | other)))
            keys.append(F.struct(F.lit(start).alias("start"), F.lit(half).alias("half"), bits.alias("bits")))
    return F.array(*keys)


def meeting_points(fingerprint: Column, max_distance: int) -> Column:
    """Values that two fingerprints share exactly when they differ in at most ``max_distance`` bits."""
    one_bit = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    if max_distance == 0:
        return F.array(F.struct(F.lit(-1).alias("cleared"), fingerprint.alias("value")))
    if max_distance == 1:
        return F.transform(one_bit, lambda bit: F.struct(bit.alias("cleared"), fingerprint.bitwiseAND(F.bitwise_not(bit)).alias("value")))
    flipped = F.transform(one_bit, lambda bit: fingerprint.bitwiseXOR(bit))
    return F.transform(F.concat(F.array(fingerprint), flipped), lambda v: F.struct(F.lit(-1).alias("cleared"), v.alias("value")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Texts whose fingerprints differ in at most ``max_distance`` (0, 1 or 2) bits are linked;
    component_id is the smallest doc_id reachable through links. A null text counts as empty,
    and texts without words all have fingerprint zero, which links like any other. Repeated
    rows stay repeated. A row with a null doc_id gets the component of the rows with its very
    fingerprint, or null when none of those has a doc_id, and never names one. An empty table gives an empty result; other columns are ignored.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    prints = materialised(fingerprints(docs, shingle_words))
    distinct = materialised(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    keys = distinct.select("fingerprint", F.explode(ring_keys(F.col("fingerprint"), max_distance)).alias("key"))
    met = keys.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
    candidates = keys.join(met, "key", "left_semi").select("fingerprint").distinct()
    links = distinct.join(candidates, "fingerprint", "left_semi").where("first_id is not null").select(
        "first_id", F.explode(meeting_points(F.col("fingerprint"), max_distance)).alias("point")
    )
    labels = component_labels(links, "first_id", "point")
    named = distinct.join(labels, "first_id", "left").select(
        "fingerprint", F.coalesce("label", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
