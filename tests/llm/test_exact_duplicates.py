"""Exact duplicates against a dictionary of whole texts."""

import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from clvforge.llm import exact_duplicates as ed


def expected(rows):
    groups = {}
    packed = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in rows]
    for (doc_id, text), key in zip(rows, packed):
        groups.setdefault(key, []).append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for (doc_id, _), key in zip(rows, packed):
        keep = min(groups[key], key=lambda x: (x[0], x[1], x[2] or 0))[2]
        out.append((doc_id, keep, len(groups[key]), doc_id == keep, hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_small_table_with_odd_rows(spark):
    long = "".join(chr(97 + i * i % 26) for i in range(30_000))
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "a b"), (5, "ab"), (6, "a\x0bb "), (6, "a\x0bb "), (7, "a b"), (8, long), (9, long[:15_000] + " " + long[15_000:]),
        (10, long[:-1] + "!"), (None, "ab"), (None, "only here"), (11, "漢字" * 20_000), (12, "漢 字" + "漢字" * 19_999), (13, "aaa" * 9_000), (14, "aaa" * 9_001),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("recipe", F.lit(1)).withColumn("n_chars", F.lit(None))
    assert found(ed.exact_duplicate_groups(docs)) == expected(rows)
    assert ed.exact_duplicate_groups(docs.where("doc_id = -1")).count() == 0


def test_clashing_identifiers_do_not_join_different_texts(spark, monkeypatch):
    rows = [(1, "first"), (2, "second"), (3, "fir st")]
    real = ed.chunks_of
    monkeypatch.setattr(ed, "chunks_of", lambda text: F.transform(real(text), lambda c: F.struct(F.lit(7).alias("id"), c["digest"].alias("digest"))))
    assert found(ed.exact_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_chunks_join_to_the_text(spark):
    text = "".join(random.Random(1).choices("etaoinshrdlucmfwypvbgk.,é", k=50_000))
    pieces = spark.createDataFrame([(text,)], "t string").select(F.regexp_extract_all("t", F.lit(ed.CHUNK), F.lit(0))).first()[0]
    assert "".join(pieces) == text and len(pieces) > 10 and max(map(len, pieces)) <= ed.LONGEST_CHUNK


def test_documents_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    assert found(ed.exact_duplicate_documents(spark, small_dir)) == expected(rows)
