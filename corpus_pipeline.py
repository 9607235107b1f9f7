"""Prepares a folder's documents for training: from raw texts to packed sequences.

Each stage takes the documents that the one before it kept, written and read back as Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.exact_duplicates import exact_duplicate_groups
from clvforge.llm.near_duplicates import near_duplicate_groups
from clvforge.llm.packing import TOKENIZER_FILE, pack_documents
from clvforge.llm.quality_ranking import GOOD_SCORE, quality_score, train_ranker
from clvforge.llm.secrets import redacted
from clvforge.llm.tables import read_table
from clvforge.session import scratch_location

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
ROW = "clvforge_row"


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, written so that the numbers stay the same."""
    written = scratch_location(spark, "rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(written)
    return spark.read.parquet(written)


def by_row(rows: DataFrame) -> DataFrame:
    """(doc_id, text) with the row's number as doc_id, since ids may be missing or repeated."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def first_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The first row of each group, by ``order`` and then by doc_id, where a missing one comes last.

    ``groups`` has (number, group) of every row. The result has no numbers.
    """
    places = rows.select(ROW, F.struct(*order, F.col("doc_id").isNull(), "doc_id", ROW).alias("place")).join(groups.toDF(ROW, "group"), ROW)
    firsts = places.groupBy("group").agg(F.min("place")[ROW].alias(ROW))
    # Far fewer rows go than stay, so those are the ones to look up.
    dropped = groups.toDF(ROW, "group").select(ROW).join(firsts, ROW, "left_anti")
    return rows.join(dropped, ROW, "left_anti").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality ranker, taught by the folder's labels, calls poor."""
    ranker = train_ranker(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), ranker) >= GOOD_SCORE)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows whose texts are equal but for white space, keeps one with the longest text."""
    rows = numbered(spark, docs)
    groups = exact_duplicate_groups(by_row(rows)).select("doc_id", "keep_id")
    return first_of_each(rows, groups, -F.length(F.coalesce("text", F.lit("")))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the row with the smallest id of each near-duplicate group."""
    rows = numbered(spark, docs)
    groups = near_duplicate_groups(by_row(rows), SHINGLE_WORDS, MAX_DISTANCE).select("doc_id", "component_id")
    return first_of_each(rows, groups).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document and replaces the secrets in its text."""
    cleaned = docs.withColumn("text", redacted(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of every document of ``sf_dir`` that passes the stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        written = scratch_location(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
