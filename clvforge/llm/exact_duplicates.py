"""Exact duplicates by content-defined chunk recipes, in built-in Spark functions only.

Each text, without its white space, is cut where its own characters say so. A document then
becomes a recipe: the ordered identifiers of its chunks. Texts are equal when their recipes are,
so after one pass over the texts only recipes move, however long the documents are.

An identifier is a 64-bit hash. The distinct chunks are checked against their SHA-256: should
one identifier stand for two different chunks, the recipes list the SHA-256 values instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.tables import materialised, read_table

SPACE = r"[\x20\x09-\x0D]+"
SHORTEST_CHUNK = 1024
LONGEST_CHUNK = 8192
# A chunk ends after two characters whose code points leave 5 when divided by 8. Scripts beyond
# the Latin ones have no such characters here and are cut at the longest length.
BOUNDARY = "[" + "".join(f"\\x{{{c:x}}}" for c in range(0x21, 0x250) if c % 8 == 5) + "]{2}"
CHUNK = f"(?s).{{{SHORTEST_CHUNK - 2},{LONGEST_CHUNK - 2}}}?{BOUNDARY}|.{{1,{LONGEST_CHUNK}}}"


def chunks_of(text: Column) -> Column:
    """Ordered chunks of a text as (id, digest); their texts joined give the text back."""
    pieces = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    return F.transform(pieces, lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))


def identifiers_clash(recipes: DataFrame) -> bool:
    """Whether one chunk identifier stands for chunks with different content."""
    chunks = recipes.select(F.explode("chunks").alias("chunk")).select("chunk.id", "chunk.digest")
    seen = chunks.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    return not seen.where("low <> high").isEmpty()


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical without ASCII white space. Of equal texts the one
    with the most code points stays, then the one with the smallest doc_id. A null text counts
    as empty, and all empty texts are equal. A repeated row counts each time in group_size and
    has the decision of its doc_id. A null doc_id stays only if its group has no other, and is
    then kept. An empty table gives an empty result; other columns are ignored.
    """
    whole = F.coalesce("text", F.lit(""))
    recipes = materialised(
        docs.select("doc_id", F.length(whole).alias("n_chars"), F.regexp_replace(whole, SPACE, "").alias("packed")).select(
            "doc_id", "n_chars", F.sha2("packed", 256).alias("text_sha256"), chunks_of(F.col("packed")).alias("chunks")
        )
    )
    identifier = "digest" if identifiers_clash(recipes) else "id"
    listed = recipes.withColumn("recipe", F.col(f"chunks.{identifier}")).drop("chunks")
    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id"))
    groups = listed.groupBy("recipe").agg(first["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the equal document that stays."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"))
