"""Reading the text tables and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from clvforge.session import checkpoint_root, scratch_location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Later steps see the same rows in the same partitions even when an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def gathered(spark: SparkSession, parts: Iterable[DataFrame], schema: str) -> DataFrame:
    """All rows of ``parts``, each computed and written before the next one is asked for."""
    folder = scratch_location(spark, "parts")
    written = []
    for part in parts:
        written.append(f"{folder}/{len(written)}")
        part.write.parquet(written[-1])
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
