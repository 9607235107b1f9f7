"""Dealing a table into parts that stay small however large it grows.

Adaptive execution merges small shuffle partitions until there is one for each core, so what
a task holds in memory would grow with the table. A number of parts that follows the number of rows is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS_PER_PART = 500_000


def in_even_parts(df: DataFrame, *keys: Column | str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``df`` dealt out by ``keys``, or evenly without any, into parts of about ``rows_per_part`` rows."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_part)), *keys)
