"""Epoch-keyed changelog tables written by ``foreachBatch``.

Each micro-batch writes its updated rows to ``sink/epoch=N``, replacing that folder, so
replaying an epoch after a restart is idempotent. Readers keep, per key, the row of the
highest epoch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.sources.sinks import is_missing_path

EPOCH = "epoch"


def changelog_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes a micro-batch's rows to ``sink/epoch=N``."""
    root = sink.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{EPOCH}={epoch_id}")

    return write


def read_latest(spark: SparkSession, sink: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The latest row per key over all epochs; an empty table if nothing was written yet."""
    try:
        log = spark.read.parquet(sink)
    except Exception as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], schema)
        raise
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_latest")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
