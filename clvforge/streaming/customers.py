"""The customer dimension kept current from a stream of landed customer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clvforge.operators.customers import latest_versions, standardize_contacts
from clvforge.sources.schemas import CUSTOMER_LANDING_FIELDS, CUSTOMER_SCHEMA
from clvforge.streaming.changelog import changelog_writer, read_latest

CUSTOMER_VERSION_SCHEMA = T.StructType(CUSTOMER_SCHEMA.fields + CUSTOMER_LANDING_FIELDS)


def customer_versions_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed customer version files read as a stream, oldest files first."""
    reader = spark.readStream.schema(CUSTOMER_VERSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_customer_dim_stream(
    versions: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert the dimension as versions arrive.

    Per customer id the streaming state holds the winning version so far; every
    micro-batch writes the ids whose winner changed. Arrival order does not matter: the
    winner is a maximum, so the final dimension equals cleaning all versions at once.
    """
    winners = latest_versions(versions)
    return (
        winners.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_customer_dim(spark: SparkSession, sink: str) -> DataFrame:
    """The current dimension: each id's latest winning version, contacts standardised."""
    latest = read_latest(spark, sink, ["customer_id"], CUSTOMER_VERSION_SCHEMA)
    return standardize_contacts(latest.select(*CUSTOMER_VERSION_SCHEMA.fieldNames()))
