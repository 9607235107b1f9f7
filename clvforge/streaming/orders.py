"""The US-dollar order fact and its daily and per-customer totals, kept current from a
stream of landed order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clvforge.functions.dates import iso_date_prefix, signup_cohort
from clvforge.operators.orders import clean_orders
from clvforge.sources.schemas import ORDER_LANDING_FIELDS, ORDER_SCHEMA
from clvforge.streaming.changelog import changelog_writer, read_latest

ORDER_RECORD_SCHEMA = T.StructType(ORDER_SCHEMA.fields + ORDER_LANDING_FIELDS)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_day", T.DateType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("usd_total", T.DoubleType()),
    ]
)
CUSTOMER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("usd_total", T.DoubleType()),
    ]
)


def order_records_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed order record files read as a stream, oldest files first."""
    reader = spark.readStream.schema(ORDER_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _start(frame: DataFrame, checkpoint: str, trigger: dict | None):
    return frame.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def start_clean_orders_stream(
    records: DataFrame, rates: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Clean each arriving record as in the batch fact and append it to a Parquet sink.

    The rates are a static table joined to every micro-batch. The file sink commits
    each micro-batch in its own log, so readers never see a half-written batch and a
    restart resumes from the checkpoint without loss or repeats.
    """
    fact = clean_orders(records, rates)
    return _start(fact.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, trigger)


def start_daily_revenue_stream(
    records: DataFrame, rates: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running fact rows and US-dollar revenue per order day.

    No watermark is set: a record counts however late it lands. The state holds one row
    per calendar day, so it stays small however much data arrives.
    """
    fact = clean_orders(records, rates)
    daily = (
        fact.select(iso_date_prefix("order_date").alias("order_day"), "usd_amount")
        .where(F.col("order_day").isNotNull())
        .groupBy("order_day")
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("usd_amount").alias("usd_total"))
    )
    return _start(daily.writeStream.outputMode("update").foreachBatch(changelog_writer(sink)), checkpoint, trigger)


def read_daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest(spark, sink, ["order_day"], DAILY_SCHEMA)


def start_customer_totals_stream(
    records: DataFrame, rates: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running fact rows and US-dollar total per customer id.

    Partial aggregation runs map-side inside each micro-batch, so an account with a
    large share of all orders adds one row per task to the shuffle.
    """
    fact = clean_orders(records, rates)
    totals = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("order_id").alias("fact_rows"), F.sum("usd_amount").alias("usd_total"))
    )
    return _start(totals.writeStream.outputMode("update").foreachBatch(changelog_writer(sink)), checkpoint, trigger)


def read_lifetime_value(spark: SparkSession, dimension: DataFrame, totals_sink: str) -> DataFrame:
    """Lifetime value rows from the current dimension and the running customer totals.

    Totals of an order that arrived before its customer are kept in state and counted
    as soon as the customer is in the dimension.
    """
    totals = read_latest(spark, totals_sink, ["customer_id"], CUSTOMER_TOTALS_SCHEMA)
    joined = dimension.select("customer_id", "full_name", "signup_date").join(totals, "customer_id", "left")
    return joined.select(
        "customer_id",
        "full_name",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("total_orders_placed"),
        F.round(F.coalesce(F.col("usd_total"), F.lit(0.0)), 2).alias("lifetime_value_usd"),
        signup_cohort("signup_date").alias("customer_cohort"),
    )
