"""The order fact kept by order month, to which deliveries are added without a full refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.functions.dates import iso_month
from clvforge.operators.orders import clean_orders, filter_invalid_orders
from clvforge.sources.versions import Version, current_version, has_change, new_folder, switch_to

MONTH, WRITTEN_BY = "order_month", "written_by"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _read(spark: SparkSession, table: str, version: Version, schema: T.StructType) -> DataFrame:
    """Rows of a state with their month; ``schema`` is that of the cleaned orders."""
    folder_columns = [T.StructField(WRITTEN_BY, T.StringType()), T.StructField(MONTH, T.StringType())]
    # With a declared schema a month stays text and isn't taken for a date.
    schema = T.StructType([*schema.fields, *folder_columns])
    paths = [f"{table}/data/{WRITTEN_BY}={folder}/{MONTH}={month or NO_MONTH}" for month, folder in version.parts]
    rows = spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*paths) if paths else spark.createDataFrame([], schema)
    return rows.drop(WRITTEN_BY)


def add_order_delivery(orders: DataFrame, rates: DataFrame, table: str, delivery: str) -> set[str | None]:
    """Clean a delivery of order records, add it to the fact at ``table`` and return its months.

    Only the months that the delivery has rows for are written anew; the files of all others
    stay as they are. Readers see the delivery whole or not at all. ``delivery`` names it: one that
    was added before is not added again, and one that was stopped midway starts afresh.
    """
    spark = orders.sparkSession
    # One row per calendar month reaches the driver.
    months = {row[0] for row in filter_invalid_orders(orders).select(iso_month("order_date")).distinct().collect()}
    if has_change(spark, table, delivery):
        return months
    before = current_version(spark, table)
    added = clean_orders(orders, rates)
    replaced = Version(parts=tuple(p for p in before.parts if p[0] in months))
    rows = added.withColumn(MONTH, iso_month("order_date")).unionByName(_read(spark, table, replaced, added.schema))
    folder = new_folder()
    # Rebalancing gives each month files of a good size, and a large month several of them.
    rows.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(f"{table}/data/{WRITTEN_BY}={folder}")
    kept = [p for p in before.parts if p[0] not in months]
    switch_to(spark, table, before, delivery, kept + [(month, folder) for month in months])
    return months


def read_order_months(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The whole fact with ``order_month``; ``schema`` is that of the cleaned orders."""
    return _read(spark, table, current_version(spark, table), schema)


def incremental_order_refresh(orders: DataFrame, rates: DataFrame, table: str, delivered: Column) -> DataFrame:
    """Publish the orders before the ``delivered`` ones, add those, and report every month.

    ``rewritten`` says whether the delivery has rows in the month.
    """
    delivered = F.coalesce(delivered, F.lit(True))
    add_order_delivery(orders.where(~delivered), rates, table, "first load")
    months = add_order_delivery(orders.where(delivered), rates, table, "delivery")
    fact = read_order_months(orders.sparkSession, table, clean_orders(orders, rates).schema)
    touched = F.coalesce(F.col(MONTH).isin(*(months - {None})), F.lit(None in months))
    return fact.groupBy(MONTH).agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("usd_amount").alias("usd_total")).withColumn("rewritten", touched)
