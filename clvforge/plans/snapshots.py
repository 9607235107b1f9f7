"""The customer dimension as a snapshot with a log of later changes, folded together now and then.

Merging a delivery writes only the customers it inserts or replaces. Readers put these over the
snapshot. Compaction writes a new snapshot, which readers switch to in one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.operators.customers import upsert_dim_customers
from clvforge.sources.versions import current_version, has_change, new_folder, switch_to

SNAPSHOT, CHANGES = "snapshot", "changes"


def publish_snapshot(dimension: DataFrame, table: str) -> None:
    """Make ``dimension`` the state at ``table``, without any logged changes."""
    spark, folder = dimension.sparkSession, new_folder()
    before = current_version(spark, table)
    dimension.write.parquet(f"{table}/data/{folder}")
    switch_to(spark, table, before, SNAPSHOT, [(SNAPSHOT, folder)])


def read_customers(spark: SparkSession, table: str) -> DataFrame:
    """The dimension as it stands: the snapshot with each customer's latest logged change."""
    (_, snapshot), *changes = current_version(spark, table).parts
    rows = spark.read.parquet(f"{table}/data/{snapshot}")
    if not changes:
        return rows
    logged = [spark.read.parquet(f"{table}/data/{folder}").withColumn("_turn", F.lit(turn)) for turn, (_, folder) in enumerate(changes)]
    latest = (
        reduce(DataFrame.unionByName, logged)
        .groupBy("customer_id")
        .agg(F.max_by(F.struct(*rows.columns), "_turn").alias("row"))
        .select("row.*")
    )
    replaced = latest.select(F.col("customer_id").alias("_changed"))
    kept = rows.join(replaced, F.col("customer_id").eqNullSafe(F.col("_changed")), "left_anti")
    return kept.unionByName(latest)


def log_changes(spark: SparkSession, table: str, batch: DataFrame, delivery: str) -> None:
    """Log the customers that merging ``batch`` inserts or replaces; each ``delivery`` counts once."""
    if has_change(spark, table, delivery):
        return
    before, folder = current_version(spark, table), new_folder()
    customers = read_customers(spark, table)
    named = batch.select(F.col("customer_id").alias("_named")).distinct()
    competing = customers.join(named, F.col("customer_id").eqNullSafe(F.col("_named")), "left_semi")
    # The same version wins again where nothing changed; load_seq tells the versions apart.
    merged = upsert_dim_customers(competing, batch)
    unchanged = competing.select(F.col("customer_id").alias("_id"), F.col("load_seq").alias("_seq"))
    same = F.col("customer_id").eqNullSafe(F.col("_id")) & F.col("load_seq").eqNullSafe(F.col("_seq"))
    merged.join(unchanged, same, "left_anti").write.parquet(f"{table}/data/{folder}")
    switch_to(spark, table, before, delivery, [*before.parts, (CHANGES, folder)])


def compact(spark: SparkSession, table: str) -> None:
    """Fold the logged changes into a new snapshot; nothing happens if there are none.

    The old files stay, so reads that began before can finish. A compaction that was stopped has
    changed nothing and can be run again.
    """
    if len(current_version(spark, table).parts) > 1:
        publish_snapshot(read_customers(spark, table), table)
