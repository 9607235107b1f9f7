"""Joining events with the state that held when they happened.

Events and states are cut into slices of time per key. What a key's earlier slices leave behind
is carried into each later one as a single row, so a slice can be worked out by itself. A key with
a large share of all events is thereby spread over its slices, and none of its history is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMNS = ["load_seq", "full_name", "email", "phone"]


def with_state_in_force(events: DataFrame, states: DataFrame, key: str, time: str, rank: str, slice_unit: str = "day") -> DataFrame:
    """``events`` with ``state``, the state in force at each event, and ``has_states``.

    Both tables have ``key`` and ``time``. In force is the state with the highest ``rank`` among
    those of the same key whose time is not later than the event's; ``state`` is a struct with
    ``rank`` and the other columns of ``states``, NULL if there is none. ``has_states`` says
    whether the key has any state, also a later one. A NULL key never matches, and an event
    without a time comes before all states. ``slice_unit`` is a unit of ``date_trunc``: the finer
    it is, the smaller the parts that a busy key is cut into.
    """
    part = F.date_trunc(slice_unit, time).alias("part")
    others = [c for c in states.columns if c not in (key, time, rank)]
    landed = states.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).alias("time"), part, F.struct(rank, *others).alias("state")
    )
    happened = events.select(F.col(key).alias("key"), F.col(time).alias("time"), part, F.struct(*events.columns).alias("event"))

    # At most one row per key and slice, however many events there are.
    slices = landed.groupBy("key", "part").agg(F.max("state").alias("state")).unionByName(
        happened.where("key IS NOT NULL").select("key", "part").distinct(), allowMissingColumns=True
    )
    by_key = Window.partitionBy("key").orderBy("part")
    carried = slices.groupBy("key", "part").agg(F.max("state").alias("state")).select(
        "key",
        "part",
        F.max("state").over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("state"),
        (F.count("state").over(Window.partitionBy("key")) > 0).alias("has_states"),
    )
    rows = happened.unionByName(landed, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # What is carried in has no time and sorts first; a state counts for events of the same moment.
    within = Window.partitionBy("key", "part")
    so_far = within.orderBy(F.col("time").asc_nulls_first(), F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumns({"state": F.max("state").over(so_far), "has_states": F.coalesce(F.max("has_states").over(within), F.lit(False))})
        .where("event IS NOT NULL")
        .select("event.*", "state", "has_states")
    )


def orders_with_customer_version(orders: DataFrame, *customer_sources: DataFrame) -> DataFrame:
    """Each order record with the customer's name and contacts as they stood when it landed.

    In force is the version landed last, by ``load_seq``, up to the moment the record landed.
    ``version_state`` is 'in_force', 'not_landed' if all versions came later, or 'unknown' if no
    source has the customer. A record that was sent several times in one moment counts once.
    """
    versions = customer_sources[0].select("customer_id", "ingested_at", *VERSION_COLUMNS)
    for source in customer_sources[1:]:
        versions = versions.unionByName(source.select(*versions.columns))
    records = orders.select("order_id", "ingested_at", "customer_id")
    linked = with_state_in_force(records, versions, "customer_id", "ingested_at", "load_seq")
    return linked.dropDuplicates(records.columns).select(
        *records.columns,
        F.when(F.col("state").isNotNull(), "in_force").when(F.col("has_states"), "not_landed").otherwise("unknown").alias("version_state"),
        "state.*",
    )
