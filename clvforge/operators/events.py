"""What users do over time: sessions and ordered funnels.

Both first cut each user's events into short slices of time that can be summed up separately,
so a user with a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.dates import utc_date

SESSION_GAP_MINUTES = 30
FUNNEL_STEPS = ("view", "click", "purchase")
FUNNEL_HOURS = 24
MICROS_PER_MINUTE = 60_000_000


def session_pieces(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per user and slot of ``gap_minutes``: first and last event, events and purchases.

    Events of one slot are less than the gap apart and so always belong to one session. Pieces
    of the same slot from different deliveries can be added up, see :func:`add_up_pieces`.
    """
    slot = F.floor(F.unix_micros("ts") / F.lit(gap_minutes * MICROS_PER_MINUTE))
    return (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("user_id", slot.alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
    )


def add_up_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("user_id", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
    )


def sessions_from_pieces(pieces: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Join a user's neighbouring pieces into sessions; needs one piece per user and slot.

    The window sees at most one row per user and slot, however many events there are.
    """
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_order))
    starts = F.coalesce(pause >= gap_minutes * MICROS_PER_MINUTE, F.lit(True)).cast("int")
    return (
        pieces.withColumn("starts", starts)
        .withColumn("session", F.sum("starts").over(in_order))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("session")
    )


def event_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of one user's events with less than ``gap_minutes`` between neighbours.

    Rows equal in every column count once; rows without a user or time are left out.
    """
    return sessions_from_pieces(session_pieces(events.distinct(), gap_minutes), gap_minutes)


def _with_next(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the smallest ``value`` among the user's strictly later rows; values must rise with time."""
    backwards = Window.partitionBy("user_id").orderBy(F.desc("slice"))
    after = (
        rows.groupBy("user_id", "slice")
        .agg(F.min(value).alias("first"))
        .select("user_id", "slice", F.min("first").over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("after"))
    )
    # Microseconds counted backwards: at least one before this row means strictly later.
    later = Window.partitionBy("user_id", "slice").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    return rows.join(after, ["user_id", "slice"]).withColumn(name, F.coalesce(F.min(value).over(later), "after")).drop("after")


def daily_event_funnel(events: DataFrame, hours: int = FUNNEL_HOURS, slice_minutes: int = 60) -> DataFrame:
    """Per UTC day with a view: users who viewed, then clicked, then purchased, each strictly later
    than the step before and all within ``hours`` of the view.

    For each view only the next click matters, and for each click only the next purchase: any
    other pair ends later. ``slice_minutes`` is the length of the slices that users are cut into.
    """
    view, click, purchase = FUNNEL_STEPS
    at = F.unix_micros("ts")
    rows = (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .where(F.col("event_type").isin(*FUNNEL_STEPS))
        .select("user_id", "event_type", at.alias("at"), F.floor(at / F.lit(slice_minutes * MICROS_PER_MINUTE)).alias("slice"))
        .distinct()
    )
    rows = _with_next(rows, F.when(F.col("event_type") == purchase, F.col("at")), "purchased")
    rows = _with_next(rows, F.when(F.col("event_type") == click, F.struct("at", "purchased")), "clicked")
    end = F.col("at") + hours * 60 * MICROS_PER_MINUTE
    steps = F.when(F.col("clicked.purchased") <= end, 3).when(F.col("clicked.at") <= end, 2).otherwise(1)
    users = (
        rows.where(F.col("event_type") == view)
        .groupBy(utc_date(F.timestamp_micros("at")).alias("funnel_day"), "user_id")
        .agg(F.max(steps).alias("reached"))
    )
    counted = users.groupBy("funnel_day").agg(*[F.count_if(F.col("reached") >= n).alias(step) for n, step in enumerate(FUNNEL_STEPS, 1)])
    listed = F.array(*[F.struct(F.lit(n).alias("step_number"), F.lit(s).alias("event_type"), F.col(s).alias("users")) for n, s in enumerate(FUNNEL_STEPS, 1)])
    return counted.select("funnel_day", F.inline(listed))
