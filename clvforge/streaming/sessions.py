"""User sessions kept current from a stream of events, in whatever order they arrive.

Each micro-batch writes what its new events add to each user's slots of time. Readers add these
pieces up and join neighbouring ones, so a late event can still extend a session or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clvforge.operators.events import MICROS_PER_MINUTE, SESSION_GAP_MINUTES, add_up_pieces, session_pieces, sessions_from_pieces
from clvforge.sources.sinks import is_missing_path
from clvforge.streaming.changelog import EPOCH, changelog_writer

PIECES, LATE, NEWEST = "pieces", "late", "newest"
NEWEST_SCHEMA = T.StructType([T.StructField("newest_ts", T.TimestampType()), T.StructField(EPOCH, T.LongType())])


def _newest_before(spark: SparkSession, sink: str, epoch: int):
    """Time of the newest event of all earlier micro-batches, from one row for each of them."""
    try:
        marks = spark.read.schema(NEWEST_SCHEMA).parquet(f"{sink}/{NEWEST}")
    except Exception as exc:
        if is_missing_path(exc):
            return None
        raise
    return marks.where(F.col(EPOCH) < epoch).agg(F.max(F.unix_micros("newest_ts"))).first()[0]


def start_event_sessions_stream(
    events: DataFrame,
    sink: str,
    checkpoint: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    late_minutes: int = SESSION_GAP_MINUTES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count each event into its user's sessions, once, however late it comes.

    Events older by more than ``late_minutes`` than the newest one of earlier micro-batches are
    also written as they are to ``sink/late``. The streaming state remembers every event, to tell
    repeats from new ones; keep it in a RocksDB state store when there are many. A micro-batch that
    is run again after a stop replaces what it wrote before.
    """
    sink = sink.rstrip("/")

    def write(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        changelog_writer(f"{sink}/{PIECES}")(session_pieces(batch, gap_minutes), epoch)
        newest = _newest_before(batch.sparkSession, sink, epoch)
        late = F.unix_micros("ts") < F.lit(newest).cast("long") - late_minutes * MICROS_PER_MINUTE
        changelog_writer(f"{sink}/{LATE}")(batch.where(late), epoch)
        changelog_writer(f"{sink}/{NEWEST}")(batch.agg(F.max("ts").alias("newest_ts")), epoch)
        batch.unpersist()

    return (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .dropDuplicates()
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_event_sessions(spark: SparkSession, sink: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """All sessions as of the last micro-batch; ``gap_minutes`` as given to the stream."""
    return sessions_from_pieces(add_up_pieces(spark.read.parquet(f"{sink.rstrip('/')}/{PIECES}")), gap_minutes)


def read_late_events(spark: SparkSession, sink: str) -> DataFrame:
    """The events that came late, with the micro-batch (``epoch``) each came in."""
    return spark.read.parquet(f"{sink.rstrip('/')}/{LATE}")
