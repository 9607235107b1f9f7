"""Sessions and funnels against plain versions, over events made up for the test."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from clvforge.operators.events import daily_event_funnel, event_sessions
from clvforge.streaming.sessions import read_event_sessions, read_late_events, start_event_sessions_stream

SCHEMA = "event_id long, ts timestamp, user_id long, event_type string"
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def made_up_events(seed, n=400):
    """Few users with many events, on a grid of 10 minutes so that gaps and limits are met exactly."""
    rng = random.Random(seed)
    rows = [
        (i, START + dt.timedelta(minutes=10 * rng.randrange(700)), rng.choice([1, 1, 1, 2, 3]), rng.choice(["view", "click", "purchase", "View", None]))
        for i in range(n)
    ]
    return rows + rows[:20] + [(n, None, 1, "view"), (n + 1, START, None, "view")]


def usable(rows):
    return sorted({r for r in rows if r[1] and r[2] is not None}, key=lambda r: (r[2], r[1], r[0]))


def plain_sessions(rows):
    sessions = []
    for _, ts, user, kind in usable(rows):
        if not sessions or sessions[-1][0] != user or ts - sessions[-1][2] >= dt.timedelta(minutes=30):
            sessions.append([user, ts, ts, 0, 0])
        sessions[-1][2] = ts
        sessions[-1][3] += 1
        sessions[-1][4] += kind == "purchase"
    return sorted((u, int(a.timestamp()), int(b.timestamp()), n, p) for u, a, b, n, p in sessions)


def plain_funnel(rows):
    times = defaultdict(set)
    for _, ts, user, kind in usable(rows):
        times[user, kind].add(ts)
    reached = defaultdict(set)
    day = dt.timedelta(hours=24)
    for (user, kind), views in list(times.items()):
        for v in views if kind == "view" else ():
            reached[v.date(), 1].add(user)
            clicks = [c for c in times[user, "click"] if v < c <= v + day]
            if clicks:
                reached[v.date(), 2].add(user)
            if any(c < p <= v + day for c in clicks for p in times[user, "purchase"]):
                reached[v.date(), 3].add(user)
    days = {d for d, _ in reached}
    return sorted((d, n, step, len(reached[d, n])) for d in days for n, step in enumerate(["view", "click", "purchase"], 1))


def seconds(sessions):
    return sorted(map(tuple, sessions.select("user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "events", "purchases").collect()))


def test_sessions_equal_a_plain_version(spark):
    rows = made_up_events(1)
    events = spark.createDataFrame(rows, SCHEMA)
    assert seconds(event_sessions(events)) == plain_sessions(rows)
    assert event_sessions(events.limit(0)).count() == 0


def test_funnel_equals_a_plain_version_for_any_slices(spark):
    for seed, minutes in ((2, 60), (3, 10), (4, 100_000)):
        rows = made_up_events(seed, 120)
        funnel = daily_event_funnel(spark.createDataFrame(rows, SCHEMA), slice_minutes=minutes)
        assert sorted(map(tuple, funnel.collect())) == plain_funnel(rows)
    assert daily_event_funnel(spark.createDataFrame([], SCHEMA)).count() == 0


def test_streamed_sessions_count_late_events_once_and_survive_a_stop(spark, tmp_path):
    rows = made_up_events(5)
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sessions")

    def run():
        arriving = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        start_event_sessions_stream(arriving, sink, str(tmp_path / "progress")).awaitTermination()

    for arrived in (rows[:200], rows[200:]):
        spark.createDataFrame(arrived, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run()
        run()
    assert seconds(read_event_sessions(spark, sink)) == plain_sessions(rows)
    first, second = set(usable(rows[:200])), set(usable(rows))
    newest = max(r[1] for r in first)
    late = {r[0] for r in second - first if r[1] < newest - dt.timedelta(minutes=30)}
    assert sorted(r.event_id for r in read_late_events(spark, sink).collect()) == sorted(late)
