"""The state in force equals a search through all states of a key, also across slices of time."""

import datetime as dt
import random

import pytest

from clvforge.operators.as_of import with_state_in_force

START = dt.datetime(2024, 1, 1)


def in_force(states, key, time):
    held = [s for s in states if s[0] == key is not None and s[1] is not None and time is not None and s[1] <= time]
    return max((s[2:] for s in held), default=None)


@pytest.mark.parametrize("slice_unit", ["hour", "day", "year"])
def test_equals_a_search_through_all_states(spark, slice_unit):
    rng = random.Random(3)

    def moment():
        return START + dt.timedelta(hours=rng.randrange(24 * 20) / 2)

    # Key 1 is on most events. Ranks do not follow time, so a late state may be of no use.
    states = [(rng.choice([1, 1, 2, 3]), moment(), rank, f"v{rank}") for rank in range(40)] + [(None, START, 99, "none"), (1, None, 98, "undated")]
    states += [(5, START + dt.timedelta(days=30), 41, "late")]
    events = [(i, rng.choice([1] * 8 + [2, 3, 4, 5, None]), moment()) for i in range(400)] + [(400, 1, None), (401, 1, START)]
    found = with_state_in_force(
        spark.createDataFrame(events, "event_id long, key_id long, at timestamp"),
        spark.createDataFrame(states, "key_id long, at timestamp, rank long, name string"),
        "key_id", "at", "rank", slice_unit,
    ).collect()
    assert len(found) == len(events)
    for r in found:
        assert (tuple(r.state) if r.state else None) == in_force(states, r.key_id, r.at)
        assert r.has_states == (r.key_id in {1, 2, 3, 5})
    assert {r.state is None for r in found if r.key_id == 1} == {True, False}


def test_without_states_or_events(spark):
    events = spark.createDataFrame([(1, START)], "key_id long, at timestamp")
    states = spark.createDataFrame([(1, START, 1)], "key_id long, at timestamp, rank long")
    assert with_state_in_force(events.limit(0), states, "key_id", "at", "rank").count() == 0
    row = with_state_in_force(events, states.limit(0), "key_id", "at", "rank").first()
    assert row.state is None and row.has_states is False
