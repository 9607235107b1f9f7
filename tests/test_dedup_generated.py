"""Deduplication against a plain Python version of the rule, on generated versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from clvforge.operators.customers import deduplicate_customers, latest_versions

SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("load_seq", T.LongType()),
    ]
)

# Few ids and few dates so that ids repeat, dates tie, and some dates cannot be read.
SIGNUP = st.sampled_from(["2023-01-15", "2023-01-15 08:00:00", "2022-02-30", "bad", "", None, "2023-06-01", " 2021-12-31 "])
VERSION = st.tuples(st.one_of(st.none(), st.integers(1, 6)), SIGNUP, st.integers(1, 40))


def parsed(text):
    if text is None:
        return None
    t = text.strip(" ")
    for fmt, size in (("%Y-%m-%d", 10), ("%Y-%m-%d %H:%M:%S", 19)):
        if len(t) == size:
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                pass
    return None


def python_dedup(rows):
    best = {}
    for row in rows:
        cid, _, text, seq = row
        ts = parsed(text)
        # An unreadable date outranks every readable one; then later dates, then load_seq.
        rank = (ts is None, ts or dt.datetime.min, seq)
        if cid not in best or rank > best[cid][0]:
            best[cid] = (rank, row)
    return sorted((row for _, row in best.values()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(VERSION, min_size=1, max_size=40))
def test_dedup_matches_python(spark, versions):
    # One row per load_seq: equal load_seq means an exact copy, as the landing promises.
    by_seq = {}
    for cid, text, seq in versions:
        by_seq.setdefault(seq, (cid, f"name{seq}", text, seq))
    rows = list(by_seq.values())
    df = spark.createDataFrame(rows + rows[:3], SCHEMA)
    expected = python_dedup(rows)
    assert sorted(map(tuple, deduplicate_customers(df).collect()), key=repr) == expected
    assert sorted(map(tuple, latest_versions(df).collect()), key=repr) == expected
