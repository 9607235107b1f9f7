"""Column expressions against plain Python versions of the same rules, on generated values."""

import datetime as dt
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clvforge.functions import currency_key, filled_email, parse_iso_timestamp, phone_digits, round_money

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Text mixing digits (ASCII and Thai), letters, punctuation and many kinds of whitespace.
MESSY_TEXT = st.text(
    alphabet=st.sampled_from(list("0123456789๐๑๒abcXYZ-+()./@ \t  　nNaA")), max_size=14
)


def spark_values(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


def expected_phone(value):
    """Every decimal digit of any script, in order; nothing at all if there is none."""
    kept = "".join(c for c in value or "" if unicodedata.category(c) == "Nd")
    return kept if kept else None


def expected_email(value):
    """The text between its first and last visible character, unless there is none or it spells nan."""
    visible = [at for at, c in enumerate(value or "") if not c.isspace()]
    inner = value[visible[0] : visible[-1] + 1] if visible else ""
    return "unknown@domain.com" if inner.casefold() in ("", "nan") else inner


def python_key(s):
    if s is None:
        return None
    t = s.strip().upper()
    return t or None


@SETTINGS
@given(st.lists(st.one_of(st.none(), MESSY_TEXT), min_size=40, max_size=80))
def test_text_rules_match_python(spark, values):
    assert spark_values(spark, values, phone_digits) == [expected_phone(v) for v in values]
    assert spark_values(spark, values, filled_email) == [expected_email(v) for v in values]
    assert spark_values(spark, values, currency_key) == [python_key(v) for v in values]


@SETTINGS
@given(
    st.lists(
        st.floats(min_value=-1e9, max_value=1e9, allow_nan=False).map(lambda x: round(x, 3)),
        min_size=40,
        max_size=80,
    )
)
def test_money_rounding_matches_python(spark, values):
    assert spark_values(spark, values, round_money, "double") == [round(v, 2) for v in values]


def python_timestamp(s):
    if s is None:
        return None
    t = s.strip(" ")
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
        if len(t) == (10 if fmt == "%Y-%m-%d" else 19):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                pass
    return None


DATE_TEXT = st.builds(
    lambda y, m, d, sep, h, mi, s, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{pad}"
    if sep
    else f"{pad}{y:04d}-{m:02d}-{d:02d}{pad}",
    st.integers(1900, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from(["", " ", "T"]),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.sampled_from(["", " "]),
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), DATE_TEXT, MESSY_TEXT), min_size=40, max_size=80))
def test_date_parsing_matches_python(spark, values):
    got = spark_values(spark, values, lambda c: F.date_format(parse_iso_timestamp(c), "yyyy-MM-dd HH:mm:ss"))
    expected = [None if (p := python_timestamp(v)) is None else p.strftime("%Y-%m-%d %H:%M:%S") for v in values]
    assert got == expected
