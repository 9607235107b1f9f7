"""Cleaning and conversion rules on small hand-built rows, including odd values."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.functions import filled_email, parse_iso_timestamp, phone_digits, round_money, signup_cohort
from clvforge.operators import customers, orders

CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("load_seq", T.LongType()),
    ]
)
ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ]
)
RATE = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_to_usd", T.DoubleType()),
        T.StructField("date", T.StringType()),
    ]
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# Phones -----------------------------------------------------------------------------


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("(030) 901.820-15", "03090182015"),
        ("tel. 7 or 8", "78"),
        ("000", "000"),
        ("\t12\n", "12"),
        ("๓-4", "๓4"),
        ("call me", None),
        ("", None),
        (None, None),
    ],
)
def test_phone_digits(spark, raw, expected):
    assert one_column(spark, [raw], phone_digits) == [expected]


def test_phone_digits_is_idempotent(spark):
    raw = ["+1 (212) 555-0147", "1-800-555-SHOP", "Ext 77", "๐๘๐-12", None, "-"]
    once = one_column(spark, raw, phone_digits)
    assert one_column(spark, once, phone_digits) == once


# Emails -----------------------------------------------------------------------------


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("\u00a0 \t", "unknown@domain.com"),
        ("nAn", "unknown@domain.com"),
        (None, "unknown@domain.com"),
        ("\u00a0Mia.K@post.example\n", "Mia.K@post.example"),
        ("nan@post.example", "nan@post.example"),
    ],
)
def test_filled_email(spark, raw, expected):
    assert one_column(spark, [raw], filled_email) == [expected]


def test_placeholder_is_a_parameter(spark):
    assert one_column(spark, ["", "x"], lambda c: filled_email(c, "none")) == ["none", "x"]


# Dates ------------------------------------------------------------------------------


@pytest.mark.parametrize(
    "raw,cohort",
    [
        ("2023-01-15", "2023-01"),
        ("2022-03-15 08:00:00", "2022-03"),
        ("2022-03-15T08:00:00", "2022-03"),
        (" 2022-03-15 ", "2022-03"),
        ("bad", None),
        ("", None),
        (None, None),
        ("15/03/2022", None),
        ("2022/03/15", None),
        ("2022-02-30", None),
        ("2022-13-01", None),
        ("0000-00-00", None),
        ("2023-1-5", None),
        ("2022-03-15 24:00:00", None),
        ("2022-03-15\n", None),
        ("2022-03-15 08:00:00\n", None),
    ],
)
def test_signup_cohort(spark, raw, cohort):
    assert one_column(spark, [raw], signup_cohort) == [cohort]


def test_parse_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    try:
        df = spark.createDataFrame([("2023-01-31 23:30:00",)], "v string")
        seconds = df.select(F.unix_seconds(parse_iso_timestamp("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == 1675207800


# Deduplication ----------------------------------------------------------------------


def dedup(spark, rows):
    df = spark.createDataFrame(rows, CUSTOMER)
    return sorted(customers.deduplicate_customers(df).collect(), key=lambda r: (r.customer_id is None, r.customer_id))


def test_latest_signup_wins_whatever_the_landing_order(spark):
    rows = [(7, "M", "new@x.org", "1", "2021-12-31 23:59:59", 1), (7, "M", "old@x.org", "2", "2021-12-31", 2), (8, "N", None, None, None, 3)]
    assert [(r.customer_id, r.email) for r in dedup(spark, rows)] == [(7, "new@x.org"), (8, None)]
    assert dedup(spark, []) == []


def test_unparsed_date_counts_as_latest(spark):
    rows = [(1, "A", "valid@x.com", "1", "2023-06-01", 5), (1, "A", "bad@x.com", "1", "not-a-date", 1)]
    assert [r.email for r in dedup(spark, rows)] == ["bad@x.com"]


def test_prefer_valid_dates_flag(spark):
    rows = [(1, "A", "valid@x.com", "1", "2023-06-01", 5), (1, "A", "bad@x.com", "1", "not-a-date", 1)]
    df = spark.createDataFrame(rows, CUSTOMER)
    kept = customers.deduplicate_customers(df, prefer_valid_dates=True).collect()
    assert [r.email for r in kept] == ["valid@x.com"]


def test_null_ids_form_one_group(spark):
    rows = [(None, "A", "a@x.com", "1", "2023-01-01", 1), (None, "B", "b@x.com", "2", "2023-02-01", 2)]
    kept = dedup(spark, rows)
    assert len(kept) == 1 and kept[0].full_name == "B"


def test_equal_dates_break_on_load_seq(spark):
    rows = [(1, "A", "late@x.com", "1", "2023-01-01", 9), (1, "A", "early@x.com", "1", "2023-01-01", 3)]
    assert [r.email for r in dedup(spark, rows)] == ["late@x.com"]


def test_clean_customers_never_mixes_versions(spark):
    rows = [(4, "K", "k@x.org", "11", "2020-05-05", 1), (4, "K", " ", "none", "2020-05-06", 2)]
    (kept,) = customers.clean_customers(spark.createDataFrame(rows, CUSTOMER)).collect()
    assert (kept.phone, kept.email) == (None, "unknown@domain.com")


def test_clean_customers_is_idempotent(spark):
    rows = [
        (1, "A", " x@y.com ", "+1 (555) 010-0001", "2023-01-15", 1),
        (1, "A", "NaN", "Ext 9", "bad", 2),
        (None, "N", None, None, None, 3),
        (3, "C", "c@y.com", "๐๘๑-23", "2022-02-30", 4),
    ]
    once = customers.clean_customers(spark.createDataFrame(rows, CUSTOMER))
    twice = customers.clean_customers(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


# Orders -----------------------------------------------------------------------------


def rates(spark, rows=None):
    rows = rows if rows is not None else [("CAD", 0.75, "2022-11-03"), ("SGD", 0.5, "2022-11-03"), ("SGD", 0.25, "2022-11-04")]
    return spark.createDataFrame(rows, RATE)


def usd(spark, order_rows, rate_df=None):
    df = spark.createDataFrame(order_rows, ORDER)
    out = orders.convert_orders_to_usd(df, rate_df if rate_df is not None else rates(spark))
    return sorted(out.collect(), key=lambda r: r.order_id)


def test_only_positive_amounts_pass(spark):
    amounts = [0.01, -0.01, 0.0, None, float("nan"), float("inf")]
    rows = [(i, None, amount, None) for i, amount in enumerate(amounts)]
    kept = orders.filter_invalid_orders(spark.createDataFrame(rows, ORDER))
    assert sorted(r.order_id for r in kept.collect()) == [0, 5]


@pytest.mark.parametrize(
    "day,amount,currency,expected",
    [
        ("2022-11-03", 8.0, "CAD", 6.0),
        ("2022-11-04", 8.0, "sgd\u00a0", 2.0),
        ("2022-11-04", 8.0, "CAD", 8.0),
        ("2022-11-03", 8.0, "", 8.0),
        ("2022-11-03 00:00:00", 8.0, "CAD", 8.0),
    ],
)
def test_conversion_uses_the_rate_of_the_very_day(spark, day, amount, currency, expected):
    (got,) = usd(spark, [(1, day, amount, currency)])
    assert (got.usd_amount, got.currency) == (expected, currency)


def test_usd_is_never_rounded_even_with_a_usd_rate(spark):
    (got,) = usd(spark, [(1, "2023-05-01", 10.005, "USD")], rates(spark, [("USD", 2.0, "2023-05-01")]))
    assert got.usd_amount == 10.005


@pytest.mark.parametrize("rate", [None, float("nan")])
def test_missing_rate_value_keeps_amount(spark, rate):
    (got,) = usd(spark, [(1, "2023-05-01", 75.0, "EUR")], rates(spark, [("EUR", rate, "2023-05-01")]))
    assert got.usd_amount == 75.0


def test_null_dates_never_match(spark):
    (got,) = usd(spark, [(1, None, 75.0, "EUR")], rates(spark, [("EUR", 2.0, None)]))
    assert got.usd_amount == 75.0


def test_duplicate_rates_repeat_the_order(spark):
    got = usd(spark, [(1, "2023-05-01", 10.0, "EUR")], rates(spark, [("EUR", 1.1, "2023-05-01"), ("eur", 1.2, "2023-05-01")]))
    assert sorted(r.usd_amount for r in got) == [11.0, 12.0]


def test_rounding_follows_exact_binary_value(spark):
    got = usd(spark, [(1, "2023-05-01", 2.675, "EUR"), (2, "2023-05-01", 0.125, "EUR")], rates(spark, [("EUR", 1.0, "2023-05-01")]))
    assert [r.usd_amount for r in got] == [2.67, 0.12]


def test_round_money_matches_python_round(spark):
    values = [2.675, 0.125, 1.005, -2.675, 1e-9, 12345.675, 0.0, -0.005, 10.0 / 3, 1e15 + 0.125]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_money("v")).collect()]
    assert got == [round(v, 2) for v in values]


def test_round_money_keeps_infinities_and_nan(spark):
    df = spark.createDataFrame([(float("inf"),), (float("nan"),), (None,)], "v double")
    got = [r[0] for r in df.select(round_money("v")).collect()]
    assert got[0] == float("inf") and math.isnan(got[1]) and got[2] is None


def test_empty_orders_keep_usd_column(spark):
    out = orders.convert_orders_to_usd(spark.createDataFrame([], ORDER), rates(spark))
    assert out.count() == 0
    assert out.schema["usd_amount"].dataType == T.DoubleType()


def test_clean_orders_filters_then_converts(spark):
    rows = [(1, "2022-11-03", -4.0, "SGD"), (2, "2022-11-03", 4.0, "SGD"), (3, None, 4.0, "USD")]
    out = orders.clean_orders(spark.createDataFrame(rows, ORDER), rates(spark))
    assert {r.order_id: r.usd_amount for r in out.collect()} == {2: 2.0, 3: 4.0}


def test_quarantine_and_filter_partition_the_input(spark):
    rows = [(1, "d", 1.0, "USD"), (2, "d", 0.0, "USD"), (3, "d", -0.0, "USD"), (4, "d", -2.0, "USD"),
            (5, "d", None, "USD"), (6, "d", float("nan"), "USD"), (7, "d", 1.0, "USD")]
    df = spark.createDataFrame(rows, ORDER)
    quarantined = {r.order_id: r.reason for r in orders.order_quarantine(df).collect()}
    kept = {r.order_id for r in orders.filter_invalid_orders(df).collect()}
    assert quarantined == {2: "zero_amount", 3: "zero_amount", 4: "negative_amount", 5: "null_amount", 6: "nan_amount"}
    assert kept == {1, 7}
