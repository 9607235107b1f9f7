"""Valuing orders at the latest known rate, on small made-up tables."""

import pytest

from clvforge.operators.orders import rate_carry_forward_impact, true_dollar_orders

ORDERS = [
    (1, 7, "2024-01-05", 10.0, "eur"),  # rate of the 3rd: mean of 1.0 and 1.2
    (2, 7, "2024-01-01", 10.0, "EUR"),  # before the first rate
    (3, 7, "2024-01-03", 10.0, "EUR"),  # has its own rate
    (4, 7, None, 10.0, "EUR"),
    (5, 7, "2024-02-01", 10.0, "GBP"),  # never has a rate
    (6, 7, "2024-02-01", 10.0, None),
    (7, 7, "2024-02-01", -1.0, "EUR"),
]
RATES = [("EUR", 1.0, "2024-01-03"), ("EUR", 1.2, "2024-01-03"), ("EUR", float("nan"), "2024-01-04"), ("EUR", 9.0, "2024-01-04 x")]


@pytest.fixture(scope="module")
def tables(spark):
    orders = spark.createDataFrame(ORDERS, "order_id long, customer_id long, order_date string, total_amount double, currency string")
    return orders, spark.createDataFrame(RATES, "currency string, rate_to_usd double, date string")


def test_impact_counts_only_orders_without_a_rate(tables):
    rows = {(r.currency_key, r.order_month): (r.gap_rows, r.carried_rows, round(r.carried_usd, 2)) for r in rate_carry_forward_impact(*tables).collect()}
    assert rows == {("EUR", "2024-01"): (2, 1, 21.0), ("EUR", None): (1, 0, 10.0), ("GBP", "2024-02"): (1, 0, 10.0)}


def test_true_dollars_leave_out_what_no_rate_can_value(tables):
    assert {r.order_id: round(r.usd_amount, 2) for r in true_dollar_orders(*tables).collect()} == {1: 11.0, 3: 11.0, 6: 10.0}
