"""Each audit on hand-written rows with known findings."""

import pytest

from clvforge.operators import audits

CUSTOMERS = "customer_id long, full_name string, email string, phone string, signup_date string"
ORDERS = "order_id long, customer_id long, order_date string, total_amount double, currency string, status string"
NAN = float("nan")


@pytest.fixture(scope="module")
def customers(spark):
    rows = [
        (1, "a", "a@x.org", "12", "2020-02-02"),
        (1, "b", None, "1O2", "2020-01-01"),
        (2, "c", "  ", None, None),
        (None, "d", "\t", " ", None),
        (None, "e", "", "๑", None),
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (10, 1, "2020-03-01", 5.0, "EUR", "done"),
        (11, 3, "2020-03-01", 0.0, "eur", "done"),
        (12, None, " ", -1.0, None, None),
        (13, 2, None, NAN, " ", "Done"),
        (14, 2, "2020-03-02", None, "USD", "done"),
        (15, 2, "2020-03-02", 5.0, "EUR", None),
        (16, 2, "2020-03-03", 5.0, "EUR", None),
    ]
    return spark.createDataFrame(rows, ORDERS)


@pytest.fixture(scope="module")
def rates(spark):
    rows = [("EUR", 1.5, "2020-03-01"), ("EUR", NAN, "2020-03-02"), (None, 1.0, "2020-03-03")]
    return spark.createDataFrame(rows, "currency string, rate_to_usd double, date string")


def test_customer_audits(customers):
    assert {tuple(r) for r in audits.duplicate_customer_ids(customers).collect()} == {(1, 2), (None, 2)}
    assert [r.full_name for r in audits.duplicate_customer_rows(customers).collect()] == ["b", "a"]
    assert {r.full_name for r in audits.missing_emails(customers).collect()} == {"b", "c", "e"}
    assert {r.full_name for r in audits.invalid_phones(customers).collect()} == {"b", "c", "d"}


def test_order_audits(orders, customers):
    def ids(df):
        return {r.order_id for r in df.collect()}

    assert ids(audits.nonpositive_amounts(orders)) == {11, 12}
    assert ids(audits.missing_currency(orders)) == {12, 13}
    assert ids(audits.missing_order_dates(orders)) == {12, 13}
    assert ids(audits.orphan_orders(orders, customers)) == {11, 12}
    assert {tuple(r) for r in audits.status_distribution(orders).collect()} == {("done", 3), (None, 3), ("Done", 1)}


def test_rate_audits(orders, rates):
    assert {r.order_id for r in audits.missing_rates(orders, rates).collect()} == {11, 13, 15, 16}
    found = {tuple(r) for r in audits.rate_coverage(rates).collect()}
    assert found == {("EUR", "2020-03-01", "2020-03-02", 2), (None, "2020-03-03", "2020-03-03", 1)}
