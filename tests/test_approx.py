"""Approximate queries stay within their stated error of the exact answers."""

import bisect
import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from clvforge.functions.dates import iso_date_prefix
from clvforge.functions.text import PYTHON_WHITESPACE
from clvforge.operators import approx
from clvforge.operators.customers import clean_customers
from clvforge.operators.orders import clean_orders, filter_invalid_orders
from clvforge.operators.reports import customer_lifetime_value
from clvforge.sources.tables import load_raw_tables


def within_rank(values, p, got, tolerance=0.01):
    """True when some position of ``got`` in sorted ``values`` is within tolerance of p*n."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    if lo == hi:
        return False
    target = p * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_distinct_buyers_within_five_percent(spark, data_root):
    valid = filter_invalid_orders(load_raw_tables(spark, f"{data_root}/sf0.01").orders)
    month = F.when(iso_date_prefix("order_date").isNotNull(), F.substring("order_date", 1, 7))
    exact = dict(
        valid.where(month.isNotNull()).groupBy(month.alias("m")).agg(F.count_distinct("customer_id")).collect()
    )
    got = dict((r.order_month, r.approx_buyers) for r in approx.approx_distinct_buyers_by_month(valid).collect())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_order_value_quantiles_within_rank_error(spark, data_root):
    raw = load_raw_tables(spark, f"{data_root}/sf0.01")
    fact = clean_orders(raw.orders, raw.rates)
    rows = fact.select("currency", "usd_amount").collect()
    groups = {}
    for cur, v in rows:
        key = None if cur is None else (cur.strip(PYTHON_WHITESPACE).upper() or None)
        groups.setdefault(key, []).append(v)
    for values in groups.values():
        values.sort()
    out = approx.approx_order_value_quantiles(fact).collect()
    assert {(r.currency_key, r.p) for r in out} == {(k, p) for k in groups for p in (0.5, 0.9, 0.99)}
    for r in out:
        assert within_rank(groups[r.currency_key], r.p, r.usd_value), r


def test_clv_deciles_within_rank_error(spark, data_root):
    raw = load_raw_tables(spark, f"{data_root}/sf0.01")
    clv = customer_lifetime_value(clean_customers(raw.customers), clean_orders(raw.orders, raw.rates))
    values = sorted(r[0] for r in clv.select("lifetime_value_usd").collect())
    out = approx.approx_clv_deciles(clv).collect()
    assert [r.p for r in out] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    for r in out:
        assert within_rank(values, r.p, r.value_usd), r


def test_stored_buyer_summaries_answer_any_range_of_days(spark, small_dir):
    valid = filter_invalid_orders(load_raw_tables(spark, small_dir).orders)
    sketches = approx.daily_buyer_sketches(valid).checkpoint()
    bought = defaultdict(set)
    for day, buyer in valid.select(iso_date_prefix("order_date"), "customer_id").collect():
        if day and buyer is not None:
            bought[day].add(buyer)

    def exact(first, last):
        return len(set().union(*(buyers for day, buyers in bought.items() if first <= day <= last)))

    rolling = approx.rolling_active_buyers(sketches).collect()
    assert sorted(r.order_day for r in rolling) == sorted(bought)
    for r in rolling:
        for span in (7, 28, 90):
            count = exact(r.order_day - dt.timedelta(days=span - 1), r.order_day)
            assert abs(r[f"buyers_{span}d"] - count) <= max(1, 0.05 * count)
    for first, last in ((dt.date(2021, 1, 1), dt.date(2023, 12, 31)), (dt.date(2022, 3, 5), dt.date(2022, 9, 9)), (dt.date(2030, 1, 1), dt.date(2030, 2, 1))):
        assert abs(approx.buyers_between(sketches, first, last) - exact(first, last)) <= max(1, 0.05 * exact(first, last))
