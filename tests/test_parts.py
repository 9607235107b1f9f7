"""What a task holds in memory: parts of even size, and no sorting of all orders of one account."""

import contextlib
import io

import pytest

from clvforge.functions.parts import in_even_parts
from clvforge.operators.audits import orphan_orders
from clvforge.operators.baskets import value_by_first_product
from clvforge.operators.orders import clean_spend_history, duplicate_order_ids
from clvforge.operators.quality import column_profile
from clvforge.operators.spelling import filed_names

ORDERS = "order_id long, customer_id long, order_date string, total_amount double, currency string, status string, ingested_at timestamp"


@pytest.fixture()
def large(spark):
    """Tables count as too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_parts_follow_the_number_of_rows(spark):
    dealt = in_even_parts(spark.range(1000), "id", rows_per_part=10)
    assert dealt.rdd.getNumPartitions() == 100
    assert dealt.count() == 1000


def test_orphan_orders_are_found_without_sorting_orders(large):
    assert "SortMergeJoin" not in plan(orphan_orders(empty(large, ORDERS), empty(large, "customer_id long")))


def test_spend_history_does_not_sort_orders_by_customer(large):
    rates = empty(large, "currency string, rate_to_usd double, date string")
    assert "SortMergeJoin [customer_id" not in plan(clean_spend_history(empty(large, "customer_id long"), empty(large, ORDERS), rates))


def test_value_by_first_product_does_not_sort_orders_by_customer(large):
    items = empty(large, "order_id long, product_id long")
    fact = empty(large, ORDERS + ", usd_amount double")
    assert "SortMergeJoin" not in plan(value_by_first_product(empty(large, "customer_id long"), fact, items))


def test_duplicate_order_ids_are_counted_where_they_meet(spark):
    assert plan(duplicate_order_ids(empty(spark, ORDERS))).count("Exchange") == 1


def test_profile_does_not_repeat_rows_per_column(spark):
    assert "Expand" not in plan(column_profile(empty(spark, ORDERS), "orders"))


def test_names_are_spread_before_they_are_filed(spark):
    names = spark.createDataFrame([("zelie example",)], "name string").selectExpr("name", "struct(1L AS customers, name) AS place").coalesce(1)
    assert filed_names(names).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
