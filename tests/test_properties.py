"""Laws that hold for any input: partitioning does not change results, cleaning is
idempotent, and order counts add up."""

from pyspark.sql import functions as F

from clvforge.operators import audits, reports
from clvforge.functions.text import currency_key
from clvforge.operators.customers import clean_customers, deduplicate_customers, latest_versions, upsert_dim_customers
from clvforge.operators.orders import clean_orders, filter_invalid_orders, order_quarantine
from clvforge.sources.tables import load_raw_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = load_raw_tables(spark, odd_dir)
    one = clean_customers(raw.customers.coalesce(1))
    many = clean_customers(raw.customers.repartition(13, "full_name"))
    assert rows(one) == rows(many)
    fact_one = clean_orders(raw.orders.coalesce(1), raw.rates.coalesce(1))
    fact_many = clean_orders(raw.orders.repartition(11), raw.rates.repartition(3))
    assert rows(fact_one) == rows(fact_many)


def test_aggregate_dedup_equals_window_dedup(spark, odd_dir):
    raw = load_raw_tables(spark, odd_dir)
    assert rows(latest_versions(raw.customers)) == rows(deduplicate_customers(raw.customers))


def test_upsert_equals_cleaning_everything_and_is_idempotent(spark, odd_dir):
    raw = load_raw_tables(spark, odd_dir)
    dimension = clean_customers(raw.customers)
    merged = upsert_dim_customers(dimension, raw.feed())
    assert rows(merged) == rows(clean_customers(raw.customers.unionByName(raw.feed())))
    assert rows(upsert_dim_customers(merged, raw.feed())) == rows(merged)


def test_quarantine_and_kept_rows_cover_the_input(spark, odd_dir):
    orders = load_raw_tables(spark, odd_dir).orders
    assert filter_invalid_orders(orders).count() + order_quarantine(orders).count() == orders.count()


def test_clv_orders_plus_orphans_equal_fact_rows(spark, odd_dir):
    raw = load_raw_tables(spark, odd_dir)
    dimension = clean_customers(raw.customers)
    fact = clean_orders(raw.orders, raw.rates)
    clv = reports.customer_lifetime_value(dimension, fact)
    counted = clv.agg(F.sum("total_orders_placed")).first()[0]
    unmatched = fact.join(dimension.select("customer_id"), "customer_id", "left_anti").count()
    assert counted + unmatched == fact.count()


def test_unique_rates_preserve_order_rows(spark, odd_dir):
    raw = load_raw_tables(spark, odd_dir)
    unique = raw.rates.withColumn("_k", currency_key("currency")).dropDuplicates(["_k", "date"]).drop("_k")
    valid = filter_invalid_orders(raw.orders)
    assert clean_orders(raw.orders, unique).count() == valid.count()


def test_audit_counts_match_each_audit(spark, small_dir):
    raw = load_raw_tables(spark, small_dir)
    summary = {r.audit_name: r.flagged_rows for r in audits.run_exploration_audits(spark, raw.customers, raw.orders, raw.rates).collect()}
    built = audits.exploration_audits(raw.customers, raw.orders, raw.rates)
    assert summary == {name: build().count() for name, build in built.items()}


def test_failing_audit_does_not_hide_the_others(spark, small_dir):
    raw = load_raw_tables(spark, small_dir)
    broken_rates = raw.rates.withColumn("rate_to_usd", F.col("currency").cast("double"))
    summary = {r.audit_name: r.flagged_rows for r in audits.run_exploration_audits(spark, raw.customers, raw.orders, broken_rates).collect()}
    assert summary["audit_missing_rates"] is None
    assert summary["audit_missing_emails"] == audits.missing_emails(raw.customers).count()
