"""Runnable jobs: each reads the raw tables of one data folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables
raw_customers, customer_feed, raw_orders, raw_order_items, exchange_rates and events. Jobs that publish or
quarantine rows write under a fresh folder in the shared checkpoint location unless a
location is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.functions.dates import parse_iso_timestamp
from clvforge.functions.text import filled_email, phone_digits
from clvforge.operators import approx, audits, baskets, customers, events, models, orders, quality, reports
from clvforge.operators.as_of import orders_with_customer_version
from clvforge.operators.identity import customer_identity_clusters, shared_contact_groups
from clvforge.operators.misspelt import misspelt_customer_groups
from clvforge.operators.purchases import next_order_waiting_curve, purchase_count_model, purchase_forecast
from clvforge.operators.spelling import similar_name_groups
from clvforge.plans import deliveries, etl, snapshots
from clvforge.session import published_location, scratch_location
from clvforge.sources.sinks import read_table, write_table
from clvforge.sources.tables import (
    load_named_tables,
    load_raw_tables,
    scan_customers,
    scan_events,
    scan_exchange_rates,
    scan_order_items,
    scan_orders,
    table_path,
)

PUBLISHED_CONF = "spark.clvforge.published"
DELIVERY_START = dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, data_dir: str):
    return load_raw_tables(spark, data_dir)


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_customers(spark, table_path(data_dir, "raw_customers"))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_orders(spark, table_path(data_dir, "raw_orders"))


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_exchange_rates(spark, table_path(data_dir, "exchange_rates"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_order_items(spark, table_path(data_dir, "raw_order_items"))


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.clean_customers(_customers(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.clean_orders(_orders(spark, data_dir), _rates(spark, data_dir))


# Scans --------------------------------------------------------------------------------


def scan_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customers(spark, data_dir)


def scan_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir)


def scan_exchange_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir)


# Customer cleaning --------------------------------------------------------------------


def standardize_phones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _customers(spark, data_dir)
    return raw.select("customer_id", "load_seq", "phone", phone_digits("phone").alias("phone_std"))


def fill_missing_emails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _customers(spark, data_dir)
    return raw.select("customer_id", "load_seq", "email", filled_email("email").alias("email_filled"))


def parse_signup_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _customers(spark, data_dir)
    return raw.select("customer_id", "load_seq", "signup_date", parse_iso_timestamp("signup_date").alias("signup_ts"))


def deduplicate_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.deduplicate_customers(_customers(spark, data_dir))


def clean_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir)


def customer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohorts(_dimension(spark, data_dir))


def audit_invalid_signup_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.invalid_signup_dates(_customers(spark, data_dir))


def email_domain_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.email_domain_counts(_dimension(spark, data_dir))


def customer_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_identity_clusters(_dimension(spark, data_dir))


def shared_contact_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_contact_groups(_dimension(spark, data_dir))


def customer_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return customers.customer_version_history(raw.customers, raw.feed())


def upsert_dim_customers_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the dimension of raw_customers, merge customer_feed into it, return the table."""
    target = target or scratch_location(spark, "published")
    raw = _raw(spark, data_dir)
    write_table(customers.clean_customers(raw.customers), target, etl.DIMENSION)
    return etl.upsert_published_dimension(spark, target, raw.feed())


def customer_feed_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    feed = raw.feed()
    before = etl.materialize(customers.clean_customers(raw.customers))
    after = customers.upsert_dim_customers(before, feed)
    return customers.customer_feed_changes(before, after, feed)


# Order cleaning -----------------------------------------------------------------------


def filter_invalid_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.filter_invalid_orders(_orders(spark, data_dir))


def normalize_currency_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return orders.normalize_currency_codes(raw.orders, raw.rates)


def rate_carry_forward_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return orders.rate_carry_forward_impact(raw.orders, raw.rates)


def order_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_status_history(_orders(spark, data_dir))


def lookup_exchange_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return orders.lookup_exchange_rates(raw.orders, raw.rates)


def convert_orders_to_usd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return orders.convert_orders_to_usd(raw.orders, raw.rates)


def clean_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fact(spark, data_dir)


def order_quarantine_job(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write the rows cleaning drops, with reasons, apart from the fact; return them read back."""
    location = location or scratch_location(spark, "quarantine")
    write_table(orders.order_quarantine(_orders(spark, data_dir)), location, "order_quarantine")
    return read_table(spark, location, "order_quarantine")


def duplicate_rate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.duplicate_rate_keys(_rates(spark, data_dir))


def rate_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return orders.rate_gaps(raw.orders, raw.rates)


def conversion_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return orders.conversion_outcomes(raw.orders, raw.rates)


def late_order_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.late_order_arrivals(_orders(spark, data_dir))


def audit_duplicate_order_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.duplicate_order_ids(_orders(spark, data_dir))


def order_status_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_status_changes(_orders(spark, data_dir))


def rate_staleness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.rate_staleness(_rates(spark, data_dir))


def latest_order_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.latest_order_records(_orders(spark, data_dir))


# Audits -------------------------------------------------------------------------------


def audit_duplicate_customer_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_customer_ids(_customers(spark, data_dir))


def audit_duplicate_customer_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_customer_rows(_customers(spark, data_dir))


def audit_missing_emails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.missing_emails(_customers(spark, data_dir))


def audit_invalid_phones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.invalid_phones(_customers(spark, data_dir))


def audit_nonpositive_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.nonpositive_amounts(_orders(spark, data_dir))


def audit_missing_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.missing_currency(_orders(spark, data_dir))


def audit_missing_order_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.missing_order_dates(_orders(spark, data_dir))


def audit_orphan_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.orphan_orders(raw.orders, raw.customers)


def audit_missing_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.missing_rates(raw.orders, raw.rates)


def audit_status_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.status_distribution(_orders(spark, data_dir))


def audit_rate_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.rate_coverage(_rates(spark, data_dir))


def run_exploration_audits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audits.run_exploration_audits(spark, raw.customers, raw.orders, raw.rates)


def column_quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return quality.column_quality_profile(
        {
            "raw_customers": raw.customers,
            "customer_feed": raw.feed(),
            "raw_orders": raw.orders,
            "exchange_rates": raw.rates,
        }
    )


# Reports ------------------------------------------------------------------------------


def _published(spark: SparkSession, data_dir: str, published: str | None) -> tuple[DataFrame, DataFrame] | None:
    location = published or spark.conf.get(PUBLISHED_CONF, None) or published_location(spark, data_dir)
    if not etl.is_finished(spark, location):
        return None
    return read_table(spark, location, etl.DIMENSION), read_table(spark, location, etl.FACT)


def customer_lifetime_value_job(
    spark: SparkSession, data_dir: str, published: str | None = None, ordered: bool = True
) -> DataFrame:
    """CLV report from the published star schema when it exists, else cleaned from raw.

    The star schema is looked for at ``published``, then at the location named by the
    session setting ``spark.clvforge.published``, then where the full refresh of
    ``data_dir`` publishes by default.
    """
    tables = _published(spark, data_dir, published)
    if tables is None:
        raw = _raw(spark, data_dir)
        tables = customers.clean_customers(raw.customers), orders.clean_orders(raw.orders, raw.rates)
    return reports.customer_lifetime_value(*tables, ordered=ordered)


def cohort_value_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_value_summary(customer_lifetime_value_job(spark, data_dir, ordered=False))


def top_customers_by_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_by_value(customer_lifetime_value_job(spark, data_dir, ordered=False))


def clv_rank_in_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clv_rank_in_cohort(customer_lifetime_value_job(spark, data_dir, ordered=False))


def customer_order_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_order_span(_fact(spark, data_dir))


def repeat_customer_rate_by_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return reports.repeat_customer_rate_by_cohort(
        customers.clean_customers(raw.customers), orders.clean_orders(raw.orders, raw.rates)
    )


def monthly_usd_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_usd_revenue(_fact(spark, data_dir))


def status_value_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_value_summary(_fact(spark, data_dir))


def orphan_customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return reports.orphan_customer_summary(raw.orders, raw.customers, raw.feed())


def rfm_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return reports.rfm_segments(customers.clean_customers(raw.customers), orders.clean_orders(raw.orders, raw.rates))


def approx_distinct_buyers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_month(orders.filter_invalid_orders(_orders(spark, data_dir)))


def approx_order_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_fact(spark, data_dir))


def approx_clv_deciles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_clv_deciles(customer_lifetime_value_job(spark, data_dir, ordered=False))


def customer_value_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return models.customer_value_clusters(
        customers.clean_customers(raw.customers), orders.true_dollar_orders(raw.orders, raw.rates)
    )


def churn_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return models.churn_risk_model(customers.clean_customers(raw.customers), orders.true_dollar_orders(raw.orders, raw.rates))


def clv_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return models.clv_forecast(customers.clean_customers(raw.customers), orders.true_dollar_orders(raw.orders, raw.rates))


# Publishing ---------------------------------------------------------------------------


def named_refresh_report(spark: SparkSession, target: str, fmt: str = "parquet", **source) -> DataFrame:
    """Refresh the star schema from catalog tables or views, then report lifetime value from it.

    ``source`` holds arguments of :func:`load_named_tables`. A missing name fails before anything is written.
    """
    etl.full_refresh_from_tables(load_named_tables(spark, **source), target, fmt=fmt)
    return reports.customer_lifetime_value(read_table(spark, target, etl.DIMENSION, fmt), read_table(spark, target, etl.FACT, fmt))


def etl_full_refresh_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh into ``target`` (by default the source folder's published location);
    rows read back per table."""
    target = target or published_location(spark, data_dir)
    fallback = f"{target}/_fallback"
    result = etl.etl_full_refresh(spark, data_dir, target, fallback)
    return result.load.as_dataframe(spark)


def etl_row_counts_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the full refresh into ``target`` (a fresh shared folder by default) and return
    its per-stage row counts."""
    target = target or scratch_location(spark, "published")
    result = etl.etl_full_refresh(spark, data_dir, target, f"{target}/_fallback")
    return result.stage_dataframe(spark)


def load_star_schema_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the raw tables and replace both tables at ``target`` (a fresh shared folder
    by default)."""
    target = target or scratch_location(spark, "published")
    raw = _raw(spark, data_dir)
    dimension = etl.materialize(customers.clean_customers(raw.customers))
    fact = etl.materialize(orders.clean_orders(raw.orders, raw.rates))
    return etl.load_star_schema(dimension, fact, target).as_dataframe(spark)


def orders_with_customer_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return orders_with_customer_version(raw.orders, raw.customers, raw.feed())


def similar_name_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_name_groups(_dimension(spark, data_dir))


def purchase_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return purchase_forecast(customers.clean_customers(raw.customers), orders.true_dollar_orders(raw.orders, raw.rates))


def misspelt_customer_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return misspelt_customer_groups(_dimension(spark, data_dir))


def purchase_count_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_count_model(_fact(spark, data_dir))


def next_order_waiting_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_order_waiting_curve(orders.filter_invalid_orders(_orders(spark, data_dir)))


def cohort_value_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_value_curve(_dimension(spark, data_dir), _fact(spark, data_dir))


def merged_customer_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.merged_customer_value(_dimension(spark, data_dir), _fact(spark, data_dir))


def lifetime_value_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lifetime_value_breakdown(_dimension(spark, data_dir), _orders(spark, data_dir), _rates(spark, data_dir))


def clean_spend_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.clean_spend_history(_dimension(spark, data_dir), _orders(spark, data_dir), _rates(spark, data_dir))


# Order lines and events ---------------------------------------------------------------


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(_items(spark, data_dir))


def product_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_lifetime_value(_dimension(spark, data_dir), _fact(spark, data_dir), _items(spark, data_dir))


def value_by_first_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.value_by_first_product(_dimension(spark, data_dir), _fact(spark, data_dir), _items(spark, data_dir))


def audit_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.audit_order_items(_orders(spark, data_dir), _items(spark, data_dir))


def daily_event_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.daily_event_funnel(scan_events(spark, table_path(data_dir, "events")))


# Stored state that later deliveries add to --------------------------------------------


def rolling_active_buyers_job(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store one summary of buyers per order day and report the last 7, 28 and 90 days from these alone."""
    location = location or scratch_location(spark, "summaries")
    write_table(approx.daily_buyer_sketches(orders.filter_invalid_orders(_orders(spark, data_dir))), location, "daily_buyers")
    return approx.rolling_active_buyers(read_table(spark, location, "daily_buyers"))


def incremental_order_refresh_job(
    spark: SparkSession, data_dir: str, start: dt.datetime = DELIVERY_START, table: str | None = None
) -> DataFrame:
    """Publish the orders landed before ``start`` by month, then add the later ones as a delivery."""
    table = table or scratch_location(spark, "order-months")
    # Compared as instants, whatever the session time zone.
    delivered = F.unix_micros("ingested_at") >= int(start.timestamp() * 1_000_000)
    return deliveries.incremental_order_refresh(_orders(spark, data_dir), _rates(spark, data_dir), table, delivered)


def compact_customer_changes_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Publish the dimension, log what the feed changes, compact, and return the table as read then."""
    table = table or scratch_location(spark, "customer-log")
    raw = _raw(spark, data_dir)
    snapshots.publish_snapshot(customers.clean_customers(raw.customers), table)
    snapshots.log_changes(spark, table, raw.feed(), "customer_feed")
    snapshots.compact(spark, table)
    return snapshots.read_customers(spark, table)
