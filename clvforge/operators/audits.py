"""Data-quality audits of the raw tables.

The audits look at raw values and trim ASCII spaces only, so they deliberately do not
mirror the cleaning rules: a lower-case 'usd' is a missing-rate finding here although
the cleaning converts it, and a NULL amount is not flagged although the cleaning drops it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.functions.text import ascii_blank

log = logging.getLogger(__name__)

AUDIT_THREADS = 4


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids held by more than one raw row; NULL ids group together."""
    return (
        customers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("num_records"))
        .where(F.col("num_records") > 1)
    )


def duplicate_customer_rows(customers: DataFrame) -> DataFrame:
    """Every raw row of a non-NULL id held by more than one row, versions side by side."""
    dup_ids = duplicate_customer_ids(customers).where(F.col("customer_id").isNotNull()).select("customer_id")
    return customers.join(dup_ids, "customer_id", "left_semi").orderBy(
        F.col("customer_id").asc(), F.col("signup_date").asc_nulls_first()
    )


def missing_emails(customers: DataFrame) -> DataFrame:
    """Raw customer rows whose email is NULL or only ASCII spaces."""
    return customers.where(ascii_blank("email"))


def invalid_phones(customers: DataFrame) -> DataFrame:
    """Raw customer rows whose phone is missing, blank or contains an ASCII letter."""
    phone = F.col("phone")
    return customers.where(ascii_blank(phone) | phone.rlike("[A-Za-z]")).select("customer_id", "full_name", "phone")


def nonpositive_amounts(orders: DataFrame) -> DataFrame:
    """Raw order rows with an amount of zero or less; NULL and NaN are not flagged."""
    amt = F.col("total_amount")
    return orders.where((amt <= F.lit(0.0)) & ~F.isnan(amt))


def missing_currency(orders: DataFrame) -> DataFrame:
    """Raw order rows whose currency is NULL or only ASCII spaces."""
    return orders.where(ascii_blank("currency"))


def missing_order_dates(orders: DataFrame) -> DataFrame:
    """Raw order rows whose order date is NULL or only ASCII spaces."""
    return orders.where(ascii_blank("order_date"))


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw order rows whose customer id is NULL or names no raw customer.

    The customer side is reduced to its distinct ids, which are hashed. The orders stream past
    them unsorted, so an account with a large share of all orders takes no memory.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return orders.join(ids.hint("shuffle_hash"), "customer_id", "left_anti").select(*orders.columns)


def missing_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Non-'USD' raw order rows with no usable rate, comparing raw codes and raw date text."""
    r = rates.select(
        F.col("currency").alias("_r_currency"), F.col("date").alias("_r_date"), F.col("rate_to_usd").alias("_r_rate")
    )
    o = orders.select("order_id", "order_date", "currency", "total_amount")
    cond = (o["order_date"] == r["_r_date"]) & (o["currency"] == r["_r_currency"])
    rate = F.col("_r_rate")
    return (
        o.join(r, cond, "left")
        .where(F.col("currency").isNotNull() & (F.col("currency") != F.lit("USD")) & (rate.isNull() | F.isnan(rate)))
        .select("order_id", "order_date", "currency", "total_amount")
    )


def status_distribution(orders: DataFrame) -> DataFrame:
    """Raw order rows per exact status text, largest first."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("num_orders")).orderBy(F.col("num_orders").desc())


def rate_coverage(rates: DataFrame) -> DataFrame:
    """Per raw currency text: first and last rate date text and the number of rate rows."""
    return rates.groupBy("currency").agg(
        F.min("date").alias("earliest_rate_date"),
        F.max("date").alias("latest_rate_date"),
        F.count(F.lit(1)).alias("num_days"),
    )


def exploration_audits(customers: DataFrame, orders: DataFrame, rates: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The eleven audits by name, each built on demand."""
    return {
        "audit_duplicate_customer_ids": lambda: duplicate_customer_ids(customers),
        "audit_duplicate_customer_rows": lambda: duplicate_customer_rows(customers),
        "audit_missing_emails": lambda: missing_emails(customers),
        "audit_invalid_phones": lambda: invalid_phones(customers),
        "audit_nonpositive_amounts": lambda: nonpositive_amounts(orders),
        "audit_missing_currency": lambda: missing_currency(orders),
        "audit_missing_order_dates": lambda: missing_order_dates(orders),
        "audit_orphan_orders": lambda: orphan_orders(orders, customers),
        "audit_missing_rates": lambda: missing_rates(orders, rates),
        "audit_status_distribution": lambda: status_distribution(orders),
        "audit_rate_coverage": lambda: rate_coverage(rates),
    }


AUDIT_COUNT_SCHEMA = T.StructType(
    [T.StructField("audit_name", T.StringType()), T.StructField("flagged_rows", T.LongType())]
)


def run_exploration_audits(spark: SparkSession, customers: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Run every audit on its own and report how many rows each flags.

    Each audit is counted by Spark in a job of its own, so one failing audit is logged
    and reported with a NULL count without hiding the others. The jobs are submitted
    from a few threads so that small audits share the cluster instead of queueing.
    Only the eleven counts reach the driver.
    """
    audits = exploration_audits(customers, orders, rates)

    def count(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int | None]:
        name, build = item
        try:
            return name, build().count()
        except Exception:
            log.exception("audit %s failed", name)
            return name, None

    with ThreadPoolExecutor(max_workers=AUDIT_THREADS) as pool:
        results = list(pool.map(count, audits.items()))
    return spark.createDataFrame(results, AUDIT_COUNT_SCHEMA)
