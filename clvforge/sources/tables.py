"""Scans of the raw customer, order and exchange-rate sources.

Each scan resolves the source's schema (a metadata read), checks the required columns
and returns a lazy DataFrame of every row and column, values untouched. Resolution is
retried on transient failures; failures while executing are retried by Spark per task.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.sources.schemas import CUSTOMER_SCHEMA, EVENT_SCHEMA, ORDER_ITEM_SCHEMA, ORDER_SCHEMA, RATE_SCHEMA, require_columns

log = logging.getLogger(__name__)

R = TypeVar("R")

SOURCE_RETRIES = 2
SOURCE_RETRY_DELAY_SECONDS = 5.0


def with_retries(
    action: Callable[[], R],
    retries: int = SOURCE_RETRIES,
    delay_seconds: float = SOURCE_RETRY_DELAY_SECONDS,
    what: str = "source read",
    sleep: Callable[[float], None] = time.sleep,
) -> R:
    """Run ``action``, retrying up to ``retries`` more times ``delay_seconds`` apart."""
    attempt = 0
    while True:
        try:
            return action()
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            log.warning("%s failed; retry %d of %d in %.0f s", what, attempt, retries, delay_seconds, exc_info=True)
            sleep(delay_seconds)


def _read(spark: SparkSession, path: str, fmt: str, options: dict[str, str] | None) -> DataFrame:
    """``path`` is a catalog table or view name when ``fmt`` is "table"."""
    return spark.read.table(path) if fmt == "table" else spark.read.format(fmt).options(**(options or {})).load(path)


def _scan(
    spark: SparkSession, path: str, fmt: str, schema, source: str, retries: int, delay_seconds: float, options: dict[str, str] | None
) -> DataFrame:
    # A missing column stays missing, so only the read is tried again.
    read = with_retries(lambda: _read(spark, path, fmt, options), retries, delay_seconds, what=f"reading {source}")
    return require_columns(read, schema, source)


def scan_customers(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    retries: int = SOURCE_RETRIES,
    delay_seconds: float = SOURCE_RETRY_DELAY_SECONDS,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """All raw customer rows; requires customer_id, full_name, email, phone, signup_date."""
    return _scan(spark, path, fmt, CUSTOMER_SCHEMA, "customers", retries, delay_seconds, options)


def scan_orders(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    retries: int = SOURCE_RETRIES,
    delay_seconds: float = SOURCE_RETRY_DELAY_SECONDS,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """All raw order rows; requires order_id, customer_id, order_date, total_amount, currency, status."""
    return _scan(spark, path, fmt, ORDER_SCHEMA, "orders", retries, delay_seconds, options)


def scan_exchange_rates(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    retries: int = SOURCE_RETRIES,
    delay_seconds: float = SOURCE_RETRY_DELAY_SECONDS,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """All daily rate rows; requires currency, rate_to_usd and date."""
    return _scan(spark, path, fmt, RATE_SCHEMA, "exchange rates", retries, delay_seconds, options)


def scan_order_items(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    retries: int = SOURCE_RETRIES,
    delay_seconds: float = SOURCE_RETRY_DELAY_SECONDS,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """All raw order lines; requires order_id, line_number, product_id and line_amount."""
    return _scan(spark, path, fmt, ORDER_ITEM_SCHEMA, "order items", retries, delay_seconds, options)


def with_utc_times(df: DataFrame) -> DataFrame:
    """``df`` with its timestamps without a time zone read as UTC, whatever the session time zone."""
    local = [f.name for f in df.schema.fields if f.dataType == T.TimestampNTZType()]
    return df.withColumns({c: F.concat(F.col(c).cast("string"), F.lit("Z")).cast("timestamp") for c in local})


def scan_events(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    retries: int = SOURCE_RETRIES,
    delay_seconds: float = SOURCE_RETRY_DELAY_SECONDS,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """All user events, their times in UTC; requires user_id, ts and event_type."""
    read = with_retries(lambda: _read(spark, path, fmt, options), retries, delay_seconds, what="reading events")
    return require_columns(with_utc_times(read), EVENT_SCHEMA, "events")


@dataclass(frozen=True)
class RawTables:
    """The raw sources, each a lazy scan; ``data_dir`` is their folder unless they were read by name."""

    customers: DataFrame
    orders: DataFrame
    rates: DataFrame
    spark: SparkSession
    data_dir: str | None

    def feed(self) -> DataFrame:
        """The later delivery of customer versions, with the customer schema checks."""
        return scan_customers(self.spark, table_path(self.data_dir, "customer_feed"))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_raw_tables(
    spark: SparkSession,
    data_dir: str,
    retries: int = SOURCE_RETRIES,
    delay_seconds: float = SOURCE_RETRY_DELAY_SECONDS,
) -> RawTables:
    """Scan raw_customers, raw_orders and exchange_rates from one folder of Parquet tables."""
    opts = {"retries": retries, "delay_seconds": delay_seconds}
    return RawTables(
        customers=scan_customers(spark, table_path(data_dir, "raw_customers"), **opts),
        orders=scan_orders(spark, table_path(data_dir, "raw_orders"), **opts),
        rates=scan_exchange_rates(spark, table_path(data_dir, "exchange_rates"), **opts),
        spark=spark,
        data_dir=data_dir,
    )


def load_named_tables(
    spark: SparkSession,
    customers: str = "vw_raw_customers",
    orders: str = "vw_raw_orders",
    rates: str = "vw_exchange_rates",
    retries: int = SOURCE_RETRIES,
    delay_seconds: float = SOURCE_RETRY_DELAY_SECONDS,
) -> RawTables:
    """The raw sources by their names in the session's catalog, tables or views."""
    opts = {"fmt": "table", "retries": retries, "delay_seconds": delay_seconds}
    return RawTables(
        customers=scan_customers(spark, customers, **opts),
        orders=scan_orders(spark, orders, **opts),
        rates=scan_exchange_rates(spark, rates, **opts),
        spark=spark,
        data_dir=None,
    )
