"""Approximate aggregates for dashboards over all history.

Sketches are merged map-side, so a month or currency holding a third of all rows still
costs one small sketch per task instead of a shuffle of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.dates import iso_date_prefix
from clvforge.functions.text import currency_key

# HyperLogLog++ relative standard deviation; 5% is then about 2.5 standard deviations.
DISTINCT_RSD = 0.01
# 2^14 registers: a relative standard error of 0.8%, also after merging.
SKETCH_BITS = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000

ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_distinct_buyers_by_month(valid_orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL buyers per order month of rows with a valid ISO date."""
    month = F.when(iso_date_prefix("order_date").isNotNull(), F.substring("order_date", 1, 7))
    return (
        valid_orders.select(month.alias("order_month"), "customer_id")
        .where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"))
    )


def daily_buyer_sketches(valid_orders: DataFrame) -> DataFrame:
    """One mergeable summary of the buyers of each order day: (order_day, buyers).

    A summary takes 16 KB at most. Stored, it answers any range of days without the orders, and
    summaries of later deliveries can be merged in.
    """
    return (
        valid_orders.select(iso_date_prefix("order_date").alias("order_day"), "customer_id")
        .where("order_day IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("order_day")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    )


def buyers_between(sketches: DataFrame, first_day: dt.date, last_day: dt.date) -> float:
    """Estimated distinct buyers from ``first_day`` to ``last_day``, both included."""
    chosen = sketches.where(F.col("order_day").between(first_day, last_day))
    return float(chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("buyers"))).first()[0] or 0)


def rolling_active_buyers(sketches: DataFrame, spans: tuple[int, ...] = (7, 28, 90)) -> DataFrame:
    """Per order day, the estimated distinct buyers of the last so many days, itself included.

    One window over all days is enough: there is one row per calendar day, whatever the orders.
    """
    days = Window.orderBy(F.unix_date("order_day"))

    def within(span: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("buyers").over(days.rangeBetween(1 - span, 0))).cast("double")

    return sketches.select("order_day", *[within(span).alias(f"buyers_{span}d") for span in spans])


def _explode_quantiles(grouped: DataFrame, probs: tuple[float, ...], value_col: str, keys: list[str]) -> DataFrame:
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("v"))
    return grouped.select(*keys, F.explode(pairs).alias("_pv")).select(
        *keys, F.col("_pv.p").alias("p"), F.col("_pv.v").alias(value_col)
    )


def approx_order_value_quantiles(
    fact: DataFrame, probs: tuple[float, ...] = ORDER_VALUE_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated quantiles of usd_amount per currency key (NULL key as one group)."""
    grouped = (
        fact.select(currency_key("currency").alias("currency_key"), "usd_amount")
        .groupBy("currency_key")
        .agg(F.percentile_approx("usd_amount", list(probs), accuracy).alias("_q"))
    )
    return _explode_quantiles(grouped, probs, "usd_value", ["currency_key"])


def approx_clv_deciles(clv: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated deciles of lifetime value across all dimension customers."""
    grouped = clv.agg(F.percentile_approx("lifetime_value_usd", list(DECILES), accuracy).alias("_q"))
    return _explode_quantiles(grouped, DECILES, "value_usd", [])
