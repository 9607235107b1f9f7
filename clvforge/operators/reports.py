"""Reports over the cleaned dimension and the US-dollar order fact.

Order-side measures are aggregated per customer before they meet the dimension, so the
join sees one row per customer on each side however many orders a hot account has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.dates import iso_date_prefix, signup_cohort
from clvforge.functions.ranking import with_sort_position
from clvforge.functions.text import strip_whitespace
from clvforge.operators.customers import latest_versions
from clvforge.operators.identity import customer_identity_clusters
from clvforge.operators.orders import clean_orders, with_unconverted
from clvforge.session import checkpoint_root


def _orders_per_customer(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("order_id").alias("_orders"), F.sum("usd_amount").alias("_usd"))
    )


def customer_lifetime_value(dimension: DataFrame, fact: DataFrame, ordered: bool = True) -> DataFrame:
    """Per dimension customer: fact rows placed, US-dollar lifetime value and signup cohort.

    Customers without orders get 0 and 0.0; fact rows of unknown or NULL customers drop
    out. The sum is rounded once to cents, halves away from zero. Highest value first,
    then customer id; reports built on these rows pass ``ordered=False`` to skip the
    global sort.
    """
    per_customer = _orders_per_customer(fact)
    joined = dimension.select("customer_id", "full_name", "signup_date").join(per_customer, "customer_id", "left")
    rows = joined.select(
        "customer_id",
        "full_name",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("total_orders_placed"),
        F.round(F.coalesce(F.col("_usd"), F.lit(0.0)), 2).alias("lifetime_value_usd"),
        signup_cohort("signup_date").alias("customer_cohort"),
    )
    return rows.orderBy(F.col("lifetime_value_usd").desc(), F.col("customer_id").asc()) if ordered else rows


def cohort_value_summary(clv: DataFrame) -> DataFrame:
    """Per signup cohort: customers, buyers, orders and total and mean lifetime value."""
    return (
        clv.groupBy("customer_cohort")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("total_orders_placed") > 0, 1)).alias("buyers"),
            F.sum("total_orders_placed").cast("long").alias("orders"),
            F.sum("lifetime_value_usd").alias("value_usd"),
        )
        .withColumn("avg_value_usd", F.col("value_usd") / F.col("customers"))
    )


def top_customers_by_value(clv: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime value, ranked 1 to ``k``.

    The limit is the report itself; Spark keeps a top-k per partition before merging.
    """
    order = [F.col("lifetime_value_usd").desc(), F.col("customer_id").asc_nulls_last()]
    top = clv.orderBy(*order).limit(k)
    # The window below sees at most k rows, so one partition is enough.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id",
        "full_name",
        "total_orders_placed",
        "lifetime_value_usd",
    )


def clv_rank_in_cohort(clv: DataFrame) -> DataFrame:
    """Each customer's rank (ties share, gaps follow) and value share within their cohort.

    A cohort may hold a large share of all customers, so no task ranks a whole cohort:
    customers get their global position in (cohort, value descending, id) order from a
    range-partitioned sort, a tie group's rank is its first position minus the cohort's
    first position plus one, and those two minimums and the cohort totals are
    aggregates that combine map-side.
    """
    rows = clv.where(F.col("customer_cohort").isNotNull()).select(
        "customer_id", "customer_cohort", "lifetime_value_usd"
    )
    order = [F.col("customer_cohort").asc(), F.col("lifetime_value_usd").desc(), F.col("customer_id").asc()]
    positioned = with_sort_position(rows, order, "_pos")
    tie_start = positioned.groupBy("customer_cohort", "lifetime_value_usd").agg(F.min("_pos").alias("_tie_start"))
    cohorts = positioned.groupBy("customer_cohort").agg(
        F.min("_pos").alias("_cohort_start"), F.sum("lifetime_value_usd").alias("_cohort_total")
    )
    total = F.col("_cohort_total")
    return (
        positioned.join(tie_start, ["customer_cohort", "lifetime_value_usd"])
        .join(cohorts, "customer_cohort")
        .select(
            "customer_id",
            "customer_cohort",
            "lifetime_value_usd",
            (F.col("_tie_start") - F.col("_cohort_start") + 1).cast("int").alias("cohort_rank"),
            F.when(total != F.lit(0.0), F.col("lifetime_value_usd") / total).alias("cohort_share"),
        )
    )


def customer_order_span(fact: DataFrame) -> DataFrame:
    """Per buyer: first and last order day, distinct orders and order days, days between."""
    day = iso_date_prefix("order_date")
    dated = fact.select("customer_id", "order_id", day.alias("_day")).where(
        F.col("customer_id").isNotNull() & F.col("_day").isNotNull()
    )
    return (
        dated.groupBy("customer_id")
        .agg(
            F.min("_day").alias("first_order_date"),
            F.max("_day").alias("last_order_date"),
            F.count_distinct("order_id").alias("distinct_orders"),
            F.count_distinct("_day").alias("order_days"),
        )
        .withColumn("active_days", F.datediff("last_order_date", "first_order_date"))
    )


def repeat_customer_rate_by_cohort(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Per signup cohort: buyers, buyers with a second distinct order, and their ratio."""
    orders = (
        fact.where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_distinct_orders"))
    )
    per_customer = dimension.select("customer_id", signup_cohort("signup_date").alias("customer_cohort")).join(
        orders, "customer_id", "left"
    )
    n = F.coalesce(F.col("_distinct_orders"), F.lit(0))
    return (
        per_customer.groupBy("customer_cohort")
        .agg(F.count(F.when(n >= 1, 1)).alias("buyers"), F.count(F.when(n >= 2, 1)).alias("repeat_buyers"))
        .withColumn(
            "repeat_rate", F.when(F.col("buyers") > 0, F.col("repeat_buyers") / F.col("buyers"))
        )
    )


def monthly_usd_revenue(fact: DataFrame) -> DataFrame:
    """Per order month ('yyyy-MM', NULL when the date is unusable): rows, orders, buyers, revenue."""
    month = F.when(iso_date_prefix("order_date").isNotNull(), F.substring("order_date", 1, 7))
    return (
        fact.withColumn("order_month", month)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_distinct("order_id").alias("distinct_orders"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum("usd_amount").alias("usd_total"),
        )
    )


def status_value_summary(fact: DataFrame) -> DataFrame:
    """Per exact raw status text: fact rows, distinct orders and US-dollar total."""
    return fact.groupBy("status").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("usd_amount").alias("usd_total"),
    )


def orphan_customer_summary(orders: DataFrame, customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Per non-NULL customer id that orders name but raw customers lack: its orders, and
    whether the later feed knows it. Orders are reduced per id before any join."""
    per_id = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.count_distinct("order_id").alias("distinct_orders"))
    )
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    in_feed = feed.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().withColumn(
        "in_feed", F.lit(True)
    )
    return (
        per_id.join(known, "customer_id", "left_anti")
        .join(in_feed, "customer_id", "left")
        .select("customer_id", "order_rows", "distinct_orders", F.coalesce("in_feed", F.lit(False)).alias("in_feed"))
    )


def rfm_segments(dimension: DataFrame, fact: DataFrame, bins: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..``bins`` for every dimension customer who bought.

    Only fact rows of a dimension customer with a usable order day count. Recency is
    measured from the day after the latest such day. Each score sorts the customers worst first,
    ties by customer id, and position i of n scores ``1 + floor(bins * (i - 1) / n)``.
    Positions are computed without moving all customers into one task.
    """
    day = iso_date_prefix("order_date")
    counted = (
        fact.select("customer_id", "order_id", "usd_amount", day.alias("_day"))
        .where(F.col("_day").isNotNull())
    )
    checkpoint_root(counted.sparkSession)
    per_customer = (
        counted.groupBy("customer_id")
        .agg(
            F.max("_day").alias("_last_day"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("usd_amount").alias("monetary"),
        )
        .join(dimension.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id", "left_semi")
        .checkpoint(eager=True)
    )
    # One scalar: the latest counted order day over everyone.
    last_day = per_customer.agg(F.max("_last_day")).first()[0]
    measures = per_customer.select(
        "customer_id",
        F.datediff(F.date_add(F.lit(last_day), 1), "_last_day").alias("recency_days"),
        "frequency",
        "monetary",
    )
    total = measures.count()
    cid = F.col("customer_id").asc()
    scored = measures
    for name, worst_first in (
        ("r_score", F.col("recency_days").desc()),
        ("f_score", F.col("frequency").asc()),
        ("m_score", F.col("monetary").asc()),
    ):
        positioned = with_sort_position(
            measures.select("customer_id", *_measure_cols(name)), [worst_first, cid], "_pos"
        )
        score = (F.lit(1) + F.floor(F.lit(bins) * (F.col("_pos") - 1) / F.lit(total))).cast("int")
        scored = scored.join(positioned.select("customer_id", score.alias(name)), "customer_id")
    return scored.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
    )


def _measure_cols(score: str) -> list[str]:
    return {"r_score": ["recency_days"], "f_score": ["frequency"], "m_score": ["monetary"]}[score]


def cohort_value_curve(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Per signup cohort and calendar month since signup: buyers, value, and value so far per customer.

    Months before signup have negative numbers. Orders of unknown customers or without a readable
    date drop out, and so do customers without a cohort. ``cohort_customers`` counts all customers
    of the cohort, also those who never bought.
    """
    cohorts = dimension.select("customer_id", F.trunc(signup_cohort("signup_date").cast("date"), "month").alias("_start"), signup_cohort("signup_date").alias("customer_cohort"))
    cohorts = cohorts.where("customer_cohort IS NOT NULL")
    sizes = cohorts.groupBy("customer_cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    months = (
        fact.select("customer_id", F.trunc(iso_date_prefix("order_date"), "month").alias("_month"), "usd_amount")
        .where("customer_id IS NOT NULL AND _month IS NOT NULL")
        .groupBy("customer_id", "_month")
        .agg(F.sum("usd_amount").alias("_usd"))
    )
    number = F.months_between("_month", "_start").cast("int").alias("month_number")
    curve = months.join(cohorts, "customer_id").groupBy("customer_cohort", number).agg(F.count(F.lit(1)).alias("buyers"), F.sum("_usd").alias("usd_total"))
    so_far = F.sum("usd_total").over(Window.partitionBy("customer_cohort").orderBy("month_number"))
    return (
        curve.join(sizes, "customer_cohort")
        .withColumn("cumulative_usd", so_far)
        .select(
            "customer_cohort", "month_number", "cohort_customers", "buyers", "usd_total", "cumulative_usd",
            (F.col("cumulative_usd") / F.col("cohort_customers")).alias("value_per_customer"),
        )
    )


def merged_customer_value(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Lifetime value per person: customers linked by contacts become one record with all their orders.

    The surviving record is the one that cleaning would keep if all were versions of one customer.
    """
    checkpoint_root(dimension.sparkSession)
    clusters = customer_identity_clusters(dimension).checkpoint()
    survivors = latest_versions(dimension.join(clusters, "customer_id"), "cluster_id")
    value = _orders_per_customer(fact).join(clusters, "customer_id").groupBy("cluster_id").agg(F.sum("_orders").alias("_orders"), F.sum("_usd").alias("_usd"))
    return survivors.join(value, "cluster_id", "left").select(
        "cluster_id", "cluster_size", "customer_id", "full_name", "email", "phone", "signup_date",
        F.coalesce("_orders", F.lit(0)).alias("total_orders_placed"), F.coalesce("_usd", F.lit(0.0)).alias("usd_total"),
    )


def lifetime_value_breakdown(dimension: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """What each customer's reported lifetime value consists of, in parts that add up to it.

    ``repeated_usd`` comes from further records of an order beside its latest, ``reversed_usd`` from
    cancelled, refunded or returned orders, ``unconverted_usd`` from foreign amounts that no rate of
    their day could convert, and ``sales_usd`` is the rest. An order counts in the first that fits.
    """
    latest_first = Window.partitionBy("order_id").orderBy(F.desc_nulls_last("ingested_at"), "usd_amount")
    status = F.lower(strip_whitespace("status"))
    part = (
        F.when(F.col("_nth") > 1, "repeated_usd")
        .when(status.isin("cancelled", "refunded", "returned"), "reversed_usd")
        .when(F.col("unconverted"), "unconverted_usd")
        .otherwise("sales_usd")
    )
    parts = ["repeated_usd", "reversed_usd", "unconverted_usd", "sales_usd"]
    valued = with_unconverted(clean_orders(orders, rates, with_outcome=True), rates).withColumn("_nth", F.row_number().over(latest_first))
    per_customer = (
        valued.where("customer_id IS NOT NULL")
        .select("customer_id", "usd_amount", part.alias("_part"))
        .groupBy("customer_id")
        .agg(F.sum("usd_amount").alias("reported_usd"), *(F.sum(F.when(F.col("_part") == p, F.col("usd_amount"))).alias(p) for p in parts))
    )
    return dimension.select("customer_id").join(per_customer, "customer_id", "left").fillna(0.0, ["reported_usd", *parts])
