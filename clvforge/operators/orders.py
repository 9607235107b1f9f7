"""Order cleaning and conversion of amounts to US dollars at daily rates.

The rate table is small and does not grow with the orders, so the rate lookup is a
hash join with the rates on the build side. Whether that side is broadcast is left to
Spark's size check (``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by
adaptive execution), so a rate table that outgrows it falls back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.dates import iso_date_prefix, utc_date
from clvforge.functions.numeric import is_positive_amount, round_money
from clvforge.functions.parts import in_even_parts
from clvforge.functions.text import currency_key

_KEY = "_currency_key"
_RATE_KEY = "_rate_currency_key"
_RATE_DATE = "_rate_date"
_RATE = "_rate_to_usd"


def filter_invalid_orders(orders: DataFrame) -> DataFrame:
    """Keep rows whose total_amount is a number above zero; NULL, NaN, zero and negatives go."""
    return orders.where(is_positive_amount("total_amount"))


def order_quarantine(orders: DataFrame) -> DataFrame:
    """The rows that ``filter_invalid_orders`` drops, each with the reason it was dropped."""
    amt = F.col("total_amount")
    reason = (
        F.when(amt.isNull(), "null_amount")
        .when(F.isnan(amt), "nan_amount")
        .when(amt == F.lit(0.0), "zero_amount")
        .otherwise("negative_amount")
    )
    return orders.where(~F.coalesce(is_positive_amount(amt), F.lit(False))).withColumn("reason", reason)


def normalize_currency_codes(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Per source and distinct raw code: the derived join key and how many rows hold it."""

    def per_source(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy("currency")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("source"), "currency", currency_key("currency").alias("currency_key"), "rows")
        )

    return per_source(orders, "orders").unionByName(per_source(rates, "rates"))


def _rate_side(rates: DataFrame) -> DataFrame:
    """Rates reduced to the three lookup columns under private names."""
    return rates.select(
        currency_key("currency").alias(_RATE_KEY),
        F.col("date").alias(_RATE_DATE),
        F.col("rate_to_usd").alias(_RATE),
    ).where(F.col(_RATE_KEY).isNotNull() & F.col(_RATE_DATE).isNotNull())


def _with_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Left-join each order row to every rate row of the same date text and currency key.

    Not an as-of join: a missing day finds nothing and no earlier rate is carried
    forward. Two rate rows for one day and code give two rows.
    """
    keyed = orders.withColumn(_KEY, currency_key("currency"))
    r = _rate_side(rates)
    cond = (keyed["order_date"] == r[_RATE_DATE]) & (keyed[_KEY] == r[_RATE_KEY])
    return keyed.join(r, cond, "left").drop(_RATE_KEY, _RATE_DATE)


def lookup_exchange_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Valid order rows with the rate_to_usd of each matching rate row, NULL if none."""
    valid = filter_invalid_orders(orders)
    cols = valid.columns
    return _with_rates(valid, rates).select(*cols, F.col(_RATE).alias("rate_to_usd"))


def _usd_amount(amount: Column, key: Column, rate: Column) -> Column:
    usable_rate = rate.isNotNull() & ~F.isnan(rate)
    dollars = key.isNull() | (key == F.lit("USD"))
    return F.when(dollars | ~F.coalesce(usable_rate, F.lit(False)), amount).otherwise(round_money(amount * rate))


def _outcome(key: Column, rate: Column) -> Column:
    dollars = key.isNull() | (key == F.lit("USD"))
    usable_rate = rate.isNotNull() & ~F.isnan(rate)
    return F.when(dollars, "usd").when(~F.coalesce(usable_rate, F.lit(False)), "no_rate").otherwise("converted")


def convert_orders_to_usd(orders: DataFrame, rates: DataFrame, with_outcome: bool = False) -> DataFrame:
    """Append usd_amount to every order row using the rate of its exact day.

    The first rule that applies wins: a NULL or 'USD' key keeps the amount unrounded;
    no matching rate, or a NULL or NaN rate, keeps the amount as dollars; otherwise the
    amount times the rate is rounded to cents (exact binary value, halves to even).
    The raw currency text is never changed. ``with_outcome`` also returns the currency
    key and which rule valued the row.
    """
    cols = orders.columns
    joined = _with_rates(orders, rates)
    amount, key, rate = F.col("total_amount"), F.col(_KEY), F.col(_RATE)
    out = [*cols, _usd_amount(amount, key, rate).cast("double").alias("usd_amount")]
    if with_outcome:
        out += [key.alias("currency_key"), _outcome(key, rate).alias("outcome")]
    return joined.select(*out)


def clean_orders(orders: DataFrame, rates: DataFrame, with_outcome: bool = False) -> DataFrame:
    """The US-dollar order fact: drop non-positive amounts, then convert at the day's rate.

    Repeated rows, orphan and NULL customers, missing dates and every status are kept.
    """
    return convert_orders_to_usd(filter_invalid_orders(orders), rates, with_outcome=with_outcome)


def latest_order_records(orders: DataFrame) -> DataFrame:
    """One record per order id, the one landed last, with how many rows the id had.

    Written as an aggregation so each map task first reduces an id to one record; an id
    re-sent very many times never lands in one task whole.
    """
    cols = orders.columns
    latest = F.max_by(F.struct(*cols), F.col("ingested_at")).alias("_latest")
    return (
        orders.groupBy("order_id")
        .agg(latest, F.count(F.lit(1)).alias("num_records"))
        .select(*[F.col(f"_latest.{c}").alias(c) for c in cols], "num_records")
    )


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids on two or more rows: rows, distinct records and distinct statuses.

    Rows with the same id and landing time are copies of one record, so they are counted
    together first. All counting is done where the rows of an id meet, in parts of even size.
    """
    status = F.col("status")
    records = in_even_parts(orders.select("order_id", "ingested_at", "status"), "order_id").groupBy("order_id", "ingested_at", "status").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        records.groupBy("order_id")
        .agg(
            F.sum("_copies").alias("num_records"),
            F.count(F.lit(1)).alias("num_distinct_records"),
            (F.count_distinct(status) + F.max(status.isNull().cast("long"))).alias("num_statuses"),
        )
        .where(F.col("num_records") > 1)
    )


def duplicate_rate_keys(rates: DataFrame) -> DataFrame:
    """(currency key, date) pairs held by more than one rate row, with their rate spread."""
    rate = F.col("rate_to_usd")
    usable = F.when(~F.isnan(rate), rate)
    return (
        rates.select(currency_key("currency").alias("currency_key"), "date", "rate_to_usd")
        .where(F.col("currency_key").isNotNull() & F.col("date").isNotNull())
        .groupBy("currency_key", "date")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct(rate).alias("distinct_rates"),
            F.min(usable).alias("min_rate"),
            F.max(usable).alias("max_rate"),
        )
        .where(F.col("num_rows") > 1)
    )


def _without_rate(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """(currency_key, order_date, total_amount) of valid foreign orders that found no usable rate."""
    valid = filter_invalid_orders(orders).select(
        currency_key("currency").alias("currency_key"), "order_date", "total_amount"
    )
    foreign = valid.where(F.col("currency_key").isNotNull() & (F.col("currency_key") != F.lit("USD")))
    r = _rate_side(rates)
    usable = r.where(F.col(_RATE).isNotNull() & ~F.isnan(F.col(_RATE))).select(_RATE_KEY, _RATE_DATE).distinct()
    cond = (foreign["currency_key"] == usable[_RATE_KEY]) & (foreign["order_date"] == usable[_RATE_DATE])
    return foreign.join(usable, cond, "left_anti")


def with_unconverted(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Order fact rows with ``unconverted``: a foreign amount whose day has no usable rate at all.

    ``fact`` has the currency key and outcome of each row. A row that met an unusable rate does not
    count if its day has a usable one too.
    """
    r = _rate_side(rates)
    usable = r.where(F.col(_RATE).isNotNull() & ~F.isnan(F.col(_RATE))).select(_RATE_KEY, _RATE_DATE, F.lit(True).alias("_usable")).distinct()
    matched = fact.join(usable, (F.col("currency_key") == F.col(_RATE_KEY)) & (F.col("order_date") == F.col(_RATE_DATE)), "left")
    return matched.select(*fact.columns, ((F.col("outcome") == "no_rate") & F.col("_usable").isNull()).alias("unconverted"))


def rate_gaps(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Per foreign currency key and order date: valid orders that found no usable rate."""
    return (
        _without_rate(orders, rates)
        .groupBy("currency_key", "order_date")
        .agg(F.count(F.lit(1)).alias("gap_orders"), F.sum("total_amount").alias("gap_amount"))
    )


def with_latest_rate(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Append to ``orders`` (currency_key, order_day, ...) the rate of the latest day up to theirs.

    Usable rates of one day are averaged; carried_rate is NULL where the currency has none by
    then. Only the distinct days of each currency are put in order, so the window stays as small
    as a calendar however many orders there are.
    """
    rate = F.col("rate_to_usd")
    usable = rates.where(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}\z") & rate.isNotNull() & ~F.isnan(rate))
    known = usable.groupBy(currency_key("currency").alias("currency_key"), iso_date_prefix("date").alias("order_day")).agg(
        F.avg(rate).alias("_known")
    )
    wanted = orders.select("currency_key", "order_day", F.lit(None).cast("double").alias("_known"))
    days = wanted.unionByName(known).where("currency_key is not null and order_day is not null")
    until = Window.partitionBy("currency_key").orderBy("order_day")
    carried = (
        days.groupBy("currency_key", "order_day")
        .agg(F.max("_known").alias("_known"))
        .select("currency_key", "order_day", F.last("_known", ignorenulls=True).over(until).alias("carried_rate"))
    )
    return orders.join(carried, ["currency_key", "order_day"], "left")


def rate_carry_forward_impact(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Per currency key and order month: what orders without a rate would be worth at the latest earlier one."""
    gaps = _without_rate(orders, rates).withColumn("order_day", iso_date_prefix("order_date"))
    amount, rate = F.col("total_amount"), F.col("carried_rate")
    value = F.when(rate.isNull(), amount).otherwise(round_money(amount * rate))
    return (
        with_latest_rate(gaps, rates)
        .groupBy("currency_key", F.date_format("order_day", "yyyy-MM").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("gap_rows"),
            F.count(rate).alias("carried_rows"),
            F.sum(amount).alias("kept_usd"),
            F.sum(value).alias("carried_usd"),
            F.sum(value - amount).alias("usd_change"),
        )
    )


def true_dollar_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Valid orders valued in real US dollars: (order_id, customer_id, order_date, usd_amount).

    Unlike the order fact, a day without a rate takes the latest earlier one, and orders that no
    rate can value are left out, so sums never mix currencies. Models learn from these.
    """
    keyed = filter_invalid_orders(orders).select(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        F.coalesce(currency_key("currency"), F.lit("USD")).alias("currency_key"),
        iso_date_prefix("order_date").alias("order_day"),
    )
    dollars = F.when(F.col("currency_key") == "USD", F.col("total_amount")).otherwise(F.col("total_amount") * F.col("carried_rate"))
    valued = with_latest_rate(keyed, rates).select("order_id", "customer_id", "order_date", dollars.alias("usd_amount"))
    return valued.where("usd_amount is not null")


def clean_spend_history(dimension: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Per known customer and month: order rows and their value in real US dollars, in cents.

    Days without a rate take the latest earlier one; orders that no rate can value are left out.
    """
    key = F.coalesce(currency_key("currency"), F.lit("USD"))
    dated = filter_invalid_orders(orders).select(
        "customer_id", "total_amount", key.alias("currency_key"), iso_date_prefix("order_date").alias("order_day")
    )
    # The customers are hashed, so the orders of a busy account are not gathered and sorted.
    known = dated.where("order_day IS NOT NULL").join(dimension.select("customer_id").hint("shuffle_hash"), "customer_id", "left_semi")
    amount = F.col("total_amount")
    value = F.when(F.col("currency_key") == "USD", amount).otherwise(round_money(amount * F.col("carried_rate")))
    return (
        with_latest_rate(known, rates)
        .select("customer_id", F.date_format("order_day", "yyyy-MM").alias("order_month"), value.alias("usd"))
        .where("usd IS NOT NULL")
        .groupBy("customer_id", "order_month")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("usd").alias("spend_usd"))
    )


def conversion_outcomes(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Per currency key and valuation outcome of the order fact: rows and totals."""
    fact = clean_orders(orders, rates, with_outcome=True)
    return fact.groupBy("currency_key", "outcome").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_amount").alias("amount_total"),
        F.sum("usd_amount").alias("usd_total"),
    )


def late_order_arrivals(orders: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per UTC landing month: records that landed ``threshold_days`` or more after their order day."""
    day = iso_date_prefix("order_date")
    landed = utc_date("ingested_at")
    late = orders.select(
        "order_id",
        F.date_format(landed, "yyyy-MM").alias("landing_month"),
        F.datediff(landed, day).alias("days_late"),
    ).where(F.col("days_late") >= F.lit(threshold_days))
    return late.groupBy("landing_month").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("days_late").alias("max_days_late"),
        F.count_distinct("order_id").alias("late_orders"),
    )



def order_status_changes(orders: DataFrame) -> DataFrame:
    """Order ids whose records carry two or more status texts: first and latest status.

    The first status is that of the earliest landed record, the latest that of the last
    one (records sharing an id and landing time are identical). NULL counts as a status.
    Written as one aggregation, so an id re-sent very many times is combined map-side.
    """
    status, landed = F.col("status"), F.col("ingested_at")
    return (
        orders.groupBy("order_id")
        .agg(
            (F.count_distinct(status) + F.max(status.isNull().cast("long"))).alias("num_statuses"),
            F.count(F.lit(1)).alias("num_records"),
            F.min_by(status, landed).alias("first_status"),
            F.max_by(status, landed).alias("latest_status"),
            F.min(landed).alias("first_ingested_at"),
            F.max(landed).alias("last_ingested_at"),
        )
        .where(F.col("num_statuses") > 1)
    )


def order_status_history(orders: DataFrame) -> DataFrame:
    """Per order id, its periods of one status in landing order, and how long each one held.

    Records sharing an id and landing time are copies and count once. Statuses are compared as
    raw text, and NULL is a status like any other. The last period has no end.
    """
    records = orders.groupBy("order_id", "ingested_at").agg(F.first("status").alias("status"))
    landed = Window.partitionBy("order_id").orderBy("ingested_at")
    changed = (F.row_number().over(landed) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(landed))
    periods = records.withColumn("_changed", changed).where("_changed")
    valid_to = F.lead("ingested_at").over(landed)
    return periods.select(
        "order_id",
        F.row_number().over(landed).alias("period_number"),
        "status",
        F.col("ingested_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        ((F.unix_micros(valid_to) - F.unix_micros("ingested_at")) / 1e6).alias("held_seconds"),
    )


def rate_staleness(rates: DataFrame) -> DataFrame:
    """Per currency key: how complete its daily rate history is.

    Only rows with a usable rate (not NULL, not NaN) on a valid ``yyyy-MM-dd`` date count.
    ``missing_days`` are calendar days between the first and last rate day without one;
    ``longest_gap_days`` is the longest run of such days. The rate table is small and
    fixed in size, so a window per currency is cheap.
    """
    rate = F.col("rate_to_usd")
    day = F.when(F.length("date") == F.lit(10), iso_date_prefix("date"))
    days = (
        rates.select(currency_key("currency").alias("currency_key"), day.alias("rate_day"), rate)
        .where(F.col("currency_key").isNotNull() & F.col("rate_day").isNotNull() & rate.isNotNull() & ~F.isnan(rate))
        .select("currency_key", "rate_day")
        .distinct()
    )
    w = Window.partitionBy("currency_key").orderBy("rate_day")
    gaps = days.withColumn("_gap", F.datediff("rate_day", F.lag("rate_day").over(w)) - 1)
    return gaps.groupBy("currency_key").agg(
        F.min("rate_day").alias("first_rate_date"),
        F.max("rate_day").alias("last_rate_date"),
        F.count(F.lit(1)).alias("rate_days"),
        (F.datediff(F.max("rate_day"), F.min("rate_day")) + 1 - F.count(F.lit(1))).cast("int").alias("missing_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap_days"),
    )
