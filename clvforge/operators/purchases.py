"""When customers buy: a model of purchases and dropping out, and the time between purchases.

``purchase_forecast`` fits the BG/NBD model. Each customer buys at a rate of their own and may
stop for good after any purchase but the first; rates and chances of stopping vary over customers by a gamma
and a beta distribution. Its four parameters are fitted by maximum likelihood. A customer enters
only through three whole numbers of days, so equal customers are counted together, and every step
of the fit is one distributed sum of the likelihood and its slopes.

``next_order_waiting_curve`` is the product-limit estimate of how many customers have not come back
after so many days. Those who have not yet come back count for as long as they were seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.dates import iso_date_prefix
from clvforge.operators.models import DEFAULT_HORIZON_DAYS, dated_fact, known_customers, last_order_day, unscored
from clvforge.session import checkpoint_root

PURCHASE_COLUMNS = {"repeats": "int", "last_day": "int", "age_days": "int", "still_buying": "double", "expected_orders": "double", "expected_usd": "double"}
MOST_STEPS = 100


@dataclass(frozen=True)
class PurchaseModel:
    """Shape and scale of the purchase rates, and the two shapes of the chance to stop."""

    r: float
    alpha: float
    a: float
    b: float

    def slopes(self, repeats: np.ndarray, last: np.ndarray, age: np.ndarray) -> np.ndarray:
        """Log-likelihood of each history and its slopes by the logarithm of each parameter."""
        r, alpha, a, b = self.r, self.alpha, self.a, self.b
        steps = np.arange(repeats.max(initial=0))

        def upto(values: np.ndarray) -> np.ndarray:
            """Sums of the first ``repeats`` values."""
            return np.concatenate([[0.0], np.cumsum(values)])[repeats]

        again = repeats > 0
        before = np.where(again, b + repeats - 1, 1.0)
        # Either the customer still buys, or stopped after the last purchase.
        active = -(r + repeats) * np.log(alpha + age)
        stopped = np.where(again, np.log(a / before) - (r + repeats) * np.log(alpha + last), -np.inf)
        either = np.logaddexp(active, stopped)
        gone = np.exp(stopped - either)
        by_r = upto(1 / (r + steps)) + np.log(alpha) - (1 - gone) * np.log(alpha + age) - gone * np.log(alpha + last)
        by_alpha = r / alpha - (r + repeats) * ((1 - gone) / (alpha + age) + gone / (alpha + last))
        by_a = gone / a - upto(1 / (a + b + steps))
        by_b = upto(1 / (b + steps) - 1 / (a + b + steps)) - gone / before
        likelihood = upto(np.log(r + steps) + np.log(b + steps) - np.log(a + b + steps)) + r * np.log(alpha) + either
        return np.stack([likelihood, r * by_r, alpha * by_alpha, a * by_a, b * by_b])

    def still_buying(self, repeats: np.ndarray, last: np.ndarray, age: np.ndarray) -> np.ndarray:
        """The chance that a customer with this history has not stopped."""
        odds = self.a / np.where(repeats > 0, self.b + repeats - 1, 1.0) * np.exp((self.r + repeats) * np.log((self.alpha + age) / (self.alpha + last)))
        return np.where(repeats > 0, 1 / (1 + odds), 1.0)

    def expected(self, repeats: np.ndarray, last: np.ndarray, age: np.ndarray, days: int) -> np.ndarray:
        """Purchases to expect in the next ``days``."""
        a = self.a if abs(self.a - 1) > 1e-6 else 1 + 1e-6
        z = days / (self.alpha + age + days)
        low = a + self.b + repeats - 1
        term, total = np.ones_like(z), np.ones_like(z)
        for k in range(2000):
            term = term * (a + self.b - 1 - self.r + k) * (a - 1 + k) / (low + k) * z / (k + 1)
            total = total + term
            if np.abs(term).max(initial=0) < 1e-12:
                break
        return low / (a - 1) * (1 - (1 - z) ** (a - 1) * total) * self.still_buying(repeats, last, age)


def purchase_histories(orders: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Per customer up to ``as_of``: days with a purchase after the first, the last of them and
    today in days since the first, and their spend per purchase day."""
    days = orders.where(F.col("order_day") <= F.lit(as_of)).groupBy("customer_id", "order_day").agg(F.sum("usd_amount").alias("usd"))
    first = F.min("order_day")
    return days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).cast("int").alias("repeats"),
        F.datediff(F.max("order_day"), first).alias("last_day"),
        F.datediff(F.lit(as_of), first).alias("age_days"),
        F.sum("usd").alias("usd"),
        F.sum(F.col("usd") * F.col("usd")).alias("usd_squares"),
    )


def fit_purchase_model(histories: DataFrame) -> PurchaseModel:
    """The most likely parameters, by a quasi-Newton search over distributed sums."""
    checkpoint_root(histories.sparkSession)
    alike = histories.groupBy("repeats", "last_day", "age_days").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = alike.agg(F.sum("n")).first()[0]

    def measure(point: np.ndarray) -> tuple[float, np.ndarray]:
        model = PurchaseModel(*map(float, np.exp(point)))

        def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                values = model.slopes(*(batch[c].to_numpy() for c in ("repeats", "last_day", "age_days")))
                yield pd.DataFrame([values @ batch["n"].to_numpy()], columns=list("lrsab"))

        sums = alike.mapInPandas(each, "l double, r double, s double, a double, b double").agg(*(F.sum(c) for c in "lrsab")).first()
        return -sums[0] / total, -np.array(sums[1:]) / total

    point, curve = np.log([1.0, 100.0, 1.0, 3.0]), np.eye(4)
    value, slope = measure(point)
    for _ in range(MOST_STEPS):
        step = -curve @ slope
        step *= min(1.0, 1.0 / np.abs(step).max())
        while True:
            new_value, new_slope = measure(point + step)
            if new_value <= value + 1e-4 * step @ slope or np.abs(step).max() < 1e-6:
                break
            step = step / 3
        change, turn = step, new_slope - slope
        point, gain, value, slope = point + step, value - new_value, new_value, new_slope
        if gain < 1e-8:
            break
        if (fit := change @ turn) > 0:
            left = np.eye(4) - np.outer(change, turn) / fit
            curve = left @ curve @ left.T + np.outer(change, change) / fit
    return PurchaseModel(*map(float, np.exp(point)))


def usual_spend(histories: DataFrame) -> DataFrame:
    """``histories`` with ``usd_per_day``: a customer's mean spend per purchase day, drawn towards
    everybody's mean by as much as single days differ more than customers do."""
    n = F.col("repeats") + 1
    within = F.sum(F.col("usd_squares") - F.col("usd") * F.col("usd") / n) / F.greatest(F.sum("repeats"), F.lit(1))
    seen = histories.agg(F.sum("usd").alias("usd"), F.sum(n).alias("days"), within.alias("within"), F.var_samp(F.col("usd") / n).alias("spread"), F.avg(1 / n).alias("share")).first()
    between = max((seen.spread or 0.0) - seen.within * seen.share, 1e-9)
    weight = F.lit(seen.within / between)
    return histories.withColumn("usd_per_day", (F.col("usd") + weight * seen.usd / seen.days) / (n + weight))


def with_outlook(histories: DataFrame, horizon_days: int) -> DataFrame:
    """``histories`` with the chance to still buy, and purchase days and spend to expect, by the fitted model."""
    model = fit_purchase_model(histories)

    @F.pandas_udf("still_buying double, expected_orders double")
    def outlook(repeats: pd.Series, last: pd.Series, age: pd.Series) -> pd.DataFrame:
        history = repeats.to_numpy(), last.to_numpy(), age.to_numpy()
        return pd.DataFrame({"still_buying": model.still_buying(*history), "expected_orders": model.expected(*history, horizon_days)})

    scored = usual_spend(histories).withColumn("outlook", outlook("repeats", "last_day", "age_days")).select("*", "outlook.*")
    return scored.withColumn("expected_usd", F.col("expected_orders") * F.col("usd_per_day"))


def purchase_forecast(dimension: DataFrame, fact: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS, as_of: dt.date | None = None) -> DataFrame:
    """Per dimension customer: purchase days and US-dollar spend to expect in the next ``horizon_days``.

    ``fact`` should hold real dollars only. Histories end at ``as_of``, by default the last order
    day. Customers without an order have no history and get NULLs.
    """
    customers, orders = known_customers(dimension), dated_fact(fact)
    as_of = as_of or last_order_day(orders)
    if as_of is None:
        return unscored(customers, PURCHASE_COLUMNS)
    checkpoint_root(orders.sparkSession)
    histories = purchase_histories(orders, as_of).join(customers, "customer_id", "left_semi").checkpoint()
    if histories.isEmpty():
        return unscored(customers, PURCHASE_COLUMNS)
    scored = with_outlook(histories, horizon_days)
    return customers.join(scored, "customer_id", "left").select("customer_id", *PURCHASE_COLUMNS)


def purchase_count_model(fact: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Per buyer in the order fact, known or not: their history in days and what to expect next.

    ``active_probability`` is the chance that they still buy; ``expected_order_days`` and
    ``expected_usd`` are what to expect in the next ``horizon_days``.
    """
    orders = dated_fact(fact)
    histories = purchase_histories(orders, last_order_day(orders)).checkpoint()
    if histories.isEmpty():
        blank = {"still_buying": "double", "expected_orders": "double", "expected_usd": "double"}
        scored = histories.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in blank.items()])
    else:
        scored = with_outlook(histories, horizon_days)
    return scored.select(
        "customer_id",
        F.col("repeats").cast("long").alias("repeat_days"),
        F.col("last_day").alias("recency_days"),
        "age_days",
        F.col("still_buying").alias("active_probability"),
        F.col("expected_orders").alias("expected_order_days"),
        "expected_usd",
    )


def next_order_waiting_curve(orders: DataFrame) -> DataFrame:
    """(days, at_risk, returned, share_waiting): the share of purchases not followed by another one.

    Every day on which a customer bought starts a wait, which ends with their next purchase day or
    is cut off by the last order day of the table. ``at_risk`` waits lasted at least ``days``,
    ``returned`` of them ended then, and ``share_waiting`` is the share still waiting afterwards.
    """
    days = orders.select("customer_id", iso_date_prefix("order_date").alias("order_day")).where("customer_id IS NOT NULL AND order_day IS NOT NULL").distinct()
    end = last_order_day(days)
    following = F.lead("order_day").over(Window.partitionBy("customer_id").orderBy("order_day"))
    waits = days.withColumn("next_day", following).select(
        F.datediff(F.coalesce("next_day", F.lit(end).cast("date")), "order_day").alias("days"), F.col("next_day").isNotNull().cast("long").alias("ended")
    )
    # From here on there is one row for each number of days.
    lengths = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.sum("ended").alias("returned"))
    longer = Window.orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("n").over(longer)).where("returned > 0")
    # The product of the shares that stay, as a sum of logarithms; it is 0 once nobody stays.
    stays = F.when(F.col("returned") < F.col("at_risk"), F.log(1 - F.col("returned") / F.col("at_risk"))).otherwise(float("-inf"))
    return at_risk.select("days", "at_risk", "returned", F.exp(F.sum(stays).over(Window.orderBy("days"))).alias("share_waiting"))
