"""The purchase model against direct formulas, simulated customers and held-out spend."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvforge.operators import models, purchases
from clvforge.operators.customers import clean_customers
from clvforge.operators.orders import clean_orders, true_dollar_orders
from clvforge.operators.purchases import PurchaseModel
from clvforge.operators.reports import customer_order_span
from clvforge.sources.tables import load_raw_tables

START = dt.date(2022, 1, 1)


def log_likelihood(r, alpha, a, b, x, last, age):
    """The likelihood of one history, written with gamma functions."""
    g = math.lgamma
    both = g(r + x) - g(r) + r * math.log(alpha) + g(a + b) + g(b + x) - g(b) - g(a + b + x)
    buying = (alpha + age) ** -(r + x)
    return both + math.log(buying + (a / (b + x - 1) * (alpha + last) ** -(r + x) if x else 0))


def test_likelihood_and_slopes():
    histories = [(0, 0, 30), (1, 5, 30), (4, 200, 300), (9, 100, 101), (2, 2, 700)]
    columns = [np.array(c) for c in zip(*histories)]
    at = np.array([0.8, 20.0, 1.3, 2.7])
    found = PurchaseModel(*at).slopes(*columns)
    assert found[0] == pytest.approx([log_likelihood(*at, *h) for h in histories])
    for i in range(4):
        step = np.where(np.arange(4) == i, 1e-5, 0.0)
        up, down = (PurchaseModel(*(at * np.exp(s))).slopes(*columns)[0] for s in (step, -step))
        assert found[i + 1] == pytest.approx((up - down) / 2e-5, abs=1e-5)


def simulated(rng, model, days, n):
    """Purchase days of made-up customers who behave as the model says."""
    for customer in range(n):
        rate, stop = rng.gammavariate(model.r, 1 / model.alpha), rng.betavariate(model.a, model.b)
        day = 0.0
        yield customer, 0
        while (day := day + rng.expovariate(rate)) <= days:
            yield customer, math.ceil(day)
            if rng.random() < stop:
                break


def test_forecast_of_simulated_customers(spark):
    model = PurchaseModel(2.0, 60.0, 1.5, 4.0)
    bought = sorted(set(simulated(random.Random(4), model, 540, 4000)))
    rows = [(c, c * 1000 + d, (START + dt.timedelta(days=d)).isoformat(), 10.0) for c, d in bought]
    fact = spark.createDataFrame(rows, "customer_id long, order_id long, order_date string, usd_amount double")
    customers = spark.range(4001).withColumnRenamed("id", "customer_id")
    found = purchases.purchase_forecast(customers, fact, 180, START + dt.timedelta(days=360)).collect()
    expected = sum(r.expected_orders for r in found if r.expected_orders is not None)
    assert expected == pytest.approx(sum(d > 360 for _, d in bought), rel=0.1)
    assert sum(r.expected_usd or 0 for r in found) == pytest.approx(10 * expected, rel=0.01)
    assert len(found) == 4001 and [r.customer_id for r in found if r.still_buying is None] == [4000]


def test_beats_the_regression_on_held_out_spend(spark, data_root):
    raw = load_raw_tables(spark, f"{data_root}/sf0.01")
    dimension, fact = clean_customers(raw.customers), true_dollar_orders(raw.orders, raw.rates)
    training = models.training_set(models.known_customers(dimension), models.dated_fact(fact))
    held_out = F.abs(F.xxhash64("customer_id")) % 5 == 0
    regression = models.fit_spend_model(training.buyers().where(~held_out)).transform(models._log_features(training.buyers().where(held_out)))
    forecast = purchases.purchase_forecast(dimension, fact, as_of=training.cutoff)
    spent = F.col("future_usd")
    errors = regression.join(forecast, "customer_id").agg(
        F.avg(F.abs(F.col("expected_usd") - spent)), F.avg(F.abs(F.col("prediction") - spent)),
        F.avg((F.col("expected_usd") - spent) ** 2), F.avg((F.col("prediction") - spent) ** 2),
    ).first()
    assert errors[0] < errors[1] and errors[2] < errors[3]
    assert purchases.purchase_forecast(dimension, fact.limit(0)).dtypes == forecast.dtypes


def test_waiting_curve_equals_a_plain_version(spark):
    rng = random.Random(5)
    bought = {(rng.randrange(30), rng.randrange(60)) for _ in range(200)} | {(0, d) for d in range(60)}
    end = max(d for _, d in bought)
    waits = []
    for customer, day in bought:
        later = [d for c, d in bought if c == customer and d > day]
        waits.append((min(later) - day, True) if later else (end - day, False))
    share, expected = 1.0, []
    for days in sorted({w for w, back in waits if back}):
        at_risk, back = sum(w >= days for w, _ in waits), sum(w == days and b for w, b in waits)
        share *= 1 - back / at_risk
        expected.append((days, at_risk, back, pytest.approx(share)))
    rows = [(c, (START + dt.timedelta(days=d)).isoformat()) for c, d in bought] + [(None, "2022-01-05"), (1, None), (0, "2022-01-01")]
    orders = spark.createDataFrame(rows, "customer_id long, order_date string")
    assert [tuple(r) for r in purchases.next_order_waiting_curve(orders).orderBy("days").collect()] == expected
    assert purchases.next_order_waiting_curve(orders.limit(0)).count() == 0


def test_count_model_scores_every_buyer(spark, small_dir):
    raw = load_raw_tables(spark, small_dir)
    fact = clean_orders(raw.orders, raw.rates)
    scored = purchases.purchase_count_model(fact).toPandas()
    assert sorted(scored.customer_id) == sorted(r.customer_id for r in customer_order_span(fact).collect())
    assert scored.active_probability.between(0, 1).all() and (scored.active_probability[scored.repeat_days == 0] == 1).all()
    assert (scored[["expected_order_days", "expected_usd"]] >= 0).all(axis=None)
    alike = scored.groupby(["repeat_days", "recency_days", "age_days"])[["active_probability", "expected_order_days"]]
    assert (alike.nunique() == 1).all(axis=None)
    assert purchases.purchase_count_model(fact.limit(0)).count() == 0
