"""Customer models: held-out quality on the small data folder and output invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clvforge.operators import models
from clvforge.operators.customers import clean_customers
from clvforge.operators.orders import true_dollar_orders
from clvforge.sources.tables import load_raw_tables


@pytest.fixture(scope="module")
def cleaned(spark, data_root):
    raw = load_raw_tables(spark, f"{data_root}/sf0.01")
    return clean_customers(raw.customers), true_dollar_orders(raw.orders, raw.rates)


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs, by counting ordered pairs."""
    pos = sorted(s for s, y in pairs if y == 1)
    neg = sorted(s for s, y in pairs if y == 0)
    if not pos or not neg:
        return 0.5
    wins = 0.0
    j = 0
    for p in pos:
        while j < len(neg) and neg[j] < p:
            j += 1
        ties = sum(1 for n in neg[j:] if n == p)
        wins += j + 0.5 * ties
    return wins / (len(pos) * len(neg))


def test_churn_model_beats_chance_on_held_out_customers(cleaned):
    dimension, fact = cleaned
    customers, orders = models.known_customers(dimension), models.dated_fact(fact)
    ts = models.training_set(customers, orders)
    rows = ts.buyers().withColumn("_held_out", F.abs(F.xxhash64("customer_id")) % 5 == 0)
    model = models.fit_churn_model(rows.where(~F.col("_held_out")))
    scored = model.transform(models._log_features(rows.where(F.col("_held_out"))))
    pairs = [(float(r.probability[1]), int(r.future_orders == 0)) for r in scored.select("probability", "future_orders").collect()]
    assert _auc(pairs) > 0.6


def test_spend_forecast_beats_repeating_the_past_average(cleaned):
    dimension, fact = cleaned
    customers, orders = models.known_customers(dimension), models.dated_fact(fact)
    rows = models.training_set(customers, orders).buyers().withColumn("_held_out", F.abs(F.xxhash64("customer_id")) % 5 == 0)
    model = models.fit_spend_model(rows.where(~F.col("_held_out")))
    past = F.col("monetary") / F.greatest("tenure_days", F.lit(90.0)) * 90
    held = model.transform(models._log_features(rows.where("_held_out"))).withColumn("_past", past)
    total, spent, error, past_error = held.agg(
        F.sum("prediction"),
        F.sum("future_usd"),
        F.sum(F.abs(F.col("prediction") - F.col("future_usd"))),
        F.sum(F.abs(F.col("_past") - F.col("future_usd"))),
    ).first()
    assert error < past_error
    assert 0.7 < total / spent < 1.4


def test_customers_without_orders_get_the_newcomers_average(cleaned):
    dimension, fact = cleaned
    out = models.clv_forecast(dimension, fact)
    new = out.where("monetary = 0").select("predicted_usd").distinct().collect()
    assert len(new) == 1 and new[0].predicted_usd >= 0


def test_training_cutoff_leaves_the_horizon_out(cleaned):
    dimension, fact = cleaned
    orders = models.dated_fact(fact)
    ts = models.training_set(models.known_customers(dimension), orders, horizon_days=90)
    assert ts.as_of - ts.cutoff == dt.timedelta(days=90)


def test_churn_scores_every_customer_once(cleaned):
    dimension, fact = cleaned
    out = models.churn_risk_model(dimension, fact)
    n_customers = dimension.where(F.col("customer_id").isNotNull()).count()
    assert out.count() == n_customers == out.select("customer_id").distinct().count()
    low, high = out.agg(F.min("churn_risk"), F.max("churn_risk")).first()
    assert 0.0 <= low <= high <= 1.0


def test_value_segments_are_ordered_by_mean_value(cleaned):
    dimension, fact = cleaned
    out = models.customer_value_clusters(dimension, fact, k=4)
    means = [r[1] for r in out.groupBy("segment").agg(F.avg("monetary")).orderBy("segment").collect()]
    assert len(means) == 4 and means == sorted(means)
    assert out.where(F.col("frequency") < 1).count() == 0


def test_columns_are_the_same_without_orders(spark, cleaned):
    dimension, fact = cleaned[0].where("customer_id < 60"), cleaned[1].where("customer_id < 60")
    for model in (models.churn_risk_model, models.clv_forecast, models.customer_value_clusters):
        assert model(dimension, fact.limit(0)).dtypes == model(dimension, fact).dtypes
