"""Customer models trained with Spark ML on features aggregated from orders in US dollars.

``fact`` should hold real dollars only, as ``true_dollar_orders`` gives them: the published order
fact keeps the foreign amount where a day has no rate. Features come from one per-customer
aggregation as of a cutoff day, so
training cost grows with customers, not with orders. Models are distributed Spark ML
estimators; only their small fitted coefficients or centres live on the driver.

* ``customer_value_clusters``: k-means segments over log-scaled recency, frequency and
  US-dollar value, numbered from the lowest to the highest mean value.
* ``churn_risk_model``: logistic regression of "no order in the next ``horizon_days``",
  trained on history up to ``horizon_days`` before the last order day, then applied to
  features over the whole history.
* ``clv_forecast``: Poisson regression of the mean US-dollar spend in the next
  ``horizon_days``, trained and applied the same way.

Customers who have not bought yet have no history to learn from. They get the average outcome
of those who had not bought by the cutoff.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvforge.functions.dates import iso_date_prefix
from clvforge.session import checkpoint_root

FEATURES = [
    "recency_days",
    "frequency",
    "monetary",
    "tenure_days",
    "avg_order_usd",
    "orders_last_90d",
    "usd_last_90d",
]
CHURN_COLUMNS = {"recency_days": "int", "frequency": "long", "monetary": "double", "churn_risk": "double"}
FORECAST_COLUMNS = {"monetary": "double", "predicted_usd": "double", "horizon_days": "int"}
SEGMENT_COLUMNS = {"segment": "int", "recency_days": "int", "frequency": "long", "monetary": "double"}
DEFAULT_HORIZON_DAYS = 90
SEED = 7


def dated_fact(fact: DataFrame) -> DataFrame:
    """Fact rows of known customers with a usable order day, materialised once.

    Training and scoring both read these four columns; checkpointing them keeps the
    rate join and cleaning from running again for every pass a model makes.
    """
    checkpoint_root(fact.sparkSession)
    return (
        fact.select("customer_id", "order_id", "usd_amount", iso_date_prefix("order_date").alias("order_day"))
        .where(F.col("customer_id").isNotNull() & F.col("order_day").isNotNull())
        .checkpoint(eager=True)
    )


def known_customers(dimension: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids of the dimension, materialised once."""
    checkpoint_root(dimension.sparkSession)
    return dimension.select("customer_id").where(F.col("customer_id").isNotNull()).checkpoint(eager=True)


def unscored(customers: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The customers with empty results, for when there are no orders to learn from."""
    return customers.select("customer_id", *(F.lit(None).cast(kind).alias(name) for name, kind in columns.items()))


def last_order_day(orders: DataFrame) -> dt.date | None:
    """The latest order day, one scalar computed by Spark."""
    return orders.agg(F.max("order_day")).first()[0]


def history_features(orders: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer, features of their orders on or before ``as_of``.

    Customers without such orders get zero counts and values and the longest recency.
    """
    upto = orders.where(F.col("order_day") <= F.lit(as_of))
    recent = F.col("order_day") > F.date_sub(F.lit(as_of), 90)
    per_customer = upto.groupBy("customer_id").agg(
        F.min("order_day").alias("_first"),
        F.max("order_day").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("usd_amount").alias("monetary"),
        F.count_distinct(F.when(recent, F.col("order_id"))).alias("orders_last_90d"),
        F.sum(F.when(recent, F.col("usd_amount"))).alias("usd_last_90d"),
    )
    joined = customers.select("customer_id").join(per_customer, "customer_id", "left")
    never = F.col("_last").isNull()
    return joined.select(
        "customer_id",
        F.when(never, F.lit(3650)).otherwise(F.datediff(F.lit(as_of), "_last")).cast("double").alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).cast("double").alias("frequency"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
        F.coalesce(F.datediff(F.lit(as_of), "_first"), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce(F.col("monetary") / F.col("frequency"), F.lit(0.0)).alias("avg_order_usd"),
        F.coalesce("orders_last_90d", F.lit(0)).cast("double").alias("orders_last_90d"),
        F.coalesce("usd_last_90d", F.lit(0.0)).alias("usd_last_90d"),
    )


def future_outcomes(orders: DataFrame, after: dt.date, horizon_days: int) -> DataFrame:
    """Per customer, orders and US-dollar spend in the ``horizon_days`` after ``after``."""
    window = (F.col("order_day") > F.lit(after)) & (F.col("order_day") <= F.date_add(F.lit(after), horizon_days))
    return (
        orders.where(window)
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("future_orders"), F.sum("usd_amount").alias("future_usd"))
    )


@dataclass
class TrainingSet:
    """Features as of a cutoff joined to what happened in the following horizon, for every customer."""

    rows: DataFrame
    cutoff: dt.date
    as_of: dt.date

    def buyers(self) -> DataFrame:
        return self.rows.where(F.col("frequency") > 0)

    def newcomers_average(self, outcome: Column) -> float | None:
        """Mean outcome of the customers without an order by the cutoff; None if there are none."""
        return self.rows.where(F.col("frequency") == 0).agg(F.avg(outcome)).first()[0]


def training_set(customers: DataFrame, orders: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> TrainingSet | None:
    """Labelled rows from ``known_customers`` and ``dated_fact`` outputs."""
    as_of = last_order_day(orders)
    if as_of is None:
        return None
    cutoff = as_of - dt.timedelta(days=horizon_days)
    feats = history_features(orders, customers, cutoff)
    labelled = feats.join(future_outcomes(orders, cutoff, horizon_days), "customer_id", "left").select(
        *feats.columns,
        F.coalesce("future_orders", F.lit(0)).cast("double").alias("future_orders"),
        F.coalesce("future_usd", F.lit(0.0)).alias("future_usd"),
    )
    # Iterative estimators pass over the rows many times; read them from storage.
    return TrainingSet(labelled.checkpoint(eager=True), cutoff, as_of)


def _assembler(cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol="features_raw", handleInvalid="keep")


def _log_features(df: DataFrame) -> DataFrame:
    """Counts and dollar values are heavy-tailed; models see log1p of each feature."""
    return df.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in FEATURES])


def fit_churn_model(train: DataFrame) -> PipelineModel:
    labelled = _log_features(train).withColumn("label", (F.col("future_orders") == 0).cast("double"))
    pipeline = Pipeline(
        stages=[
            _assembler([f"log_{c}" for c in FEATURES]),
            StandardScaler(inputCol="features_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    return pipeline.fit(labelled)


def churn_risk_model(dimension: DataFrame, fact: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Per dimension customer: probability of placing no order in the next ``horizon_days``."""
    customers, orders = known_customers(dimension), dated_fact(fact)
    ts = training_set(customers, orders, horizon_days)
    if ts is None:
        return unscored(customers, CHURN_COLUMNS)
    model = fit_churn_model(ts.buyers())
    newcomer = ts.newcomers_average((F.col("future_orders") == 0).cast("double"))
    current = history_features(orders, customers, ts.as_of)
    scored = model.transform(_log_features(current))
    return scored.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
        F.when(F.col("frequency") == 0, F.lit(1.0 if newcomer is None else newcomer)).otherwise(vector_to_array("probability")[1]).alias("churn_risk"),
    )


def fit_spend_model(train: DataFrame) -> PipelineModel:
    """Poisson regression of future spend on the logs of the features.

    Its predictions are mean dollars, so they add up to about what is spent in total. A model
    of the log of spend would fall far short, because a few customers spend most of it.
    """
    pipeline = Pipeline(
        stages=[
            _assembler([f"log_{c}" for c in FEATURES]),
            GeneralizedLinearRegression(
                featuresCol="features_raw", labelCol="future_usd", family="poisson", link="log", regParam=0.1, maxIter=50
            ),
        ]
    )
    return pipeline.fit(_log_features(train))


def clv_forecast(dimension: DataFrame, fact: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Per dimension customer: predicted US-dollar spend over the next ``horizon_days``."""
    customers, orders = known_customers(dimension), dated_fact(fact)
    ts = training_set(customers, orders, horizon_days)
    if ts is None:
        return unscored(customers, FORECAST_COLUMNS)
    model = fit_spend_model(ts.buyers())
    newcomer = ts.newcomers_average(F.col("future_usd"))
    current = history_features(orders, customers, ts.as_of)
    scored = model.transform(_log_features(current))
    return scored.select(
        "customer_id",
        "monetary",
        F.when(F.col("frequency") == 0, F.lit(newcomer or 0.0)).otherwise(F.col("prediction")).alias("predicted_usd"),
        F.lit(horizon_days).alias("horizon_days"),
    )


def customer_value_clusters(dimension: DataFrame, fact: DataFrame, k: int = 4) -> DataFrame:
    """Buying customers grouped into ``k`` segments by recency, frequency and value."""
    customers, orders = known_customers(dimension), dated_fact(fact)
    as_of = last_order_day(orders)
    if as_of is None:
        return unscored(customers, SEGMENT_COLUMNS).limit(0)
    buyers = history_features(orders, customers, as_of).where(F.col("frequency") > 0)
    logged = buyers.select(
        "*",
        F.log1p("recency_days").alias("log_recency"),
        F.log1p("frequency").alias("log_frequency"),
        F.log1p(F.greatest("monetary", F.lit(0.0))).alias("log_monetary"),
    ).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["log_recency", "log_frequency", "log_monetary"], outputCol="features_raw"),
            StandardScaler(inputCol="features_raw", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=50),
        ]
    )
    model = pipeline.fit(logged)
    assigned = model.transform(logged)
    # Number segments from the lowest to the highest mean value; k rows at most.
    order = assigned.groupBy("cluster").agg(F.avg("monetary").alias("_mean_value"))
    by_value = Window.orderBy(F.col("_mean_value").asc(), F.col("cluster").asc())
    ranks = order.select("cluster", (F.row_number().over(by_value) - 1).cast("int").alias("segment"))
    return assigned.join(F.broadcast(ranks), "cluster").select(
        "customer_id",
        "segment",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
    )

