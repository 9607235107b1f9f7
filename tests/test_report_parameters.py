"""Report parameters: lateness threshold and top-k size."""

import datetime as dt

from pyspark.sql import types as T

from clvforge.operators.orders import late_order_arrivals
from clvforge.operators.reports import top_customers_by_value

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
CLV = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("total_orders_placed", T.LongType()),
        T.StructField("lifetime_value_usd", T.DoubleType()),
        T.StructField("customer_cohort", T.StringType()),
    ]
)


def test_lateness_threshold(spark):
    landed = dt.datetime(2023, 3, 10, 23, 30)
    rows = [
        (1, "2023-03-01", landed),  # 9 days
        (2, "2023-03-03 10:00:00", landed),  # 7 days, time ignored
        (3, "2023-03-05", landed),  # 5 days
        (3, "2023-03-05", landed),  # a repeat of the same record
        (4, "2023/03/01", landed),  # not an ISO date
        (5, None, landed),
    ]
    df = spark.createDataFrame(rows, ORDERS)
    week = late_order_arrivals(df).collect()
    assert [(r.landing_month, r.late_rows, r.max_days_late, r.late_orders) for r in week] == [("2023-03", 2, 9, 2)]
    five = late_order_arrivals(df, threshold_days=5).first()
    assert (five.late_rows, five.late_orders) == (4, 3)


def test_top_k_ranks_ties_by_id_and_nulls_last(spark):
    rows = [(3, "c", 1, 50.0, None), (1, "a", 1, 50.0, None), (None, "n", 1, 50.0, None), (2, "b", 2, 80.0, None)]
    top = top_customers_by_value(spark.createDataFrame(rows, CLV), k=3).orderBy("rank").collect()
    assert [(r.rank, r.customer_id) for r in top] == [(1, 2), (2, 1), (3, 3)]
    assert top_customers_by_value(spark.createDataFrame(rows, CLV), k=10).count() == 4
