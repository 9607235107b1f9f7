"""Declared input schemas and the required-column check.

Schemas are open: the required columns must exist with a compatible type, and any
other column of the source passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("signup_date", T.StringType()),
    ]
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

RATE_SCHEMA = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_to_usd", T.DoubleType()),
        T.StructField("date", T.StringType()),
    ]
)

ORDER_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("line_amount", T.DoubleType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
    ]
)

# Landing metadata carried by the raw tables; optional for the cleaning rules.
CUSTOMER_LANDING_FIELDS = [
    T.StructField("load_seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
]
ORDER_LANDING_FIELDS = [T.StructField("ingested_at", T.TimestampType())]


class MissingColumnError(ValueError):
    """A source lacks a column that the jobs require."""


def require_columns(df: DataFrame, schema: T.StructType, source: str = "source") -> DataFrame:
    """Check that every field of ``schema`` exists, then cast it to the declared type.

    Fails with an error naming the missing columns before any data is read. Columns that
    the schema does not name pass through unchanged and keep their position.
    """
    present = {f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{source} is missing required column(s): {', '.join(missing)}")
    declared = {f.name: f.dataType for f in schema.fields}
    projected = []
    for field in df.schema.fields:
        want = declared.get(field.name)
        if want is None or field.dataType == want:
            projected.append(F.col(field.name))
        else:
            projected.append(F.col(field.name).cast(want).alias(field.name))
    return df.select(*projected)
