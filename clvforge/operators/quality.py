"""Column-level data-quality scorecard of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.functions.text import strip_whitespace


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, blank strings, NaN doubles and distinct values.

    Each column is first reduced to its distinct values and how many rows hold them, so a task
    holds values of one column only, and every measure is a sum over these.
    Blank means empty or only Unicode whitespace; NaN counts as one distinct value.
    """

    def profile(field: T.StructField) -> DataFrame:
        value, held = F.col("value"), F.col("held")

        def rows_where(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, held)), F.lit(0))

        none = F.lit(None).cast("long")
        is_string = isinstance(field.dataType, T.StringType)
        is_double = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        return (
            df.select(F.col(field.name).alias("value"))
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("held"))
            .agg(
                F.coalesce(F.sum(held), F.lit(0)).alias("rows"),
                rows_where(value.isNull()).alias("nulls"),
                (rows_where(strip_whitespace(value) == F.lit("")) if is_string else none).alias("blanks"),
                (rows_where(F.isnan(value)) if is_double else none).alias("nans"),
                F.count(value).alias("distinct_values"),
            )
            .select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "rows", "nulls", "blanks", "nans", "distinct_values")
        )

    return reduce(DataFrame.unionByName, [profile(field) for field in df.schema.fields])


def column_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """The scorecard of several tables, keyed by table and column name."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])
