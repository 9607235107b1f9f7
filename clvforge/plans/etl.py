"""The full refresh: extract the raw sources, clean them, and publish the star schema.

Cleaning is materialised into the shared checkpoint folder before anything is written,
so a failing transform stops the run without touching the target or the fallback.
Only a failure while writing the target sends both tables to the CSV fallback. Each
table is replaced whole, so a rerun after a stopped run leaves nothing behind.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.operators.customers import clean_customers, upsert_dim_customers
from clvforge.operators.orders import clean_orders
from clvforge.session import checkpoint_root
from clvforge.sources.sinks import read_csv, read_table, write_csv, write_table
from clvforge.sources.tables import SOURCE_RETRIES, SOURCE_RETRY_DELAY_SECONDS, RawTables, load_raw_tables

log = logging.getLogger(__name__)

DIMENSION = "dim_customers"
FACT = "fct_orders"
#: One row saying whether both tables at a target come from the same finished load.
STATUS = "load_status"
CSV_NAMES = {DIMENSION: "clean_customers", FACT: "clean_orders"}

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
CSV_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("sink", T.StringType()),
    ]
)
STAGE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


@dataclass
class LoadResult:
    """What a load wrote: the sink used, the rows read back per table, any write error."""

    sink: str
    row_counts: dict[str, int]
    locations: dict[str, str]
    error: str | None = None

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.row_counts.items()), COUNT_SCHEMA)

    def csv_dataframe(self, spark: SparkSession) -> DataFrame:
        rows = [(CSV_NAMES[t], n, self.sink) for t, n in self.row_counts.items()]
        return spark.createDataFrame(rows, CSV_COUNT_SCHEMA)


@dataclass
class RefreshResult:
    """Row counts of one full refresh at extract, after cleaning and at load."""

    extract_counts: dict[str, int]
    clean_counts: dict[str, int]
    load: LoadResult

    def stage_dataframe(self, spark: SparkSession) -> DataFrame:
        rows = [(t, "extract", n) for t, n in self.extract_counts.items()]
        rows += [(t, "clean", n) for t, n in self.clean_counts.items()]
        rows += [(t, "load", n) for t, n in self.load.row_counts.items()]
        return spark.createDataFrame(rows, STAGE_SCHEMA)


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables from one Spark job; only the counts reach the driver."""
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return {r.table_name: r.row_count for r in counts.collect()}


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def mark_finished(spark: SparkSession, target: str, finished: bool, fmt: str = "parquet") -> None:
    write_table(spark.createDataFrame([(finished,)], "finished boolean").coalesce(1), target, STATUS, fmt)


def is_finished(spark: SparkSession, target: str, fmt: str = "parquet") -> bool:
    """Whether the last load into ``target`` finished. A load that was stopped, or fell back to
    CSV, leaves tables there that must not be read together."""
    try:
        row = read_table(spark, target, STATUS, fmt).first()
    except AnalysisException:
        # There is no status table, or its write was stopped before it had any file.
        return False
    return bool(row and row.finished)


def load_star_schema(
    dimension: DataFrame,
    fact: DataFrame,
    target: str,
    fallback: str | None = None,
    fmt: str = "parquet",
) -> LoadResult:
    """Replace dim_customers, then fct_orders, at ``target``; fall back to CSV on a write error.

    Without a ``fallback`` a write error propagates. With one, the original error is
    logged, both tables are written as CSV (clean_customers, clean_orders) even if the
    first target table was already written, and the result names the CSV sink.
    """
    spark = dimension.sparkSession
    tables = {DIMENSION: dimension, FACT: fact}
    try:
        mark_finished(spark, target, False, fmt)
        for name, df in tables.items():
            write_table(df, target, name, fmt)
        mark_finished(spark, target, True, fmt)
    except Exception as exc:
        if fallback is None:
            raise
        log.exception("writing to %s failed; falling back to CSV files in %s", target, fallback)
        for name, df in tables.items():
            write_csv(df, fallback, CSV_NAMES[name])
        counts = row_counts({name: read_csv(spark, fallback, CSV_NAMES[name], df.schema) for name, df in tables.items()})
        log.info("wrote fallback CSV outputs %s", ", ".join(CSV_NAMES.values()))
        return LoadResult(
            "csv", counts, {name: f"{fallback}/{CSV_NAMES[name]}" for name in tables}, error=f"{type(exc).__name__}: {exc}"
        )
    # The tables are complete by now, so a failure to read them back is no reason for a fallback.
    counts = row_counts({name: read_table(spark, target, name, fmt) for name in tables})
    return LoadResult("target", counts, {name: f"{target}/{name}" for name in tables})


def full_refresh_from_tables(
    raw: RawTables, target: str, fallback: str | None = None, fmt: str = "parquet"
) -> RefreshResult:
    """Clean resolved raw tables and publish them; see :func:`etl_full_refresh`."""
    extract_counts = row_counts(
        {"raw_customers": raw.customers, "raw_orders": raw.orders, "exchange_rates": raw.rates}
    )
    # The two cleanings are independent Spark jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        dim_job = pool.submit(materialize, clean_customers(raw.customers))
        fact_job = pool.submit(materialize, clean_orders(raw.orders, raw.rates))
        dimension, fact = dim_job.result(), fact_job.result()
    clean_counts = row_counts({DIMENSION: dimension, FACT: fact})
    log.info("cleaned customers %d -> %d rows", extract_counts["raw_customers"], clean_counts[DIMENSION])
    log.info("cleaned orders %d -> %d rows", extract_counts["raw_orders"], clean_counts[FACT])
    load = load_star_schema(dimension, fact, target, fallback, fmt)
    return RefreshResult(extract_counts, clean_counts, load)


def etl_full_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str,
    fallback: str | None = None,
    fmt: str = "parquet",
    retries: int = SOURCE_RETRIES,
    delay_seconds: float = SOURCE_RETRY_DELAY_SECONDS,
) -> RefreshResult:
    """Read the three raw sources, clean customers and orders, replace the star schema.

    Every source is resolved (and retried on failure) before any work, so a missing
    source fails the run before anything is written.
    """
    raw = load_raw_tables(spark, source_dir, retries=retries, delay_seconds=delay_seconds)
    return full_refresh_from_tables(raw, target, fallback, fmt)


def upsert_published_dimension(spark: SparkSession, target: str, batch: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Merge a delivery of customer versions into the published dim_customers table.

    New ids are inserted and superseded rows replaced by the cleaning rule; other rows
    stay as they are, and applying the same batch again leaves the table unchanged. The
    merged table is materialised in the checkpoint folder before the old files are
    replaced, so the job never reads a table it is overwriting. Without a transactional
    table format the whole table is rewritten; a table format with MERGE would touch
    only the changed rows.
    """
    current = read_table(spark, target, DIMENSION, fmt)
    merged = materialize(upsert_dim_customers(current, batch))
    finished = is_finished(spark, target, fmt)
    if finished:
        mark_finished(spark, target, False, fmt)
    write_table(merged, target, DIMENSION, fmt)
    if finished:
        mark_finished(spark, target, True, fmt)
    return read_table(spark, target, DIMENSION, fmt)
