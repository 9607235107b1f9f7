"""Publishing the star schema: round trip, rerun, CSV fallback and failure handling."""

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from clvforge.operators.customers import clean_customers
from clvforge.operators.orders import clean_orders
from clvforge.operators import reports
from clvforge.plans import etl, jobs
from clvforge.plans.jobs import customer_lifetime_value_job
from clvforge.sources.tables import RawTables
from clvforge.sources.schemas import MissingColumnError
from clvforge.sources.sinks import read_csv, read_table, write_csv
from clvforge.sources.tables import load_raw_tables, scan_customers, scan_exchange_rates, with_retries


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    raw = load_raw_tables(spark, small_dir, delay_seconds=0)
    return etl.materialize(clean_customers(raw.customers)), etl.materialize(clean_orders(raw.orders, raw.rates))


def test_round_trip_keeps_rows_and_types(spark, scratch, cleaned):
    dimension, fact = cleaned
    target = fresh(scratch, "target")
    result = etl.load_star_schema(dimension, fact, target)
    assert result.sink == "target"
    assert result.row_counts == {"dim_customers": dimension.count(), "fct_orders": fact.count()}
    back = read_table(spark, target, "dim_customers")
    assert back.schema == dimension.schema
    assert sorted_rows(back) == sorted_rows(dimension)
    assert read_table(spark, target, "fct_orders").schema == fact.schema


def test_rerun_replaces_everything(spark, scratch, cleaned, small_dir):
    dimension, fact = cleaned
    target = fresh(scratch, "target")
    raw = load_raw_tables(spark, small_dir, delay_seconds=0)
    # A stopped earlier run left unrelated rows in both tables.
    raw.customers.write.parquet(f"{target}/dim_customers")
    raw.orders.write.parquet(f"{target}/fct_orders")
    first = etl.etl_full_refresh(spark, small_dir, target, delay_seconds=0)
    second = etl.etl_full_refresh(spark, small_dir, target, delay_seconds=0)
    assert first.load.row_counts == second.load.row_counts == {"dim_customers": dimension.count(), "fct_orders": fact.count()}
    assert sorted_rows(read_table(spark, target, "dim_customers")) == sorted_rows(dimension)


def test_unwritable_target_falls_back_to_csv(spark, scratch, cleaned):
    dimension, fact = cleaned
    fallback = fresh(scratch, "fallback")
    result = etl.load_star_schema(dimension, fact, "no-such-scheme://target", fallback)
    assert result.sink == "csv" and result.error
    assert result.row_counts == {"dim_customers": dimension.count(), "fct_orders": fact.count()}
    back = read_csv(spark, fallback, "clean_customers", dimension.schema)
    assert sorted_rows(back) == sorted_rows(dimension.na.replace("", None))
    assert [r.file_name for r in result.csv_dataframe(spark).collect()] == ["clean_customers", "clean_orders"]


def test_fallback_writes_both_tables_after_a_partial_load(spark, scratch, cleaned, monkeypatch):
    dimension, fact = cleaned
    target, fallback = fresh(scratch, "target"), fresh(scratch, "fallback")
    real_write = etl.write_table

    def fail_on_fact(df, where, name, fmt="parquet"):
        if name == "fct_orders":
            raise OSError("disk full")
        real_write(df, where, name, fmt)

    monkeypatch.setattr(etl, "write_table", fail_on_fact)
    result = etl.load_star_schema(dimension, fact, target, fallback)
    assert result.sink == "csv" and "disk full" in result.error
    assert os.path.isdir(f"{fallback}/clean_customers") and os.path.isdir(f"{fallback}/clean_orders")


def test_failed_read_back_is_no_write_failure(spark, scratch, cleaned, monkeypatch):
    target, fallback = fresh(scratch, "target"), fresh(scratch, "fallback")

    def unreadable(tables):
        raise OSError("cannot read back")

    monkeypatch.setattr(etl, "row_counts", unreadable)
    with pytest.raises(OSError, match="cannot read back"):
        etl.load_star_schema(*cleaned, target, fallback)
    assert etl.is_finished(spark, target) and not os.path.exists(fallback)


def test_csv_keeps_awkward_text(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    # Made-up values chosen to break naive CSV handling.
    rows = [(1, "007"), (2, '  padded, "quoted"  '), (3, "line\nbreak"), (4, "ไทย"), (5, None)]
    df = spark.createDataFrame(rows, schema)
    fallback = fresh(scratch, "csv")
    write_csv(df, fallback, "awkward")
    assert sorted_rows(read_csv(spark, fallback, "awkward", schema)) == sorted_rows(df)


def test_transform_error_neither_writes_nor_falls_back(spark, scratch, small_dir):
    raw = load_raw_tables(spark, small_dir, delay_seconds=0)
    target, fallback = fresh(scratch, "target"), fresh(scratch, "fallback")
    # A cast that fails under ANSI mode stands in for a broken transform.
    broken = raw.customers.withColumn("customer_id", raw.customers["full_name"].cast("long"))
    with pytest.raises(Exception):
        etl.full_refresh_from_tables(RawTables(broken, raw.orders, raw.rates, spark, small_dir), target, fallback)
    assert not os.path.exists(target) and not os.path.exists(fallback)


def test_missing_source_fails_before_writing(spark, scratch):
    target = fresh(scratch, "target")
    with pytest.raises(Exception):
        etl.etl_full_refresh(spark, fresh(scratch, "nowhere"), target, retries=0)
    assert not os.path.exists(target)


def test_missing_required_column_is_named(spark, scratch):
    path = fresh(scratch, "customers")
    spark.createDataFrame([(1, "a")], "customer_id long, full_name string").write.parquet(path)
    with pytest.raises(MissingColumnError, match="email, phone, signup_date"):
        scan_customers(spark, path, retries=0)


def test_source_reads_are_retried(spark):
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("transient")
        return "ok"

    waits = []
    assert with_retries(flaky, retries=2, delay_seconds=5, sleep=waits.append) == "ok"
    assert waits == [5, 5]
    with pytest.raises(OSError):
        with_retries(lambda: (_ for _ in ()).throw(OSError("down")), retries=2, delay_seconds=5, sleep=waits.append)


def test_row_counts_record_every_stage(spark, scratch, small_dir, cleaned):
    dimension, fact = cleaned
    result = etl.etl_full_refresh(spark, small_dir, fresh(scratch, "target"), delay_seconds=0)
    stages = {(r.table_name, r.stage): r.row_count for r in result.stage_dataframe(spark).collect()}
    raw = load_raw_tables(spark, small_dir, delay_seconds=0)
    assert stages == {
        ("raw_customers", "extract"): raw.customers.count(),
        ("raw_orders", "extract"): raw.orders.count(),
        ("exchange_rates", "extract"): raw.rates.count(),
        ("dim_customers", "clean"): dimension.count(),
        ("fct_orders", "clean"): fact.count(),
        ("dim_customers", "load"): dimension.count(),
        ("fct_orders", "load"): fact.count(),
    }


def test_lifetime_value_reads_the_published_tables(spark, scratch, cleaned, small_dir):
    from clvforge.plans import jobs

    dimension, fact = cleaned
    target = fresh(scratch, "published")
    # Publish a dimension of one customer so the report shows which tables it read.
    one = dimension.orderBy("customer_id").limit(1)
    etl.load_star_schema(one, fact, target)
    report = jobs.customer_lifetime_value_job(spark, small_dir, published=target)
    assert [r.customer_id for r in report.collect()] == [r.customer_id for r in one.collect()]
    spark.conf.set(jobs.PUBLISHED_CONF, target)
    try:
        assert jobs.customer_lifetime_value_job(spark, small_dir).count() == 1
    finally:
        spark.conf.unset(jobs.PUBLISHED_CONF)
    assert jobs.customer_lifetime_value_job(spark, small_dir).count() == dimension.count()


def test_catalog_tables_as_target(spark, cleaned):
    dimension, fact = cleaned
    spark.sql("CREATE DATABASE IF NOT EXISTS clvforge_published")
    result = etl.load_star_schema(dimension, fact, "clvforge_published", fmt="table")
    assert result.row_counts == {"dim_customers": dimension.count(), "fct_orders": fact.count()}
    assert spark.table("clvforge_published.fct_orders").schema == fact.schema


def test_upsert_into_the_published_dimension(spark, scratch, odd_dir):
    raw = load_raw_tables(spark, odd_dir, delay_seconds=0)
    target = fresh(scratch, "published")
    etl.write_table(clean_customers(raw.customers), target, "dim_customers")
    once = sorted_rows(etl.upsert_published_dimension(spark, target, raw.feed()))
    twice = sorted_rows(etl.upsert_published_dimension(spark, target, raw.feed()))
    assert once == twice == sorted_rows(clean_customers(raw.customers.unionByName(raw.feed())))


def test_full_refresh_publishes_where_the_report_looks(spark, scratch, odd_dir):
    from clvforge.plans import jobs
    from clvforge.session import published_location

    counts = {r.table_name: r.row_count for r in jobs.etl_full_refresh_job(spark, odd_dir).collect()}
    location = published_location(spark, odd_dir)
    assert read_table(spark, location, "dim_customers").count() == counts["dim_customers"]
    report = jobs.customer_lifetime_value_job(spark, odd_dir)
    assert any("clvforge-published-" in path for path in report.inputFiles())
    assert report.count() == counts["dim_customers"]


def test_missing_paths_are_told_apart_from_other_read_errors(spark, scratch):
    from clvforge.sources.sinks import is_missing_path

    with pytest.raises(Exception) as missing:
        spark.read.parquet(fresh(scratch, "nothing-here"))
    assert is_missing_path(missing.value)
    assert not is_missing_path(ValueError("other"))


@pytest.mark.parametrize("broken", ["dim_customers", "fct_orders"])
def test_stopped_refresh_leaves_reports_on_the_raw_tables(spark, scratch, small_dir, monkeypatch, broken):
    target = fresh(scratch, "stopped")
    expected = sorted_rows(customer_lifetime_value_job(spark, small_dir, published=fresh(scratch, "nothing")))
    etl.etl_full_refresh(spark, small_dir, target, delay_seconds=0)
    assert etl.is_finished(spark, target)
    real = etl.write_table

    def stopping(df, where, name, fmt="parquet"):
        if name == broken:
            df.limit(3).write.mode("overwrite").parquet(f"{where}/{name}")
            raise KeyboardInterrupt
        real(df, where, name, fmt)

    monkeypatch.setattr(etl, "write_table", stopping)
    with pytest.raises(KeyboardInterrupt):
        etl.etl_full_refresh(spark, small_dir, target, delay_seconds=0)
    assert not etl.is_finished(spark, target)
    assert sorted_rows(customer_lifetime_value_job(spark, small_dir, published=target)) == expected


def test_refresh_from_named_views_reports_like_the_files(spark, scratch, small_dir):
    for name in ("raw_customers", "raw_orders", "exchange_rates"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").createOrReplaceTempView(f"vw_{name}")
    report = jobs.named_refresh_report(spark, fresh(scratch, "named"))
    raw = load_raw_tables(spark, small_dir)
    expected = reports.customer_lifetime_value(clean_customers(raw.customers), clean_orders(raw.orders, raw.rates))
    assert report.collect() == expected.collect()


def test_missing_view_fails_before_anything_is_written(spark, scratch):
    target = fresh(scratch, "unnamed")
    with pytest.raises(AnalysisException):
        jobs.named_refresh_report(spark, target, customers="no_such_view", retries=0)
    assert not os.path.exists(target)


def test_csv_source_takes_reader_options(spark, scratch):
    path = fresh(scratch, "rates-csv")
    spark.createDataFrame([("EUR", 1.1, "2024-01-03")], "currency string, rate_to_usd double, date string").write.csv(path, header=True, sep=";")
    read = scan_exchange_rates(spark, path, fmt="csv", options={"header": "true", "sep": ";", "inferSchema": "true"})
    assert read.first().rate_to_usd == 1.1
