"""Adding deliveries to the order fact, and folding logged customer changes into a snapshot."""

import os

import pytest
from pyspark.sql import functions as F

from clvforge.operators.customers import clean_customers, upsert_dim_customers
from clvforge.operators.orders import clean_orders
from clvforge.plans import deliveries, snapshots
from clvforge.plans.deliveries import add_order_delivery, read_order_months
from clvforge.sources.tables import load_raw_tables


def rows(df):
    return sorted(map(repr, df.collect()))


def files_under(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_a_delivery_equals_a_full_refresh_and_leaves_other_months_alone(spark, odd_dir, tmp_path, monkeypatch):
    raw, table = load_raw_tables(spark, odd_dir), str(tmp_path / "fact")
    whole = clean_orders(raw.orders, raw.rates)
    late = F.col("order_date").startswith("2023-0")
    add_order_delivery(raw.orders.where(~F.coalesce(late, F.lit(False))), raw.rates, table, "first")
    before = rows(read_order_months(spark, table, whole.schema))
    folders = files_under(table)

    # Stopped after its files were written: readers still see the earlier state.
    with monkeypatch.context() as patched:
        patched.setattr(deliveries, "switch_to", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            add_order_delivery(raw.orders.where(late), raw.rates, table, "second")
    assert rows(read_order_months(spark, table, whole.schema)) == before

    known = files_under(table)
    for _ in range(2):
        months = add_order_delivery(raw.orders.where(late), raw.rates, table, "second")
        assert months and all(m.startswith("2023-0") for m in months)
        assert rows(read_order_months(spark, table, whole.schema).drop("order_month")) == rows(whole)
    assert folders <= known <= files_under(table)
    assert all("order_month=2023-0" in f for f in files_under(f"{table}/data") - known)


def test_a_delivery_without_rows_changes_nothing(spark, odd_dir, tmp_path):
    raw, table = load_raw_tables(spark, odd_dir), str(tmp_path / "fact")
    schema = clean_orders(raw.orders, raw.rates).schema
    assert add_order_delivery(raw.orders.limit(0), raw.rates, table, "nothing") == set()
    assert read_order_months(spark, table, schema).count() == 0
    report = deliveries.incremental_order_refresh(raw.orders, raw.rates, table, F.lit(False))
    assert report.where("rewritten").count() == 0 < report.count()


def test_reads_agree_before_during_and_after_a_compaction(spark, odd_dir, tmp_path, monkeypatch):
    raw, table = load_raw_tables(spark, odd_dir), str(tmp_path / "customers")
    dimension = clean_customers(raw.customers)
    half = F.col("load_seq") % 2 == 0
    snapshots.publish_snapshot(dimension, table)
    assert rows(snapshots.read_customers(spark, table)) == rows(dimension)
    for name, part in {"even": half, "odd": ~half}.items():
        for _ in range(2):
            snapshots.log_changes(spark, table, raw.feed().where(part), name)
    expected = rows(upsert_dim_customers(dimension, raw.feed()))
    reader = snapshots.read_customers(spark, table)
    assert rows(reader) == expected

    with monkeypatch.context() as patched:
        patched.setattr(snapshots, "switch_to", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            snapshots.compact(spark, table)
    assert rows(snapshots.read_customers(spark, table)) == expected

    snapshots.compact(spark, table)
    assert rows(snapshots.read_customers(spark, table)) == expected
    assert rows(reader) == expected, "a reader that began before can finish"
    written = files_under(table)
    snapshots.compact(spark, table)
    assert files_under(table) == written


def test_the_log_holds_only_what_a_delivery_changes(spark, odd_dir, tmp_path):
    raw, table = load_raw_tables(spark, odd_dir), str(tmp_path / "customers")
    snapshots.publish_snapshot(clean_customers(raw.customers), table)
    snapshots.log_changes(spark, table, raw.customers, "the same versions again")
    logged = snapshots.current_version(spark, table).parts[-1][1]
    assert spark.read.parquet(f"{table}/data/{logged}").count() == 0
