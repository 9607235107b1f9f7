"""Physical plans: no Python in the hot path, no pair explosion, pushdown and broadcast."""

import pytest

from clvforge.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

CORE_JOBS = [
    "clean_customers",
    "clean_orders",
    "customer_lifetime_value",
    "audit_orphan_orders",
    "audit_missing_rates",
    "latest_order_records",
    "monthly_usd_revenue",
    "upsert_dim_customers",
    "column_quality_profile",
    "rate_gaps",
]


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", CORE_JOBS)
def test_no_python_and_no_pairs(spark, small_dir, capsys, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, small_dir), capsys)
    assert not any(node in plan for node in PYTHON_NODES + PAIR_NODES), name


def test_rate_lookup_is_broadcast(spark, small_dir, capsys):
    plan = plan_text(jobs.clean_orders_job(spark, small_dir), capsys)
    assert "BroadcastHashJoin" in plan


def test_order_filter_reaches_the_scan(spark, small_dir, capsys):
    plan = plan_text(jobs.filter_invalid_orders_job(spark, small_dir), capsys)
    assert "GreaterThan(total_amount,0.0)" in plan.split("PushedFilters:")[1].split("\n")[0]


def test_orders_are_aggregated_before_the_customer_join(spark, small_dir, capsys):
    plan = plan_text(jobs.customer_lifetime_value_job(spark, small_dir), capsys)
    assert "partial_count(order_id" in plan and "partial_sum(usd_amount" in plan


def test_dedup_limits_each_group_before_the_shuffle(spark, small_dir, capsys):
    plan = plan_text(jobs.clean_customers_job(spark, small_dir), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, small_dir, capsys):
    plan = plan_text(jobs.audit_status_distribution_job(spark, small_dir), capsys)
    assert "ReadSchema: struct<status:string>" in plan


def test_filters_and_pruning_survive_input_spreading(spark, small_dir, capsys):
    plan = plan_text(jobs.audit_nonpositive_amounts_job(spark, small_dir).select("order_id"), capsys)
    scan = plan.split("Scan parquet")[-1]
    assert "LessThanOrEqual(total_amount,0.0)" in scan.split("PushedFilters:")[1].split("\n")[0]
    assert "ReadSchema: struct<order_id:bigint,total_amount:double>" in scan
