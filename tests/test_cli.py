"""The command-line runner lists jobs, runs one, and writes its result."""

import os

from clvforge.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "customer_lifetime_value" in listed and "audit_orphan_orders" in listed
    assert listed == sorted(available_jobs())


def test_run_writes_the_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "cli-rate-coverage")
    assert main(["run", "audit_rate_coverage", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["currency", "earliest_rate_date", "latest_rate_date", "num_days"]
    assert written.count() > 0


def test_session_keeps_submitted_settings(spark):
    from clvforge.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.master
    session = build_session()
    assert (session.conf.get("spark.sql.shuffle.partitions"), session.sparkContext.master) == before
