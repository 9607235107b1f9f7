"""Every job with a DuckDB statement returns the same rows as that statement."""

import pytest

from clvforge.operators.sql import oracle_statements
from clvforge.plans import jobs
from tests.compare import assert_same_rows, duckdb_result

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_oracle(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job = getattr(jobs, f"{name}_job")
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, STATEMENTS[name]))
