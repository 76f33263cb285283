"""Compare each job that has a reference SQL query with the query's result in DuckDB."""

import pytest

from martkit.cli import discover_jobs
from martkit.plans.claims import expected_sql as claims
from martkit.plans.commerce import expected_sql as commerce
from martkit.plans.market import expected_sql as market
from martkit.plans.racing import expected_sql as racing
from martkit.plans.webshop import expected_sql as webshop
from tests.support import assert_matches_sql

JOBS_WITH_EXPECTED_SQL = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for name, job in discover_jobs().items()
    for sql_module in (commerce, claims, market, racing, webshop)
    if hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_EXPECTED_SQL)
@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_job_output_matches_expected_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
