"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, spark_rows
from meterbook import jobs
from meterbook.reference_sql import reference_sql, reference_sql_names


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, con, name):
    result = spark_rows(getattr(jobs, name)(spark, sf001))
    expected = duck_rows(con, reference_sql(name))
    problems = diff(result, expected)
    assert not problems, "\n".join(problems)
    assert len(result[1]) > 0


@pytest.mark.parametrize("name", ["mail_report_candidates", "land_usage_reports", "billing_restatement_audit", "billing_late_cost"])
def test_time_dependent_jobs_ignore_the_session_time_zone(spark, sf001, con, name):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        result = spark_rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    problems = diff(result, duck_rows(con, reference_sql(name)))
    assert not problems, "\n".join(problems)
