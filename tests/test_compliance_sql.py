"""Compliance jobs against their result SQL in DuckDB."""

import pytest

from plantwatch.plans import compliance as c
from tests.helpers import assert_same, sf_dir

CASES = [
    (c.clean_readings, c.CLEAN_READINGS_SQL),
    (c.hourly_compliance, c.HOURLY_COMPLIANCE_SQL),
    (c.hourly_compliance_vector, c.HOURLY_COMPLIANCE_VECTOR_SQL),
    (c.daily_compliance, c.DAILY_COMPLIANCE_SQL),
    (c.weekly_compliance_trend, c.WEEKLY_COMPLIANCE_TREND_SQL),
    (c.hourly_feature_store, c.HOURLY_FEATURE_STORE_SQL),
    (c.factory_dashboard, c.FACTORY_DASHBOARD_SQL),
    (c.breach_details_flat, c.BREACH_DETAILS_FLAT_SQL),
    (c.breach_summary, c.BREACH_SUMMARY_SQL),
    (c.public_compliance_summary, c.PUBLIC_COMPLIANCE_SUMMARY_SQL),
    (c.late_readings_side_output, c.LATE_READINGS_SIDE_OUTPUT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_result_sql(spark, job, sql, folder):
    assert_same(job(spark, sf_dir(folder)), sql, sf_dir(folder))

