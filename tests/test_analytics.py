"""Anomaly, forecast, contribution and session jobs against result SQL; text checks."""

import pytest

from plantwatch.plans import analytics as a
from tests.helpers import assert_same, sf_dir

CASES = [
    (a.anomaly_baseline, a.ANOMALY_BASELINE_SQL),
    (a.detect_anomalies, a.DETECT_ANOMALIES_SQL),
    (a.temperature_forecast, a.TEMPERATURE_FORECAST_SQL),
    (a.compliance_contribution, a.COMPLIANCE_CONTRIBUTION_SQL),
    (a.top_insights, a.TOP_INSIGHTS_SQL),
    (a.session_stats, a.SESSION_STATS_SQL),
    (a.session_warnings, a.SESSION_WARNINGS_SQL),
    (a.feature_store_with_anomaly_flags, a.FEATURE_STORE_WITH_ANOMALY_FLAGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_result_sql(spark, job, sql, folder):
    assert_same(job(spark, sf_dir(folder)), sql, sf_dir(folder))


def test_report_texts(spark):
    texts = a.compliance_report_text(spark, sf_dir("sf0.01")).collect()
    assert texts and all(r.report_text.startswith("Factory ") for r in texts)
    expl = a.anomaly_explanation(spark, sf_dir("sf0.01")).collect()
    assert all(("above" in r.explanation) or ("below" in r.explanation) for r in expl)


def test_session_insights_cards(spark):
    cards = a.session_insights(spark, sf_dir("sf0.01")).collect()
    assert 2 <= len(cards) <= 6
    assert [c.card for c in cards] == list(range(1, len(cards) + 1))
    assert {c.severity for c in cards} <= {"info", "warning", "danger"}
