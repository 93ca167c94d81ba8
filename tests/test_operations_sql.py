"""Reward, alert, risk, governance, quality and registry jobs against result SQL."""

import pytest

from plantwatch.plans import operations as o
from tests.helpers import assert_same, sf_dir

CASES = [
    (o.daily_reward_evaluation, o.DAILY_REWARD_EVALUATION_SQL),
    (o.rewards_with_cooldown, o.REWARDS_WITH_COOLDOWN_SQL),
    (o.reward_totals, o.REWARD_TOTALS_SQL),
    (o.qualifying_companies, o.QUALIFYING_COMPANIES_SQL),
    (o.reward_projection, o.REWARD_PROJECTION_SQL),
    (o.critical_hour_alerts, o.CRITICAL_HOUR_ALERTS_SQL),
    (o.noise_alerts, o.NOISE_ALERTS_SQL),
    (o.offline_node_alerts, o.OFFLINE_NODE_ALERTS_SQL),
    (o.fallback_risk_scores, o.FALLBACK_RISK_SCORES_SQL),
    (o.readings_with_risk, o.READINGS_WITH_RISK_SQL),
    (o.latest_per_device, o.LATEST_PER_DEVICE_SQL),
    (o.reading_health_indices, o.READING_HEALTH_INDICES_SQL),
    (o.masked_payouts, o.MASKED_PAYOUTS_SQL),
    (o.row_access_by_region, o.ROW_ACCESS_BY_REGION_SQL),
    (o.compare_points, o.COMPARE_POINTS_SQL),
    (o.run_audit_record, o.RUN_AUDIT_RECORD_SQL),
    (o.data_quality_report, o.DATA_QUALITY_REPORT_SQL),
    (o.table_row_counts, o.TABLE_ROW_COUNTS_SQL),
    (o.recent_rows, o.RECENT_ROWS_SQL),
    (o.sensor_capabilities, o.SENSOR_CAPABILITIES_SQL),
    (o.upsert_node_last_seen, o.UPSERT_NODE_LAST_SEEN_SQL),
    (o.instant_reward_payouts, o.INSTANT_REWARD_PAYOUTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_result_sql(spark, job, sql, folder):
    assert_same(job(spark, sf_dir(folder)), sql, sf_dir(folder))
