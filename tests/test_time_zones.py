"""Zone-less timestamps give the same results whatever the session time zone."""

from plantwatch.plans import analytics, compliance, operations, records
from tests.helpers import sf_dir

JOBS = [compliance.clean_readings, compliance.hourly_compliance, compliance.factory_dashboard,
        operations.noise_alerts, operations.offline_node_alerts, operations.compare_points,
        operations.qualifying_companies, records.load_incidents, records.unify_air_quality,
        analytics.detect_anomalies, compliance.late_readings_side_output]


def _rows(df):
    return sorted(map(str, df.collect()))


def test_results_do_not_depend_on_session_zone(spark):
    src = sf_dir("sf0.001")
    base = {job.__name__: _rows(job(spark, src)) for job in JOBS}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for job in JOBS:
            assert _rows(job(spark, src)) == base[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
