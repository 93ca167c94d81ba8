"""Incident, threshold, station-source and payload jobs against result SQL."""

import pytest

from plantwatch.plans import operations as o
from plantwatch.plans import records as r
from tests.helpers import assert_same, sf_dir

CASES = [
    (r.load_incidents, r.LOAD_INCIDENTS_SQL, ()),
    (r.incident_analytics, r.INCIDENT_ANALYTICS_SQL, ()),
    (r.incident_text_filters, r.INCIDENT_TEXT_FILTERS_SQL, ()),
    (r.load_thresholds, r.LOAD_THRESHOLDS_SQL, ("raw_block",)),
    (r.threshold_breaches, r.THRESHOLD_BREACHES_SQL, ()),
    (r.unify_air_quality, r.UNIFY_AIR_QUALITY_SQL, ("extras",)),
    (r.archive_station_sources, r.ARCHIVE_STATION_SOURCES_SQL, ("row_values",)),
    (o.payload_fields, r.PAYLOAD_FIELDS_SQL, ()),
    (o.factory_metadata_flat, r.FACTORY_METADATA_FLAT_SQL, ()),
    (r.classify_incidents, r.CLASSIFY_INCIDENTS_SQL, ()),
    (r.incident_sentiment, r.INCIDENT_SENTIMENT_SQL, ()),
    (r.threshold_bounds, r.THRESHOLD_BOUNDS_SQL, ()),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_result_sql(spark, job, sql, json_cols, folder):
    assert_same(job(spark, sf_dir(folder)), sql, sf_dir(folder), json_columns=json_cols)
