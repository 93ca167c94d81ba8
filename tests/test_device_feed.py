"""The device feed in one or several deliveries, and the trace from readings to risk levels."""

import datetime as dt

import pytest

from plantwatch.operators.feed import take_delivery
from plantwatch.plans import packets as jobs
from plantwatch.sources import read_table
from tests.helpers import sf_dir

DATA = "sf0.001"


def rows(frame):
    return sorted(map(repr, frame.collect()))


@pytest.mark.parametrize("folder", [DATA, "odd"])
def test_trace_keeps_every_reading(spark, tmp_path, folder):
    data = sf_dir(folder)
    trace = jobs.trace_readings_to_risk(spark, data, str(tmp_path / "report")).collect()
    accepted = jobs.ingest_api_records(spark, data).filter("reject_reason is null").count()
    assert sum(r.device_readings for r in trace) == accepted
    assert sum(r.stored_readings for r in trace) == read_table(spark, data, "sensor_readings").select("reading_id").distinct().count()
    assert all((r.node_hours == 0) == (r.valid_readings == 0) == (r.risk_level is None) for r in trace if r.reading_date)
    assert len({(r.factory_id, r.reading_date) for r in trace}) == len(trace)
    stages = {r.stage: r.result for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert stages == dict.fromkeys(["landed", "cleaned", "hourly", "daily", "risk_level"], "PASS")
