"""Advice lookup, audit rows, public export and threshold bounds."""

import datetime as dt

import pytest

from plantwatch.operators import governance, sessions, thresholds
from plantwatch.plans import analytics, compliance, records
from plantwatch.sources import read_table
from tests.helpers import sf_dir


def test_warnings_carry_advice(spark):
    warned = sessions.with_advice(analytics.session_warnings(spark, sf_dir("sf0.01"))).collect()
    assert all(r.advice for r in warned)


def test_audit_and_export_roundtrip(spark, tmp_path):
    row = governance.audit_event(spark, "PIPELINE_COMPLETE", "SYSTEM", dt.datetime(2025, 2, 1),
                                 {"records": 3})
    governance.append_audit(row, str(tmp_path / "audit"))
    governance.append_audit(row, str(tmp_path / "audit"))
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 2
    daily = compliance.daily_compliance(spark, sf_dir("sf0.001"))
    governance.export_public(daily, read_table(spark, sf_dir("sf0.001"), "factories"),
                             str(tmp_path / "public"))
    out = spark.read.parquet(str(tmp_path / "public"))
    assert "factory_id" not in out.columns and out.count() > 0


def test_threshold_bounds_from_latest_revision(spark):
    bounds = {r.channel: (r.low, r.high) for r in
              thresholds.threshold_bounds(records.load_thresholds(spark, sf_dir("sf0.01"))).collect()}
    lo, hi = bounds["temperature_c"]
    assert lo == pytest.approx((61 - 32) * 5 / 9) and hi == pytest.approx((87 - 32) * 5 / 9)
    assert bounds["light_lux"] == (160.0, None)
    assert bounds["pressure_hpa"] == (pytest.approx(950.0), pytest.approx(1060.0))
