"""Property checks on generated readings: boundary values, nulls, repeated ids."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plantwatch.operators import clean as clean_ops
from plantwatch.operators import compliance as comp

AS_OF = dt.datetime(2025, 3, 3)
# Values on and around every limit of the cleaning and hourly rules.
TEMP_F = [None, -40.1, -40.0, 67.9, 68.0, 75.92, 76.0, 160.0, 160.1]
HUMID = [None, -0.1, 0.0, 19.9, 20.0, 60.0, 60.1, 100.0, 100.1]
CO2 = [None, -1.0, 0.0, 450.0]
NOISE = [None, -0.1, 0.0, 85.0, 85.1, 200.0, 200.1]
LIGHT = [None, 299.9, 300.0]
VIB = [None, 2.5, 2.51]

row = st.tuples(st.integers(1, 12), st.sampled_from(["F1", "F2", None]),
                st.integers(0, 5), st.sampled_from(TEMP_F), st.sampled_from(HUMID),
                st.sampled_from(CO2), st.sampled_from(NOISE), st.sampled_from(LIGHT),
                st.sampled_from(VIB), st.integers(0, 3))

SCHEMA = ("reading_id long, factory_id string, sensor_node_id string, "
          "reading_timestamp timestamp_ntz, temperature_f double, humidity_pct double, "
          "co2_ppm double, pm25_mg_m3 double, pm10_mg_m3 double, voc_mg_m3 double, "
          "noise_dba double, light_lux double, vibration_ms2 double, proximity_value int, "
          "pressure_kpa double, ingestion_timestamp timestamp_ntz, source_file string")


def _frame(spark, rows):
    base = dt.datetime(2025, 2, 1)
    data = []
    for rid, f, minute, t, h, c, n, l, v, delay in rows:
        data.append((rid, f, "N1", base + dt.timedelta(minutes=37 * minute), t, h, c, None, None,
                     None, n, l, v, None, None, base + dt.timedelta(hours=delay),
                     f"file{delay}"))
    return spark.createDataFrame(data, SCHEMA)


def _nulls_first(x):
    return (x is not None, x if x is not None else 0)


def _brute_clean(rows):
    """Earliest delivery per id; ties by file, then the remaining columns, nulls first."""
    def order(r):
        rid, f, minute, t, h, c, n, l, v, delay = r
        return (rid, delay, f"file{delay}", _nulls_first(f), minute,
                *[_nulls_first(x) for x in (t, h, c, n, l, v)])
    first = {}
    for r in sorted(rows, key=order):
        first.setdefault(r[0], r)
    return first


def _valid(t, h, c, n):
    bad = ((c is not None and c < 0) or (t is not None and t < -40)
           or (h is not None and (h < 0 or h > 100)) or (n is not None and n < 0))
    return not bad


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40))
def test_clean_and_hourly_match_brute_force(spark, rows):
    df = _frame(spark, rows)
    cleaned = clean_ops.clean_readings(df, AS_OF)
    got = {r.reading_id: r for r in cleaned.collect()}
    want = _brute_clean(rows)
    assert set(got) == set(want)
    for rid, w in want.items():
        _, f, _, t, h, c, n, l, v, _ = w
        assert got[rid].is_valid == _valid(t, h, c, n)
        assert got[rid].factory_id == f
    # Law: cleaning the cleaned table changes nothing.
    again = clean_ops.clean_readings(cleaned, AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cleaned.collect()))
    # Hourly score rule, recomputed by hand per (factory, hour).
    groups = defaultdict(list)
    base = dt.datetime(2025, 2, 1)
    for rid, w in want.items():
        _, f, minute, t, h, c, n, l, v, _ = w
        if _valid(t, h, c, n):
            ts = base + dt.timedelta(minutes=37 * minute)
            groups[(f, ts.replace(minute=0))].append((t, h, n, l, v))
    hourly = {(r.factory_id, r.hour_timestamp): r for r in comp.hourly_compliance(cleaned).collect()}
    assert set(hourly) == set(groups)
    for key, vals in groups.items():
        tc = [(t - 32) * 5 / 9 for t, *_ in vals if t is not None]
        tb = sum(1 for x in tc if x < 20 or x > 24.4)
        hb = sum(1 for _, h, *_ in vals if h is not None and (h < 20 or h > 60))
        nb = sum(1 for *_, n, _, _ in vals if n is not None and n > 85)
        lb = sum(1 for *_, l, _ in vals if l is not None and l < 300)
        vb = sum(1 for *_, v in vals if v is not None and v > 2.5)
        score = max(0, 100 - (8 * tb + 5 * hb + 15 * nb + 8 * lb + 12 * vb))
        r = hourly[key]
        assert r.compliance_score == score and 0 <= r.compliance_score <= 100
        assert sum(r.breach_details.values()) == tb + hb + nb + lb + vb
        if tc:
            assert math.isclose(r.avg_temperature_c, sum(tc) / len(tc), rel_tol=1e-9)
