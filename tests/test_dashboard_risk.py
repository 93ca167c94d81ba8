"""Live dashboard risk: as-of morale and the risk rule, recomputed by brute force."""

from plantwatch.operators import packets as pk, text
from plantwatch.sources import read_table
from tests.helpers import sf_dir


def _noise_score(d):
    d = 50.0 if d is None else d
    d = min(95.0, max(45.0, d))
    g = 22 + (d - 45) / 25 * 36 if d <= 70 else 58 + (d - 70) / 25 * 42
    return int(g + 0.5) if g >= 0 else -int(-g + 0.5)


def _risk(m, t, mag, p, ns):
    r = 0.15 if m < 60 else (0.05 if m < 75 else 0.0)
    if t is not None:
        r += 0.1 if (t < 68 or t > 76) else 0.0
        r += 0.15 if (t < 65 or t > 80) else 0.0
    if mag is not None:
        r += (0.1 if mag > 80 else 0.0) + (0.1 if mag > 120 else 0.0)
    if p is not None:
        r += 0.05 if (p < 990 or p > 1030) else 0.0
    r += (ns - 70) / 300 if ns > 70 else 0.0
    r += 0.1 if ns > 85 else 0.0
    return max(0.0, min(1.0, r))


def test_dashboard_risk_brute_force(spark):
    src = sf_dir("sf0.01")
    decoded = pk.decode_lines(read_table(spark, src, "device_packets"))
    records = pk.bridge_records(decoded, pk.dedupe_similar_packets(pk.ewma_noise_smoothing(decoded)))
    records = records.cache()
    morale = text.worker_morale(text.moderate_text_reports(read_table(spark, src, "text_reports")))
    m_rows = sorted((r.factory_id, r.submitted_at, r.report_id, r.morale) for r in morale.collect()
                    if r.factory_id is not None)
    got = sorted((r.device_id, r.record_time, r.morale, r.noise_score, round(r.risk, 9))
                 for r in pk.dashboard_live_risk(records, morale).collect())
    want = []
    for r in records.collect():
        cands = [x for x in m_rows if x[0] == r.factory_id and x[1] <= r.record_time]
        m = max(cands)[3] if cands else 75.0
        ns = _noise_score(r.noise_dba)
        want.append((r.device_id, r.record_time, m, ns,
                     round(_risk(m, r.temperature_f, r.magnetic_ut, r.pressure_hpa, ns), 9)))
    assert got == sorted(want)
