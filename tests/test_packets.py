"""Device-packet path: result SQL, the forwarding fold, bridge and intake rules."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from plantwatch.operators import packets as pk
from plantwatch.plans import packets as p
from tests.helpers import assert_same, sf_dir

CASES = [
    (p.decode_device_packets, p.DECODE_DEVICE_PACKETS_SQL),
    (p.ewma_noise_smoothing, p.EWMA_NOISE_SMOOTHING_SQL),
    (p.idle_device_sessions, p.IDLE_DEVICE_SESSIONS_SQL),
    (p.dropped_line_counts, p.DROPPED_LINE_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_result_sql(spark, job, sql, folder):
    assert_same(job(spark, sf_dir(folder)), sql, sf_dir(folder))


def _packet_rows():
    # Device lines made up for the test: valid layouts, junk, nan, truncated and status lines.
    base = dt.datetime(2025, 1, 6, 8, 0, 0)
    lines = [
        '{"ts_ms":1,"temp_c":22.0,"pressure_hPa":1000.0,"color":{"c":30000},'
        '"accel":{"x":0.0,"y":0.0,"z":1.0},"mag":{"mag_uT":40.0},"mic_rms":100.0}',
        '{"ts_ms":2,"temp_c":22.1,"pressure_hPa":100.0,"color":{"c":-1},"accel":{"x":0.1},'
        '"mag":{"mag_uT":40.2},"mic_rms":0.2}',
        '{"ts_ms":3,"temp_c":nan,"pressure_hPa":1000.0}',
        '{"ts_ms":4,"temp_c":22.0',
        '{"status":"ready"}',
        '{"err":"sensor"}',
        '',
        'garbage',
        '{"deviceId":"D1","companyId":"","timestamp":5,"metrics":{"temperature":70,'
        '"humidity":40,"airQuality":500,"noise":null,"pressure":0,"vibration":1.0}}',
        '{"deviceId":"D1","companyId":"F1","timestamp":6,"metrics":{"temperature":70,'
        '"humidity":40,"airQuality":500,"noise":60,"lighting":400,"pressure":1010,'
        '"vibration":1.0}}',
    ]
    return [("D1", "F1", base + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]


def test_decode_rules(spark):
    df = spark.createDataFrame(_packet_rows(),
                               "device_id string, factory_id string, received_at timestamp_ntz, line string")
    rows = {r.received_at.second: r for r in pk.decode_device_packets(df).collect()}
    assert sorted(rows) == [0, 1, 8, 9]
    a0, a1 = rows[0], rows[1]
    assert a0.layout == "A" and a0.temperature_f == pytest.approx(71.6)
    assert a0.light_lux == pytest.approx(228.9) and a0.co2_ppm == 951.0
    assert a1.co2_ppm == 450.0  # quiet microphone
    assert a1.pressure_hpa == pytest.approx(1000.0)  # kPa value times ten
    assert a1.light_lux == pytest.approx(114.4)  # missing clear channel means 15000
    assert a1.vibration_ms2 == pytest.approx(0.1)
    reasons = {r.drop_reason: r["count"] for r in pk.dropped_line_counts(df).collect()}
    assert reasons == {"malformed_json": 2, "status_line": 1, "error_line": 1, "empty": 1,
                       "not_json": 1}


def test_ingest_reasons(spark):
    df = spark.createDataFrame(_packet_rows(),
                               "device_id string, factory_id string, received_at timestamp_ntz, line string")
    decoded = pk.decode_lines(df)
    records = pk.bridge_records(decoded, pk.dedupe_similar_packets(pk.ewma_noise_smoothing(decoded)))
    out = {(r.reject_reason, r.pressure_kpa) for r in pk.ingest_api_records(records).collect()}
    assert ("MISSING_FIELDS", None) in out  # empty company id
    assert (None, 101.0) in out


def _sequential_fold(pdf):
    return pk.forward_packets(pdf)


def test_forwarding_equals_sequential_fold(spark):
    smoothed = pk.ewma_noise_smoothing(pk.decode_lines(
        spark.read.parquet(sf_dir("sf0.01") + "/device_packets.parquet")))
    got = pk.dedupe_similar_packets(smoothed).toPandas()
    src = smoothed.select(*pk.FORWARD_COLUMNS, "line").toPandas()
    want = pd.concat([_sequential_fold(g) for _, g in src.groupby("device_id")])
    key = ["device_id", "received_at", "temperature_f"]
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(g[key], w[key], check_dtype=False)
    for _, dev in g.groupby("device_id"):
        gaps = dev["received_at"].diff().dropna()
        assert (gaps >= pd.Timedelta(seconds=2)).all()


def test_forward_fold_rules():
    t0 = pd.Timestamp("2025-01-06 08:00:00")
    rows = []
    for i, (dt_ms, temp) in enumerate([(0, 20.0), (500, 30.0), (2000, 20.5), (4100, 25.0),
                                       (6200, 25.5)]):
        rows.append({"device_id": "D", "factory_id": "F", "received_at": t0 + pd.Timedelta(milliseconds=dt_ms),
                     "temperature_f": temp, "humidity_pct": 40.0, "co2_ppm": 450.0,
                     "noise_dba": 50.0, "light_lux": 100.0, "pressure_hpa": 1000.0,
                     "vibration_ms2": None, "magnetic_ut": None, "line": str(i)})
    out = pk.forward_packets(pd.DataFrame(rows))
    # 500 ms is throttled; 2000 ms passes the throttle but is similar; 4100 ms differs;
    # 6200 ms passes the throttle and is similar to 4100 ms.
    assert list(out["temperature_f"]) == [20.0, 25.0]


def test_ewma_carries_across_days(spark):
    rows = [("D", "F", dt.datetime(2025, 1, 6, 23, 59, 50) + dt.timedelta(seconds=4 * i), "A",
             None, None, None, 300.0 + 50 * i, None, None, None, None) for i in range(8)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in [
        ("device_id", "string"), ("factory_id", "string"), ("received_at", "timestamp_ntz"),
        ("layout", "string"), ("temperature_f", "double"), ("humidity_pct", "double"),
        ("co2_ppm", "double"), ("mic_rms", "double"), ("light_lux", "double"),
        ("pressure_hpa", "double"), ("vibration_ms2", "double"), ("magnetic_ut", "double")]))
    df = df.withColumn("line", F.col("received_at").cast("string"))
    got = [r.noise_dba for r in pk.ewma_noise_smoothing(df).orderBy("received_at").collect()]
    s, want = 45.0, []
    for i in range(8):
        r = 300.0 + 50 * i
        raw = 50 + (r - 250) / 250 * 15 if r <= 500 else 65 + (r - 500) / 300 * 10
        s = 0.4 * raw + 0.6 * s
        want.append(int(s * 10 + 0.5) / 10)
    assert got == want


def test_idle_sessions_merge_across_midnight(spark):
    base = dt.datetime(2025, 1, 6, 23, 59, 50)
    times = [0, 15, 44, 74, 75]  # seconds after base: 15 s gap crosses midnight
    df = spark.createDataFrame([("D", "F", base + dt.timedelta(seconds=s), "x") for s in times],
                               "device_id string, factory_id string, received_at timestamp_ntz, line string")
    got = sorted((r.session_start, r.packets) for r in pk.idle_device_sessions(df).collect())
    assert got == [(base, 3), (base + dt.timedelta(seconds=74), 2)]


def test_each_line_is_parsed_once(spark):
    df = spark.createDataFrame(_packet_rows(),
                               "device_id string, factory_id string, received_at timestamp_ntz, line string")
    plan = pk.decode_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    # Strict parsing names the parser three times; more means that fields parse the line again.
    assert 1 <= plan.count("parseJson") <= 3


def test_each_number_is_read_once(spark):
    df = spark.createDataFrame(_packet_rows(),
                               "device_id string, factory_id string, received_at timestamp_ntz, line string")
    plan = pk.decode_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    # Once for its type and once for its value.
    assert plan.count("$.mic_rms") == plan.count("$.pressure_hPa") == 2


def test_fields_of_a_line_are_read_in_a_function_of_their_own(spark):
    df = spark.createDataFrame(_packet_rows(),
                               "device_id string, factory_id string, received_at timestamp_ntz, line string")
    plan = pk.decode_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    in_place = [part for part in plan.splitlines() if "$.mic_rms" in part and "lambdafunction" not in part]
    assert "$.mic_rms" in plan and not in_place
    assert plan.count("parseJson") == 2  # the line, and once more as a field if it could close an array


def test_plain_lines_are_read_in_one_cast(spark):
    # Made up for the test: the same fields as numbers, as texts and as truth values, close together and spaced out.
    fields = ({"temp_c": 22.5, "mic_rms": 300.5, "accel": {"x": 3, "y": 4.0}, "mag": {"mag_uT": 40.04}, "color": None},
              {"temp_c": 22.5, "mic_rms": "300.5", "accel": {"x": "3", "y": 4.0}, "mag": {"mag_uT": True}, "color": 7})
    lines = [json.dumps({**f, "ts_ms": 1}, separators=s) for f in fields for s in ((",", ":"), (", ", ": "), (",", ":\t"))]
    df = spark.createDataFrame([("D", "F", dt.datetime(2025, 1, 6, 0, 0, i), line) for i, line in enumerate(lines)],
                               "device_id string, factory_id string, received_at timestamp_ntz, line string")
    got = [(r.mic_rms, r.vibration_ms2, r.magnetic_ut, r.light_lux)
           for r in pk.decode_device_packets(df).orderBy("received_at").collect()]
    assert got == [(300.5, 5.0, 40.0, 114.4)] * 3 + [(None, 4.0, None, 114.4)] * 3
    plan = pk.decode_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("explode(transform(") == 1


def test_packets_are_compared_by_plain_values():
    sent = [72.0, 40.0, 50.0, 100.0, 1000.0, None, 40.0]
    assert pk._similar([73.0, 42.0, 48.0, 120.0, 995.0, 0.1, 45.0], sent)
    assert not pk._similar([73.1, 40.0, 50.0, 100.0, 1000.0, None, 40.0], sent)
    assert not pk._similar([72.0, 40.0, 50.0, 100.0, 1000.0, None, None], sent)  # one has no magnetic field
    assert pk._similar([*sent[:-1], None], [*sent[:-1], None])
