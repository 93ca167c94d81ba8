"""Hand-worked examples of single rules."""

import datetime as dt

from pyspark.sql import functions as F

from plantwatch.functions.parsing import parse_whole_json
from plantwatch.operators import packets, sessions


def test_a_line_must_be_one_json_object(spark):
    lines = {'{"a":1}': True, ' {"a":[{"b":1}]} ': True, '{"a":1} x': False, '{"a":1},{"b":2}': False,
             '{"a":1}] {}': False, '{"a":1}}': False, '{"a":"}] x"}': True, '{"a":': False}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.ok for r in df.select("line", parse_whole_json(F.col("line")).isNotNull().alias("ok")).collect()}
    assert got == lines


def test_empty_metrics_object_misses_fields(spark):
    at = dt.datetime(2025, 1, 6)
    line = '{"deviceId":"d","companyId":"c","timestamp":1,"metrics":%s}'
    df = spark.createDataFrame([("d", "f", at, line % m) for m in ("{}", '{"noise":1}')],
                               "device_id string, factory_id string, received_at timestamp_ntz, line string")
    decoded = packets.decode_lines(df)
    records = packets.bridge_records(decoded, packets.dedupe_similar_packets(packets.ewma_noise_smoothing(decoded)))
    reasons = sorted(r.reject_reason for r in packets.ingest_api_records(records).collect())
    assert reasons == ["MISSING_FIELDS", "MISSING_METRICS"]


def test_insight_cards_name_the_crossed_limit(spark):
    values = spark.createDataFrame([(90.0, 16.0, None, 1000.0, 75.0)],
                                   "noise_score double, temperature_c double, magnetic_ut double, "
                                   "pressure_hpa double, morale double")
    cards = {c.metric: (c.severity, c.limit) for c in sessions.session_insights(values).collect()}
    assert cards == {"noise_score": ("danger", 70.0), "temperature_c": ("warning", 18.0),
                     "pressure_hpa": ("info", None), "morale": ("info", None), "risk": ("danger", 0.3)}
