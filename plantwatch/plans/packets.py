"""Jobs of the device-packet path: decode, smooth, forward, post, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.operators import feed, packets as pk, quality, text
from plantwatch.plans.defaults import AS_OF
from plantwatch.plans.model import fitted_online_model
from plantwatch.session import materialize, scratch_path
from plantwatch.sources import read_table


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines as typed rows, stored because several steps read them."""
    return materialize(pk.decode_lines(read_table(spark, data_dir, "device_packets")), "decoded-packets")


def _smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    return pk.ewma_noise_smoothing(_decoded(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = _decoded(spark, data_dir)
    forwarded = pk.dedupe_similar_packets(pk.ewma_noise_smoothing(decoded))
    return pk.bridge_records(decoded, forwarded)


def decode_device_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed metric rows of the kept serial lines (both layouts)."""
    return pk.decode_device_packets(read_table(spark, data_dir, "device_packets"))


def dropped_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial lines dropped by the decoder, counted by reason."""
    return pk.dropped_line_counts(read_table(spark, data_dir, "device_packets"))


def ewma_noise_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed microphone noise level per device."""
    return _smoothed(spark, data_dir).select("device_id", "received_at", "mic_rms", "raw_dba",
                                             "noise_dba")


def dedupe_similar_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device packets the bridge forwards after the throttle and similarity drop."""
    return pk.dedupe_similar_packets(_smoothed(spark, data_dir))


def bridge_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API records the bridge posts, from both packet layouts."""
    return pk.bridge_packets(_records(spark, data_dir))


def ingest_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """API records validated into raw-reading rows, rejects with a reason."""
    return pk.ingest_api_records(_records(spark, data_dir))


def score_device_feed(spark: SparkSession, data_dir: str, store: str | None = None, delivery: str = "landed") -> DataFrame:
    """Whole intake of the device feed: each accepted record with its model risk and instant reward.
    Readings, rejects, scores and payouts are appended to ``store``, a fresh one by default;
    deliveries that it has already are not taken again."""
    return feed.take_delivery(_records(spark, data_dir), read_table(spark, data_dir, "factories"),
                              fitted_online_model(spark, data_dir), store or scratch_path(spark, "device-feed"), delivery)


def trace_readings_to_risk(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Stored and newly ingested readings followed to the risk level of their factory and day.
    One PASS/FAIL row per stage is written to ``report``, a fresh folder by default."""
    ingested = pk.ingest_api_records(_records(spark, data_dir)).filter("reject_reason is null").drop("device_id", "reject_reason")
    trace, stages = quality.trace_readings_to_risk(
        read_table(spark, data_dir, "sensor_readings"),
        ingested.withColumn("ingestion_timestamp", F.col("reading_timestamp")), AS_OF)
    stages.write.parquet(report or scratch_path(spark, "trace-report"))
    return trace


def idle_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device sessions separated by 30 seconds of silence."""
    return pk.idle_device_sessions(read_table(spark, data_dir, "device_packets"))


def dashboard_live_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live dashboard risk per bridge record from morale and environment."""
    morale = text.worker_morale(text.moderate_text_reports(
        read_table(spark, data_dir, "text_reports")))
    return pk.dashboard_live_risk(_records(spark, data_dir), morale)


# ---------------------------------------------------------------- result SQL

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _n(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IN {_NUM} THEN CAST(json_extract(j, '{path}') AS DOUBLE) END"


_P = f"(CASE WHEN coalesce({_n('$.pressure_hPa')}, 101.325) < 200 THEN coalesce({_n('$.pressure_hPa')}, 101.325) * 10 ELSE coalesce({_n('$.pressure_hPa')}, 101.325) END)"
_T = _n("$.temp_c")
_MIC = _n("$.mic_rms")
_CLR = _n("$.color.c")

_DECODED_BODY = f"""
SELECT device_id, factory_id, received_at, line,
  CASE WHEN is_a THEN 'A' ELSE 'B' END AS layout,
  CASE WHEN is_a THEN {_T} * 9 / 5 + 32 ELSE {_n('$.metrics.temperature')} END AS temperature_f,
  CASE WHEN is_a THEN floor(greatest(10.0, least(90.0, 100 * exp(17.625 * 12 / (243.04 + 12))
        / exp(17.625 * {_T} / (243.04 + {_T})) * {_P} / 1013.25)) * 10 + 0.5) / 10
       ELSE {_n('$.metrics.humidity')} END AS humidity_pct,
  CASE WHEN is_a THEN (CASE WHEN {_MIC} IS NULL OR {_MIC} < 0.5 THEN 450.0
        ELSE floor(greatest(400.0, least(1200.0, 450 + 250 * log10({_MIC} + 1))) + 0.5) END)
       ELSE {_n('$.metrics.airQuality')} END AS co2_ppm,
  CASE WHEN is_a THEN {_MIC} END AS mic_rms,
  CASE WHEN is_a THEN greatest(0.0, least(500.0, floor((CASE WHEN {_CLR} >= 0 THEN {_CLR}
        ELSE 15000.0 END) / 65535 * 500 * 10 + 0.5) / 10))
       ELSE {_n('$.metrics.lighting')} END AS light_lux,
  CASE WHEN is_a THEN {_P} ELSE {_n('$.metrics.pressure')} END AS pressure_hpa,
  CASE WHEN is_a THEN sqrt(coalesce({_n('$.accel.x')}, 0) ^ 2 + coalesce({_n('$.accel.y')}, 0) ^ 2
        + coalesce({_n('$.accel.z')}, 0) ^ 2)
       ELSE {_n('$.metrics.vibration')} END AS vibration_ms2,
  CASE WHEN is_a THEN floor({_n('$.mag.mag_uT')} * 10 + 0.5) / 10
       ELSE {_n('$.metrics.magnetic_uT')} END AS magnetic_ut
FROM (
  SELECT *, json_type(j, '$.temp_c') IN {_NUM}
              AND (json_exists(j, '$.ts_ms') OR json_exists(j, '$.accel')) AS is_a,
            json_exists(j, '$.metrics') AND json_exists(j, '$.deviceId')
              AND json_exists(j, '$.companyId') AS is_b
  FROM (SELECT *, CASE WHEN starts_with(t, '{{') AND NOT contains(t, '"err"')
                        AND NOT contains(t, '"status"') AND json_valid(t)
                        AND NOT regexp_matches(t, '[:\\[,]\\s*-?(nan|inf|infinity)\\s*[,}}\\]]', 'i')
                       THEN CAST(t AS JSON) END AS j
        FROM (SELECT *, trim(line) AS t FROM device_packets) l) p
  WHERE j IS NOT NULL) k
WHERE is_a OR is_b
"""

DECODE_DEVICE_PACKETS_SQL = f"""
SELECT device_id, factory_id, received_at, layout, temperature_f, humidity_pct, co2_ppm, mic_rms,
       light_lux, pressure_hpa, vibration_ms2, magnetic_ut
FROM ({_DECODED_BODY}) d
"""

EWMA_NOISE_SMOOTHING_SQL = f"""
WITH RECURSIVE r AS (
  SELECT device_id, received_at, mic_rms,
         CASE WHEN coalesce(mic_rms, 0) <= 180 THEN 45.0
              WHEN coalesce(mic_rms, 0) <= 250 THEN 45 + (coalesce(mic_rms, 0) - 180) / 70 * 5
              WHEN coalesce(mic_rms, 0) <= 500 THEN 50 + (coalesce(mic_rms, 0) - 250) / 250 * 15
              WHEN coalesce(mic_rms, 0) <= 800 THEN 65 + (coalesce(mic_rms, 0) - 500) / 300 * 10
              ELSE least(95.0, 75 + 12 * log10(coalesce(mic_rms, 0) - 800 + 1)) END AS raw_dba,
         row_number() OVER (PARTITION BY device_id ORDER BY received_at, line) AS rn
  FROM ({_DECODED_BODY}) d WHERE layout = 'A'),
s AS (
  SELECT device_id, rn, 0.4 * raw_dba + 0.6 * 45.0 AS v FROM r WHERE rn = 1
  UNION ALL
  SELECT r.device_id, r.rn, 0.4 * r.raw_dba + 0.6 * s.v
  FROM s JOIN r ON r.device_id = s.device_id AND r.rn = s.rn + 1)
SELECT r.device_id, r.received_at, r.mic_rms, r.raw_dba, floor(s.v * 10 + 0.5) / 10 AS noise_dba
FROM r JOIN s ON r.device_id = s.device_id AND r.rn = s.rn
"""

IDLE_DEVICE_SESSIONS_SQL = """
SELECT device_id, min(received_at) AS session_start, max(received_at) AS last_packet,
       max(received_at) + INTERVAL 30 SECOND AS session_end, count(*) AS packets
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR received_at - prev >= INTERVAL 30 SECOND
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_id ORDER BY received_at
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT *, lag(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS prev
            FROM device_packets) a) b
GROUP BY device_id, sid
"""

DROPPED_LINE_COUNTS_SQL = """
SELECT drop_reason, count(*) AS count FROM (
  SELECT CASE WHEN t = '' THEN 'empty'
              WHEN NOT starts_with(t, '{') THEN 'not_json'
              WHEN contains(t, '"err"') THEN 'error_line'
              WHEN contains(t, '"status"') THEN 'status_line'
              WHEN NOT json_valid(t)
                   OR regexp_matches(t, '[:\\[,]\\s*-?(nan|inf|infinity)\\s*[,}\\]]', 'i')
                THEN 'malformed_json'
              WHEN (json_type(t, '$.temp_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND (json_exists(t, '$.ts_ms') OR json_exists(t, '$.accel')))
                   OR (json_exists(t, '$.metrics') AND json_exists(t, '$.deviceId')
                       AND json_exists(t, '$.companyId')) THEN NULL
              ELSE 'unknown_layout' END AS drop_reason
  FROM (SELECT trim(line) AS t FROM device_packets) l) r
WHERE drop_reason IS NOT NULL
GROUP BY 1
"""
