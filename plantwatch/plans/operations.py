"""Jobs for rewards, alerts, risk views, governance, quality checks, registry and
semi-structured views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import alerts, governance, quality, registry, rewards, risk, semi
from plantwatch.plans.compliance import (
    CLEAN_READINGS_SQL, _DAILY_BODY, _HOURLY_BODY, load_clean, load_daily, load_hourly,
)
from plantwatch.plans.defaults import AS_OF, MIDSPAN, REPORT_FACTORY, ts_sql
from plantwatch.plans.sqlparts import round_half_up_sql, with_ctes
from plantwatch.session import materialize, scratch_path
from plantwatch.sources import read_table
from plantwatch.sources.commits import append_together, read_committed

ANALYST_ROLE = "ANALYST"
ANALYST_USER = "analyst_1"
# Region assignments of analysts: (user, region).
REGION_ASSIGNMENTS = [("analyst_1", "West Shelf"), ("analyst_1", "East Arc"),
                      ("analyst_2", "North Merid")]
COMPARE_MINUTES = 30
RECENT_N = 10


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rewards.rewards_with_cooldown(read_table(spark, data_dir, "risk_scores"),
                                         read_table(spark, data_dir, "factories"))


def daily_reward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending payouts for factory-days whose average score reaches a reward tier."""
    return rewards.daily_reward_evaluation(load_daily(spark, data_dir))


def rewards_with_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instant reward decision per posted model score (safe, registered, outside the one-hour cooldown)."""
    return _decisions(spark, data_dir)


def reward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per factory, sum, count and last time of granted instant rewards."""
    return rewards.reward_totals(_decisions(spark, data_dir))


def instant_reward_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granted instant rewards as payout records (type SOL, status CONFIRMED, week label)."""
    return rewards.payout_records(_decisions(spark, data_dir))


def qualifying_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active factories whose latest safety score qualifies for a reward at the check time."""
    return rewards.qualifying_companies(read_table(spark, data_dir, "factories"),
                                        read_table(spark, data_dir, "risk_scores"),
                                        _decisions(spark, data_dir), AS_OF)


def reward_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward display values per posted score: safety score, band, hourly to monthly amounts."""
    return rewards.reward_projection(read_table(spark, data_dir, "risk_scores"))


def critical_hour_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRITICAL hourly facts from ten minutes before the check time onward."""
    return alerts.critical_hour_alerts(load_hourly(spark, data_dir), MIDSPAN)


def noise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings above 90 dBA from ten minutes before the check time onward."""
    return alerts.noise_alerts(load_clean(spark, data_dir), MIDSPAN)


def offline_node_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sensor nodes silent for over 30 minutes before the check time, never-seen ones included."""
    return alerts.offline_node_alerts(read_table(spark, data_dir, "sensor_nodes"),
                                      load_clean(spark, data_dir), MIDSPAN)


def fallback_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based risk and confidence per cleaned reading, for when no model score is available."""
    return risk.fallback_risk_scores(load_clean(spark, data_dir))


def readings_with_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned reading with the model score posted for its factory, node and time."""
    return risk.readings_with_risk(load_clean(spark, data_dir),
                                   read_table(spark, data_dir, "risk_scores"))


def latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest reading of every node with its risk score and safe flag."""
    return risk.latest_per_device(readings_with_risk(spark, data_dir), AS_OF)


def risk_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per factory score summary with sketch-based median and 95th percentile."""
    return risk.risk_score_quantiles(read_table(spark, data_dir, "risk_scores"))


def reading_health_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Celsius, heat index, permissible noise hours and PM2.5 index per cleaned reading."""
    return risk.reading_health_indices(load_clean(spark, data_dir))


def masked_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payouts as an analyst sees them: pseudonymous factory ids, amounts hidden."""
    return governance.masked_payouts(daily_reward_evaluation(spark, data_dir), ANALYST_ROLE)


def payout_ledger(spark: SparkSession, data_dir: str, role: str = "AUDITOR", store: str | None = None) -> DataFrame:
    """Daily and instant reward payouts in one table, as a role may see it, transaction ids masked.
    The payouts are appended unmasked to the ledger in ``store`` (a fresh one by default), each
    once however often the job runs."""
    store = store or scratch_path(spark, "payout-ledger")
    new = materialize(rewards.payouts(daily_reward_evaluation(spark, data_dir), _decisions(spark, data_dir)), "payouts")
    append_together(spark, store, {"payouts": (new, ["payout_key"])})
    return governance.payout_ledger(read_committed(spark, store, "payouts"), role)


def row_access_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts an analyst may read: only factories in the analyst's assigned regions."""
    assignments = spark.createDataFrame(REGION_ASSIGNMENTS, "user string, region string")
    return governance.row_access_by_region(load_daily(spark, data_dir),
                                           read_table(spark, data_dir, "factories"),
                                           ANALYST_ROLE, ANALYST_USER, assignments)


def compare_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-hour means of five metrics for the report factory, now and as recorded 30 minutes earlier."""
    return governance.compare_points(load_clean(spark, data_dir), REPORT_FACTORY, MIDSPAN,
                                     COMPARE_MINUTES)


def publish_compliance_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """A canonical JSON report and its SHA-256 hash per factory-day."""
    return governance.publish_compliance_reports(load_daily(spark, data_dir), AS_OF)


def verify_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public view of published reports with country, region and a recomputed hash check."""
    return governance.verify_published_reports(publish_compliance_reports(spark, data_dir),
                                               read_table(spark, data_dir, "factories"))


def run_audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit record of a processing run: cleaned rows recorded in the ten minutes before it."""
    return governance.run_audit_record(load_clean(spark, data_dir), MIDSPAN)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS/FAIL rows of the pipeline's self-checks on cleaned rows and facts."""
    clean = load_clean(spark, data_dir)
    hourly = load_hourly(spark, data_dir)
    return quality.data_quality_report(read_table(spark, data_dir, "sensor_readings"), clean,
                                       hourly, load_daily(spark, data_dir))


COUNTED_TABLES = ("sensor_readings", "risk_scores", "text_reports", "incidents",
                  "device_packets")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row count of each landed table."""
    return quality.table_row_counts({t: read_table(spark, data_dir, t) for t in COUNTED_TABLES})


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently landed raw readings."""
    return quality.recent_rows(read_table(spark, data_dir, "sensor_readings"), RECENT_N)


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields read back out of each raw reading's stored API payload."""
    return semi.payload_fields(read_table(spark, data_dir, "sensor_readings"))


def factory_metadata_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factory metadata as key/value rows, factories without metadata kept."""
    return semi.factory_metadata_flat(read_table(spark, data_dir, "factories"))


def sensor_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sensor node and sensor type it carries."""
    return semi.sensor_capabilities(read_table(spark, data_dir, "sensor_nodes"))


def upsert_node_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node registry with last_seen refreshed from readings and unknown nodes added."""
    return registry.upsert_node_last_seen(read_table(spark, data_dir, "sensor_nodes"),
                                          load_clean(spark, data_dir), AS_OF)


# ---------------------------------------------------------------- result SQL

_CLEAN = ("clean_readings", CLEAN_READINGS_SQL)
_HOURLY = ("hourly_compliance", _HOURLY_BODY)
_DAILY = ("daily_compliance", _DAILY_BODY)

_REWARDS_BODY = """
SELECT factory_id, compliance_date, CAST(compliance_date + INTERVAL 1 DAY AS DATE) AS payout_date,
       CASE WHEN avg_compliance_score >= 95 THEN 'CERTIFICATION'
            WHEN avg_compliance_score >= 85 THEN 'INSURANCE_DISCOUNT' ELSE 'STABLECOIN' END
         AS reward_type,
       CASE WHEN avg_compliance_score >= 95 THEN 500.0
            WHEN avg_compliance_score >= 85 THEN 200.0 ELSE 100.0 END AS reward_amount_usd,
       strftime(compliance_date, '%G-W%V') AS compliance_period, avg_compliance_score,
       'PENDING' AS payout_status, risk_level, total_breaches
FROM daily_compliance WHERE avg_compliance_score >= 75
"""

DAILY_REWARD_EVALUATION_SQL = with_ctes(_CLEAN, _HOURLY, _DAILY, body=_REWARDS_BODY)

_COOLDOWN_CTES = (
    ("cand", """SELECT score_id, factory_id, created_at,
                row_number() OVER (PARTITION BY factory_id ORDER BY created_at, score_id) AS rn
                FROM risk_scores
                WHERE risk_score < 0.3 AND factory_id IN (SELECT factory_id FROM factories)"""),
    ("nxt", """SELECT a.factory_id, a.rn, min(b.rn) AS next_rn
               FROM cand a LEFT JOIN cand b ON a.factory_id = b.factory_id
                 AND b.created_at > a.created_at + INTERVAL 1 HOUR
               GROUP BY 1, 2"""),
    ("grants", """SELECT factory_id, rn FROM nxt WHERE rn = 1
                  UNION ALL
                  SELECT n.factory_id, n.rn FROM grants g
                  JOIN nxt p ON p.factory_id = g.factory_id AND p.rn = g.rn
                  JOIN nxt n ON n.factory_id = p.factory_id AND n.rn = p.next_rn"""),
    ("granted", """SELECT c.score_id FROM grants g JOIN cand c
                   ON c.factory_id = g.factory_id AND c.rn = g.rn"""),
    ("decisions", """SELECT s.score_id, s.factory_id, s.created_at, s.risk_score,
        coalesce(s.risk_score < 0.3, false) AS is_safe,
        s.score_id IN (SELECT score_id FROM granted) AS granted,
        CASE WHEN NOT coalesce(s.risk_score < 0.3, false) THEN 'RISK_TOO_HIGH'
             WHEN s.factory_id IS NULL
                  OR s.factory_id NOT IN (SELECT factory_id FROM factories)
               THEN 'COMPANY_NOT_FOUND'
             WHEN s.score_id NOT IN (SELECT score_id FROM granted) THEN 'COOLDOWN' END AS reason,
        CASE WHEN s.score_id IN (SELECT score_id FROM granted)
             THEN greatest(0.1, least(0.2, 0.1 + (0.3 - s.risk_score) * 0.1)) ELSE 0.0 END
          AS reward_amount
        FROM risk_scores s"""),
)

REWARDS_WITH_COOLDOWN_SQL = with_ctes(*_COOLDOWN_CTES, body="""
SELECT score_id, factory_id, created_at, risk_score, is_safe, granted, reason, reward_amount,
       CAST(floor(reward_amount * 1000000000) AS BIGINT) AS lamports
FROM decisions""", recursive=True)

REWARD_TOTALS_SQL = with_ctes(*_COOLDOWN_CTES, body="""
SELECT factory_id, sum(reward_amount) AS total_reward, count(*) AS rewards_granted,
       CAST(sum(floor(reward_amount * 1000000000)) AS BIGINT) AS total_lamports,
       max(created_at) AS last_reward_at
FROM decisions WHERE granted GROUP BY 1""", recursive=True)

QUALIFYING_COMPANIES_SQL = with_ctes(*_COOLDOWN_CTES, (
    "latest", f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY factory_id
                 ORDER BY created_at DESC, score_id DESC) AS r FROM risk_scores
                 WHERE risk_score IS NOT NULL AND created_at <= {ts_sql(AS_OF)}) x WHERE r = 1"""),
    ("lg", f"""SELECT factory_id, max(created_at) AS last_reward_at FROM decisions
               WHERE granted AND created_at <= {ts_sql(AS_OF)} GROUP BY 1"""),
    ("q", f"""SELECT f.factory_id, l.created_at AS latest_score_at,
              CAST({round_half_up_sql('(1 - l.risk_score) * 100', 0)} AS INTEGER) AS safety_score,
              g.last_reward_at
              FROM factories f JOIN latest l ON f.factory_id = l.factory_id
              LEFT JOIN lg g ON f.factory_id = g.factory_id WHERE f.is_active"""),
    body=f"""
SELECT factory_id, latest_score_at, safety_score, last_reward_at,
       safety_score >= 80 AND (last_reward_at IS NULL
         OR last_reward_at <= {ts_sql(AS_OF)} - INTERVAL 1 HOUR) AS eligible,
       CASE WHEN safety_score >= 80 AND (last_reward_at IS NULL
         OR last_reward_at <= {ts_sql(AS_OF)} - INTERVAL 1 HOUR)
            THEN least(0.2, 0.1 + 0.1 * (safety_score - 80) / 20) ELSE 0.0 END AS reward_amount
FROM q""", recursive=True)

REWARD_PROJECTION_SQL = f"""
SELECT score_id, safety_score,
       CASE WHEN safety_score >= 80 THEN 'good' WHEN safety_score >= 60 THEN 'fair'
            ELSE 'poor' END AS band,
       reward_hour, reward_hour * 24 AS reward_day, reward_hour * 24 * 7 AS reward_week,
       reward_hour * 24 * 30 AS reward_month,
       CAST(floor(reward_hour * 1000000000) AS BIGINT) AS lamports
FROM (SELECT score_id,
             CAST({round_half_up_sql('(1 - risk_score) * 100', 0)} AS INTEGER) AS safety_score,
             CASE WHEN risk_score >= 0.3 THEN 0.0
                  ELSE greatest(0.1, least(0.2, 0.1 + (0.3 - risk_score) * 0.1)) END
               AS reward_hour
      FROM risk_scores WHERE risk_score IS NOT NULL) x
"""

CRITICAL_HOUR_ALERTS_SQL = with_ctes(_CLEAN, _HOURLY, body=f"""
SELECT factory_id, sensor_node_id, hour_timestamp, compliance_score FROM hourly_compliance
WHERE risk_level = 'CRITICAL' AND hour_timestamp >= {ts_sql(MIDSPAN)} - INTERVAL 10 MINUTE""")

NOISE_ALERTS_SQL = with_ctes(_CLEAN, body=f"""
SELECT reading_id, factory_id, sensor_node_id, reading_timestamp, noise_dba FROM clean_readings
WHERE noise_dba > 90 AND reading_timestamp >= {ts_sql(MIDSPAN)} - INTERVAL 10 MINUTE""")

OFFLINE_NODE_ALERTS_SQL = with_ctes(_CLEAN, ("seen", f"""
SELECT sensor_node_id, max(reading_timestamp) AS last_seen FROM clean_readings
WHERE reading_timestamp <= {ts_sql(MIDSPAN)} GROUP BY 1"""), body=f"""
SELECT n.sensor_node_id, n.factory_id, s.last_seen, s.last_seen IS NULL AS never_seen
FROM sensor_nodes n LEFT JOIN seen s ON n.sensor_node_id = s.sensor_node_id
WHERE n.is_active AND (s.last_seen IS NULL
                       OR s.last_seen < {ts_sql(MIDSPAN)} - INTERVAL 30 MINUTE)""")

FALLBACK_RISK_SCORES_SQL = with_ctes(_CLEAN, ("r", f"""
SELECT reading_id, factory_id, sensor_node_id, reading_timestamp,
  {round_half_up_sql('''greatest(0.0, least(1.0,
      CASE WHEN temperature_f < 68 OR temperature_f > 76 THEN 0.1 ELSE 0 END
    + CASE WHEN temperature_f < 65 OR temperature_f > 80 THEN 0.15 ELSE 0 END
    + CASE WHEN humidity_pct < 20 OR humidity_pct > 60 THEN 0.1 ELSE 0 END
    + CASE WHEN co2_ppm > 1000 THEN least(0.3, (co2_ppm - 1000) / 10000) ELSE 0 END
    + CASE WHEN noise_dba > 85 THEN (noise_dba - 85) / 500 ELSE 0 END
    + CASE WHEN light_lux < 300 THEN (300 - light_lux) / 3000 ELSE 0 END))''', 4)} AS risk_score
FROM clean_readings"""), body=f"""
SELECT reading_id, factory_id, sensor_node_id, reading_timestamp, risk_score,
       {round_half_up_sql('1 - 0.3 * risk_score', 4)} AS confidence, risk_score < 0.3 AS is_safe
FROM r""")

_RWR_BODY = """
SELECT c.reading_id, c.factory_id, c.sensor_node_id, c.reading_timestamp, s.score_id,
       s.risk_score, s.confidence, s.risk_score < 0.3 AS is_safe
FROM clean_readings c LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY factory_id, sensor_node_id,
                 score_timestamp ORDER BY created_at DESC, score_id DESC) AS r
                 FROM risk_scores) x WHERE r = 1) s
  ON c.factory_id = s.factory_id AND c.sensor_node_id = s.sensor_node_id
 AND c.reading_timestamp = s.score_timestamp
"""

READINGS_WITH_RISK_SQL = with_ctes(_CLEAN, body=_RWR_BODY)

LATEST_PER_DEVICE_SQL = with_ctes(_CLEAN, ("rwr", _RWR_BODY), body=f"""
SELECT sensor_node_id, factory_id, reading_id, reading_timestamp, risk_score, confidence, is_safe
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_node_id
      ORDER BY reading_timestamp DESC, reading_id DESC) AS r
      FROM rwr WHERE reading_timestamp <= {ts_sql(AS_OF)}) x WHERE r = 1""")

READING_HEALTH_INDICES_SQL = with_ctes(_CLEAN, body="""
SELECT reading_id, temperature_c,
  CASE WHEN temperature_f < 80 THEN temperature_f ELSE
    -42.379 + 2.04901523 * temperature_f + 10.14333127 * humidity_pct
    - 0.22475541 * temperature_f * humidity_pct - 0.00683783 * temperature_f * temperature_f
    - 0.05481717 * humidity_pct * humidity_pct
    + 0.00122874 * temperature_f * temperature_f * humidity_pct
    + 0.00085282 * temperature_f * humidity_pct * humidity_pct
    - 0.00000199 * temperature_f * temperature_f * humidity_pct * humidity_pct END AS heat_index,
  CASE WHEN noise_dba < 85 THEN NULL WHEN noise_dba >= 115 THEN 0.25
       ELSE 8.0 / pow(2.0, (noise_dba - 90) / 5) END AS max_noise_hours,
  CASE WHEN pm25_mg_m3 IS NULL OR pm25_mg_m3 < 0 THEN NULL
       WHEN pm25_mg_m3 <= 0.0121 THEN 0 + 50 * (pm25_mg_m3 - 0) / 0.0121
       WHEN pm25_mg_m3 <= 0.0354 THEN 51 + 49 * (pm25_mg_m3 - 0.0121) / (0.0354 - 0.0121)
       WHEN pm25_mg_m3 <= 0.0554 THEN 101 + 49 * (pm25_mg_m3 - 0.0354) / (0.0554 - 0.0354)
       WHEN pm25_mg_m3 <= 0.1504 THEN 151 + 49 * (pm25_mg_m3 - 0.0554) / (0.1504 - 0.0554)
       WHEN pm25_mg_m3 <= 0.2504 THEN 201 + 99 * (pm25_mg_m3 - 0.1504) / (0.2504 - 0.1504)
       WHEN pm25_mg_m3 <= 0.3504 THEN 301 + 99 * (pm25_mg_m3 - 0.2504) / (0.3504 - 0.2504)
       WHEN pm25_mg_m3 <= 0.5004 THEN 401 + 99 * (pm25_mg_m3 - 0.3504) / (0.5004 - 0.3504)
       ELSE 500 END AS aqi_pm25
FROM clean_readings""")

MASKED_PAYOUTS_SQL = with_ctes(_CLEAN, _HOURLY, _DAILY, ("p", _REWARDS_BODY), body="""
SELECT 'FAC-' || substr(sha256(factory_id), 1, 8) AS factory_id, compliance_date, reward_type,
       CAST(NULL AS DOUBLE) AS reward_amount_usd, compliance_period, payout_status
FROM p""")

_ASSIGN_VALUES = ", ".join(f"('{u}', '{r}')" for u, r in REGION_ASSIGNMENTS)

ROW_ACCESS_BY_REGION_SQL = with_ctes(_CLEAN, _HOURLY, _DAILY, body=f"""
SELECT factory_id, compliance_date, avg_compliance_score, min_compliance_score,
       max_compliance_score, total_breaches, risk_level
FROM daily_compliance d
WHERE factory_id IN (SELECT f.factory_id FROM factories f
                     JOIN (VALUES {_ASSIGN_VALUES}) a(usr, region) ON f.region = a.region
                     WHERE a.usr = '{ANALYST_USER}')""")

_CP_METRICS = [("Temperature (C)", "temperature_c"), ("Humidity (%)", "humidity_pct"),
               ("Light (lux)", "light_lux"), ("Noise (dBA)", "noise_dba"),
               ("Vibration (m/s2)", "vibration_ms2")]
_CP_PAST = MIDSPAN - dt.timedelta(minutes=COMPARE_MINUTES)

COMPARE_POINTS_SQL = with_ctes(_CLEAN, ("rows_", f"""
SELECT * FROM clean_readings WHERE factory_id = '{REPORT_FACTORY}'
  AND reading_timestamp >= {ts_sql(MIDSPAN)} - INTERVAL 1 HOUR"""), ("pts", " UNION ALL ".join(
    f"""SELECT '{name}' AS metric,
        avg(CASE WHEN ingestion_timestamp <= {ts_sql(MIDSPAN)} THEN {col} END) AS current_value,
        avg(CASE WHEN ingestion_timestamp <= {ts_sql(_CP_PAST)} THEN {col} END) AS past_value
        FROM rows_""" for name, col in _CP_METRICS)), body="""
SELECT metric, current_value, past_value,
       CASE WHEN past_value <> 0 THEN (current_value - past_value) / past_value * 100 END
         AS change_pct
FROM pts""")

RUN_AUDIT_RECORD_SQL = with_ctes(_CLEAN, body=f"""
SELECT 'PIPELINE_COMPLETE' AS event_type, 'SYSTEM' AS actor, 'SENSOR_DATA_PIPELINE' AS job_name,
       {ts_sql(MIDSPAN)} AS completed_at,
       count(*) FILTER (WHERE ingestion_timestamp BETWEEN {ts_sql(MIDSPAN)} - INTERVAL 10 MINUTE
                        AND {ts_sql(MIDSPAN)}) AS records_processed,
       'RAW' AS source_schema
FROM clean_readings""")

DATA_QUALITY_REPORT_SQL = with_ctes(_CLEAN, _HOURLY, _DAILY, ("checks", """
SELECT 'clean_duplicate_ids' AS test_name,
       (SELECT count(*) FROM (SELECT reading_id FROM clean_readings GROUP BY 1
                              HAVING count(*) > 1)) AS found, 0 AS expected
UNION ALL SELECT 'hourly_duplicate_keys',
       (SELECT count(*) FROM (SELECT 1 FROM hourly_compliance GROUP BY factory_id,
        sensor_node_id, hour_timestamp HAVING count(*) > 1)), 0
UNION ALL SELECT 'hourly_score_out_of_range',
       (SELECT count(*) FROM hourly_compliance
        WHERE compliance_score < 0 OR compliance_score > 100), 0
UNION ALL SELECT 'daily_breach_mismatch',
       (SELECT count(*) FROM daily_compliance
        WHERE total_breaches <> list_sum(map_values(breach_breakdown))), 0
UNION ALL SELECT 'negative_co2_valid',
       (SELECT count(*) FROM clean_readings WHERE co2_ppm < 0 AND is_valid), 0
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM clean_readings),
       (SELECT count(DISTINCT reading_id) FROM sensor_readings)"""), body="""
SELECT test_name, CAST(found AS BIGINT) AS found, CAST(expected AS BIGINT) AS expected,
       CASE WHEN found = expected THEN 'PASS' ELSE 'FAIL' END AS result
FROM checks""")

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in COUNTED_TABLES)

RECENT_ROWS_SQL = f"""
SELECT reading_id, factory_id, sensor_node_id, reading_timestamp, ingestion_timestamp, source_file
FROM sensor_readings
ORDER BY ingestion_timestamp DESC, reading_id DESC, source_file ASC NULLS FIRST
LIMIT {RECENT_N}"""

SENSOR_CAPABILITIES_SQL = """
SELECT sensor_node_id, factory_id, node_type, unnest(sensors_available) AS sensor_type
FROM sensor_nodes"""

UPSERT_NODE_LAST_SEEN_SQL = with_ctes(_CLEAN, ("seen", f"""
SELECT sensor_node_id, factory_id AS seen_factory, reading_timestamp AS seen FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_node_id
            ORDER BY reading_timestamp DESC, reading_id DESC) AS r
  FROM clean_readings WHERE reading_timestamp <= {ts_sql(AS_OF)}
    AND sensor_node_id IS NOT NULL) x WHERE r = 1"""), body="""
SELECT coalesce(n.sensor_node_id, s.sensor_node_id) AS sensor_node_id,
       CASE WHEN n.sensor_node_id IS NOT NULL THEN n.factory_id ELSE s.seen_factory END
         AS factory_id,
       n.node_type, n.location_zone, n.sensors_available, n.firmware_version, n.installed_date,
       CASE WHEN n.sensor_node_id IS NOT NULL THEN n.is_active ELSE true END AS is_active,
       CASE WHEN n.last_seen IS NULL THEN s.seen WHEN s.seen IS NULL THEN n.last_seen
            ELSE greatest(n.last_seen, s.seen) END AS last_seen
FROM sensor_nodes n FULL OUTER JOIN seen s ON n.sensor_node_id = s.sensor_node_id""")

INSTANT_REWARD_PAYOUTS_SQL = with_ctes(*_COOLDOWN_CTES, body="""
SELECT factory_id, score_id, created_at, 'SOL' AS reward_type, reward_amount,
       'CONFIRMED' AS payout_status, (1 - risk_score) * 100 AS compliance_score,
       strftime(CAST(created_at AS DATE), '%G-W%V') AS compliance_period
FROM decisions WHERE granted""", recursive=True)

PAYOUT_LEDGER_SQL = with_ctes(_CLEAN, _HOURLY, _DAILY, ("daily_payouts", _REWARDS_BODY), *_COOLDOWN_CTES, (
    "transactions", "SELECT *, sha256(CAST(score_id AS VARCHAR)) AS id FROM decisions WHERE granted"), body="""
SELECT factory_id, payout_date, reward_type, round(reward_amount_usd) AS reward_amount_usd,
       CAST(NULL AS VARCHAR) AS transaction_id, compliance_period, avg_compliance_score, payout_status
FROM daily_payouts
UNION ALL
SELECT factory_id, CAST(created_at AS DATE), 'SOL', NULL, substr(id, 1, 8) || '...' || right(id, 4),
       strftime(CAST(created_at AS DATE), '%G-W%V'), (1 - risk_score) * 100, 'CONFIRMED'
FROM transactions""", recursive=True)
