"""Jobs of the compliance pipeline: cleaning, hourly/daily/weekly facts,
rolling features, dashboard and breach views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import clean as clean_ops
from plantwatch.operators import compliance as comp
from plantwatch.operators.features import hourly_feature_store as feature_store_op
from plantwatch.operators.late import late_readings
from plantwatch.plans.defaults import AS_OF, REPORT_FACTORY, ts_sql
from plantwatch.plans.sqlparts import breach_map_sql, risk_level_sql, with_ctes
from plantwatch.sources import read_table

BREACH_SUMMARY_START = dt.date(2025, 2, 3)
BREACH_SUMMARY_END = dt.date(2025, 2, 10)


def load_clean(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return clean_ops.clean_readings(read_table(spark, data_dir, "sensor_readings"), as_of)


def load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.hourly_compliance(load_clean(spark, data_dir))


def load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.daily_compliance(load_hourly(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings, one row per reading id, flags relative to the default check time."""
    return load_clean(spark, data_dir)


def hourly_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly facts per factory, node and hour: means, breach counts, count-weighted score, risk level, breach map."""
    return load_hourly(spark, data_dir)


def hourly_compliance_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly facts scored from the hour's means with the tiered per-metric penalties."""
    return comp.hourly_compliance_vector(load_clean(spark, data_dir))


def daily_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts per factory: score average/min/max, breaches with breakdown, risk level."""
    return load_daily(spark, data_dir)


def weekly_compliance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trend per factory (Monday weeks): mean and minimum score, breaches, usual risk level, days."""
    return comp.weekly_trend(load_daily(spark, data_dir))


def hourly_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 1-hour and 24-hour features per factory, taken at each hour's last valid reading."""
    return feature_store_op(load_clean(spark, data_dir))


def factory_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every active factory: latest hourly values and the last 24 hours' summary."""
    return comp.factory_dashboard(read_table(spark, data_dir, "factories"),
                                  load_hourly(spark, data_dir), AS_OF)


def breach_details_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hourly fact and breach category that has breaches."""
    return comp.breach_details_flat(load_hourly(spark, data_dir))


def breach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach totals per category for the report factory over one week, with share of hours affected."""
    return comp.breach_summary(breach_details_flat(spark, data_dir), REPORT_FACTORY,
                               BREACH_SUMMARY_START, BREACH_SUMMARY_END)


def public_compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymized daily summary by country, region and sector, fit for public sharing."""
    return comp.public_summary(load_daily(spark, data_dir),
                               read_table(spark, data_dir, "factories"))


def late_readings_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings that would miss the streamed hourly facts (default 2-hour delay)."""
    return late_readings(load_clean(spark, data_dir))


# ---------------------------------------------------------------- result SQL

_TIE = ", ".join(f"{c} NULLS FIRST" for c in clean_ops.TIE_BREAK)

CLEAN_READINGS_SQL = f"""
SELECT reading_id, factory_id, sensor_node_id, reading_timestamp, temperature_f,
       (temperature_f - 32) * 5 / 9 AS temperature_c, humidity_pct, co2_ppm, pm25_mg_m3,
       pm10_mg_m3, voc_mg_m3, noise_dba, light_lux, vibration_ms2, proximity_value,
       pressure_kpa,
       NOT coalesce(co2_ppm < 0 OR temperature_f < -40 OR humidity_pct < 0
                    OR humidity_pct > 100 OR noise_dba < 0, false) AS is_valid,
       list_filter([
         CASE WHEN co2_ppm < 0 THEN 'NEGATIVE_CO2' END,
         CASE WHEN temperature_f < -40 OR temperature_f > 160 THEN 'TEMP_OUT_OF_RANGE' END,
         CASE WHEN humidity_pct < 0 OR humidity_pct > 100 THEN 'HUMIDITY_OUT_OF_RANGE' END,
         CASE WHEN noise_dba < 0 OR noise_dba > 200 THEN 'NOISE_OUT_OF_RANGE' END,
         CASE WHEN reading_timestamp > {ts_sql(AS_OF)} THEN 'FUTURE_TIMESTAMP' END],
         lambda x: x IS NOT NULL) AS quality_flags,
       ingestion_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id
                 ORDER BY ingestion_timestamp, source_file NULLS FIRST, {_TIE}) AS rn
      FROM sensor_readings) d
WHERE rn = 1
"""

_HOURLY_BODY = f"""
SELECT *, CAST(greatest(0, 100 - (8 * temperature_breaches + 5 * humidity_breaches
        + 15 * noise_breaches + 8 * light_breaches + 12 * vibration_breaches)) AS DOUBLE)
        AS compliance_score,
       {risk_level_sql('greatest(0, 100 - (8 * temperature_breaches + 5 * humidity_breaches + 15 * noise_breaches + 8 * light_breaches + 12 * vibration_breaches))')} AS risk_level,
       {breach_map_sql('{}_breaches')} AS breach_details
FROM (
  SELECT factory_id, sensor_node_id, date_trunc('hour', reading_timestamp) AS hour_timestamp,
         avg(temperature_c) AS avg_temperature_c, avg(humidity_pct) AS avg_humidity_pct,
         avg(noise_dba) AS avg_noise_dba, avg(light_lux) AS avg_light_lux,
         avg(vibration_ms2) AS avg_vibration_ms2,
         count(*) FILTER (WHERE temperature_c < 20 OR temperature_c > 24.4) AS temperature_breaches,
         count(*) FILTER (WHERE humidity_pct < 20 OR humidity_pct > 60) AS humidity_breaches,
         count(*) FILTER (WHERE noise_dba > 85) AS noise_breaches,
         count(*) FILTER (WHERE light_lux < 300) AS light_breaches,
         count(*) FILTER (WHERE vibration_ms2 > 2.5) AS vibration_breaches
  FROM clean_readings WHERE is_valid
  GROUP BY 1, 2, 3) h
"""

HOURLY_COMPLIANCE_SQL = with_ctes(("clean_readings", CLEAN_READINGS_SQL), body=_HOURLY_BODY)

_VECTOR_SCORE = """greatest(0, least(100, 100
   - CASE WHEN round(avg_temperature_c, 9) < 20 OR round(avg_temperature_c, 9) > 24.4 THEN 15 ELSE 0 END
   - CASE WHEN round(avg_humidity_pct, 9) < 20 OR round(avg_humidity_pct, 9) > 60 THEN 10 ELSE 0 END
   - CASE WHEN round(avg_noise_dba, 9) > 90 THEN 25 WHEN round(avg_noise_dba, 9) > 85 THEN 15 ELSE 0 END
   - CASE WHEN round(avg_light_lux, 9) < 110 THEN 15 WHEN round(avg_light_lux, 9) < 300 THEN 8 ELSE 0 END
   - CASE WHEN round(avg_vibration_ms2, 9) > 5 THEN 20 WHEN round(avg_vibration_ms2, 9) > 2.5 THEN 12 ELSE 0 END))"""

HOURLY_COMPLIANCE_VECTOR_SQL = with_ctes(("clean_readings", CLEAN_READINGS_SQL), body=f"""
SELECT *, CAST({_VECTOR_SCORE} AS DOUBLE) AS compliance_score,
       {risk_level_sql(_VECTOR_SCORE)} AS risk_level
FROM (
  SELECT factory_id, sensor_node_id, date_trunc('hour', reading_timestamp) AS hour_timestamp,
         avg(temperature_c) AS avg_temperature_c, avg(humidity_pct) AS avg_humidity_pct,
         avg(noise_dba) AS avg_noise_dba, avg(light_lux) AS avg_light_lux,
         avg(vibration_ms2) AS avg_vibration_ms2
  FROM clean_readings WHERE is_valid GROUP BY 1, 2, 3) h
""")

_DAILY_BODY = f"""
SELECT factory_id, compliance_date, avg_compliance_score, min_compliance_score,
       max_compliance_score,
       CAST(t + h + n + l + v AS BIGINT) AS total_breaches,
       MAP {{'temperature': CAST(t AS BIGINT), 'humidity': CAST(h AS BIGINT),
             'noise': CAST(n AS BIGINT), 'light': CAST(l AS BIGINT),
             'vibration': CAST(v AS BIGINT)}} AS breach_breakdown,
       {risk_level_sql('avg_compliance_score')} AS risk_level
FROM (
  SELECT factory_id, CAST(hour_timestamp AS DATE) AS compliance_date,
         avg(compliance_score) AS avg_compliance_score,
         min(compliance_score) AS min_compliance_score,
         max(compliance_score) AS max_compliance_score,
         sum(temperature_breaches) AS t, sum(humidity_breaches) AS h,
         sum(noise_breaches) AS n, sum(light_breaches) AS l, sum(vibration_breaches) AS v
  FROM hourly_compliance GROUP BY 1, 2) d
"""

DAILY_COMPLIANCE_SQL = with_ctes(("clean_readings", CLEAN_READINGS_SQL),
                                 ("hourly_compliance", _HOURLY_BODY), body=_DAILY_BODY)

WEEKLY_COMPLIANCE_TREND_SQL = with_ctes(
    ("clean_readings", CLEAN_READINGS_SQL), ("hourly_compliance", _HOURLY_BODY),
    ("daily_compliance", _DAILY_BODY),
    ("wk", "SELECT *, CAST(date_trunc('week', compliance_date) AS DATE) AS week_start "
           "FROM daily_compliance"),
    ("modes", """SELECT factory_id, week_start, risk_level FROM (
        SELECT factory_id, week_start, risk_level,
               row_number() OVER (PARTITION BY factory_id, week_start
                                  ORDER BY count(*) DESC, risk_level) AS rn
        FROM wk GROUP BY 1, 2, 3) m WHERE rn = 1"""),
    body="""
SELECT w.factory_id, w.week_start, avg(avg_compliance_score) AS weekly_avg_score,
       min(min_compliance_score) AS weekly_min_score,
       CAST(sum(total_breaches) AS BIGINT) AS weekly_total_breaches,
       any_value(m.risk_level) AS predominant_risk_level, count(*) AS days_monitored
FROM wk w JOIN modes m ON w.factory_id IS NOT DISTINCT FROM m.factory_id
                      AND w.week_start IS NOT DISTINCT FROM m.week_start
GROUP BY 1, 2
""")


def _frame_sql(fn: str, col: str, hours: int) -> str:
    return (f"{fn}({col}) OVER (PARTITION BY factory_id ORDER BY reading_timestamp "
            f"RANGE BETWEEN INTERVAL {hours} HOUR PRECEDING AND CURRENT ROW)")


HOURLY_FEATURE_STORE_SQL = with_ctes(("clean_readings", CLEAN_READINGS_SQL), ("f", f"""
SELECT reading_id, factory_id, reading_timestamp, temperature_c, humidity_pct,
  {_frame_sql('avg', 'temperature_c', 1)} AS temp_1h_avg,
  {_frame_sql('stddev_samp', 'temperature_c', 1)} AS temp_1h_std,
  {_frame_sql('avg', 'temperature_c', 24)} AS temp_24h_avg,
  {_frame_sql('avg', 'humidity_pct', 1)} AS humidity_1h_avg,
  {_frame_sql('stddev_samp', 'humidity_pct', 1)} AS humidity_1h_std,
  {_frame_sql('avg', 'humidity_pct', 24)} AS humidity_24h_avg,
  {_frame_sql('avg', 'light_lux', 1)} AS light_1h_avg,
  {_frame_sql('stddev_samp', 'light_lux', 1)} AS light_1h_std,
  {_frame_sql('avg', 'pressure_kpa', 1)} AS pressure_1h_avg,
  {_frame_sql('avg', 'noise_dba', 1)} AS noise_1h_avg,
  {_frame_sql('max', 'noise_dba', 1)} AS noise_1h_max,
  {_frame_sql('avg', 'vibration_ms2', 1)} AS vibration_1h_avg,
  {_frame_sql('max', 'vibration_ms2', 1)} AS vibration_1h_max,
  {_frame_sql('sum', 'CASE WHEN temperature_c < 20 OR temperature_c > 24.4 OR noise_dba > 85 OR vibration_ms2 > 2.5 THEN 1 ELSE 0 END', 24)}
    / {_frame_sql('count', '*', 24)} AS breach_rate_24h,
  row_number() OVER (PARTITION BY factory_id, date_trunc('hour', reading_timestamp)
                     ORDER BY reading_timestamp DESC, reading_id DESC) AS rn
FROM clean_readings WHERE is_valid"""), body="""
SELECT factory_id, date_trunc('hour', reading_timestamp) AS feature_timestamp,
  temp_1h_avg, temp_1h_std, temp_24h_avg, humidity_1h_avg, humidity_1h_std, humidity_24h_avg,
  light_1h_avg, light_1h_std, pressure_1h_avg, noise_1h_avg, noise_1h_max, vibration_1h_avg,
  vibration_1h_max,
  -42.379 + 2.04901523 * (temperature_c * 9 / 5 + 32) + 10.14333127 * humidity_pct
    - 0.22475541 * (temperature_c * 9 / 5 + 32) * humidity_pct AS heat_index,
  breach_rate_24h, CAST(hour(reading_timestamp) AS INTEGER) AS hour_of_day,
  CAST(dayofweek(reading_timestamp) AS INTEGER) AS day_of_week,
  dayofweek(reading_timestamp) IN (0, 6) AS is_weekend
FROM f WHERE rn = 1
""")

FACTORY_DASHBOARD_SQL = with_ctes(
    ("clean_readings", CLEAN_READINGS_SQL), ("hourly_compliance", _HOURLY_BODY),
    ("latest", """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY factory_id
                  ORDER BY hour_timestamp DESC, sensor_node_id NULLS LAST) AS rn
                  FROM hourly_compliance) x WHERE rn = 1"""),
    ("recent", f"""SELECT factory_id, avg(compliance_score) AS avg_score_24h,
                   min(compliance_score) AS min_score_24h,
                   count(DISTINCT hour_timestamp) AS active_hours_24h,
                   CAST(sum(temperature_breaches + noise_breaches + vibration_breaches) AS BIGINT)
                     AS critical_breaches_24h
                   FROM hourly_compliance
                   WHERE hour_timestamp >= {ts_sql(AS_OF)} - INTERVAL 24 HOUR
                   GROUP BY 1"""),
    body="""
SELECT f.factory_id, f.factory_name, f.country, f.region, f.industry_sector,
       l.hour_timestamp AS last_reading_time, l.avg_temperature_c AS current_temp_c,
       l.avg_humidity_pct AS current_humidity, l.avg_noise_dba AS current_noise,
       l.avg_light_lux AS current_light, l.compliance_score AS current_compliance_score,
       l.risk_level AS current_risk_level, r.avg_score_24h, r.min_score_24h,
       coalesce(r.active_hours_24h, 0) AS active_hours_24h, r.critical_breaches_24h,
       CASE WHEN r.avg_score_24h >= 95 THEN 'CERTIFICATION ELIGIBLE'
            WHEN r.avg_score_24h >= 85 THEN 'INSURANCE DISCOUNT ELIGIBLE'
            WHEN r.avg_score_24h >= 75 THEN 'STABLECOIN REWARD ELIGIBLE'
            ELSE 'NOT ELIGIBLE' END AS reward_status
FROM factories f LEFT JOIN latest l ON f.factory_id = l.factory_id
LEFT JOIN recent r ON f.factory_id = r.factory_id
WHERE f.is_active
""")

_FLAT_BODY = """
SELECT factory_id, sensor_node_id, hour_timestamp, compliance_score,
       e.key AS breach_category, e.value AS breach_count
FROM (SELECT *, unnest(map_entries(breach_details)) AS e FROM hourly_compliance) x
WHERE e.value > 0
"""

BREACH_DETAILS_FLAT_SQL = with_ctes(("clean_readings", CLEAN_READINGS_SQL),
                                    ("hourly_compliance", _HOURLY_BODY), body=_FLAT_BODY)

_BS_HOURS = (BREACH_SUMMARY_END - BREACH_SUMMARY_START).days * 24

BREACH_SUMMARY_SQL = with_ctes(
    ("clean_readings", CLEAN_READINGS_SQL), ("hourly_compliance", _HOURLY_BODY),
    ("flat", _FLAT_BODY), body=f"""
SELECT breach_category, CAST(sum(breach_count) AS BIGINT) AS total_breaches,
       count(DISTINCT hour_timestamp) AS breach_hours,
       count(DISTINCT hour_timestamp) * 100.0 / {_BS_HOURS} AS pct_of_hours
FROM flat
WHERE factory_id = '{REPORT_FACTORY}'
  AND hour_timestamp BETWEEN TIMESTAMP '{BREACH_SUMMARY_START} 00:00:00'
                         AND TIMESTAMP '{BREACH_SUMMARY_END} 00:00:00'
GROUP BY 1
""")

PUBLIC_COMPLIANCE_SUMMARY_SQL = with_ctes(
    ("clean_readings", CLEAN_READINGS_SQL), ("hourly_compliance", _HOURLY_BODY),
    ("daily_compliance", _DAILY_BODY), body="""
SELECT f.country, f.region, f.industry_sector, d.compliance_date,
       count(DISTINCT d.factory_id) AS factories_monitored,
       avg(d.avg_compliance_score) AS region_avg_score,
       count(*) FILTER (WHERE d.risk_level = 'LOW') AS factories_low_risk,
       count(*) FILTER (WHERE d.risk_level IN ('HIGH', 'CRITICAL')) AS factories_high_risk
FROM daily_compliance d JOIN factories f ON d.factory_id = f.factory_id
GROUP BY 1, 2, 3, 4
""")

LATE_READINGS_SIDE_OUTPUT_SQL = with_ctes(("clean_readings", CLEAN_READINGS_SQL), ("w", """
SELECT reading_id, factory_id, sensor_node_id, reading_timestamp, ingestion_timestamp,
       max(reading_timestamp) OVER (ORDER BY ingestion_timestamp, reading_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS watermark
FROM clean_readings WHERE is_valid"""), body="""
SELECT * FROM w
WHERE time_bucket(INTERVAL 1 HOUR, reading_timestamp) + INTERVAL 1 HOUR <= watermark""")
