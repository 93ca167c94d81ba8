"""Jobs for anomaly baselines and forecasts, contribution analysis, session analysis
and report texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import anomaly, contribution, reports, sessions
from plantwatch.plans.compliance import (
    CLEAN_READINGS_SQL, HOURLY_FEATURE_STORE_SQL, _DAILY_BODY, _HOURLY_BODY, load_clean,
    load_daily,
)
from plantwatch.plans.defaults import MIDSPAN, REPORT_FACTORY, TRAIN_END, ts_sql
from plantwatch.plans.sqlparts import round_half_up_sql, with_ctes
from plantwatch.sources import read_table

BEFORE = (dt.date(2025, 1, 6), dt.date(2025, 2, 3))
AFTER = (dt.date(2025, 2, 3), dt.date(2025, 3, 3))
INSIGHTS_K = 10
SESSION_HOURS = 24
ANOMALY_Z = 2.576


def anomaly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal hourly temperature per factory and hour of day from the training weeks."""
    return anomaly.anomaly_baseline(load_clean(spark, data_dir), TRAIN_END)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperatures after training outside their hour-of-day band."""
    return anomaly.detect_anomalies(load_clean(spark, data_dir), TRAIN_END, ANOMALY_Z)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 24 hourly temperature means per factory with a 95 % band."""
    return anomaly.temperature_forecast(load_clean(spark, data_dir))


def compliance_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which country/region/sector slices moved the daily score between two four-week periods."""
    return contribution.compliance_contribution(
        load_daily(spark, data_dir), read_table(spark, data_dir, "factories"), BEFORE, AFTER)


def top_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten slices whose daily score deviates most from the overall mean, by size."""
    return contribution.top_insights(load_daily(spark, data_dir),
                                     read_table(spark, data_dir, "factories"), INSIGHTS_K)


def _session(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_rows(read_table(spark, data_dir, "sensor_readings"),
                                 REPORT_FACTORY, SESSION_HOURS, MIDSPAN)


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-metric statistics of the report factory's last 24 hours of readings."""
    return sessions.session_stats(_session(spark, data_dir))


def session_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics violated in over a tenth of that session's readings."""
    return sessions.session_warnings(session_stats(spark, data_dir))


def session_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based insight cards for that session."""
    return sessions.session_insights(sessions.session_values(_session(spark, data_dir)))


def session_warning_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session warnings with the advice text for their metric and direction."""
    return sessions.with_advice(session_warnings(spark, data_dir))


def feature_store_with_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly feature store with the temperature anomaly flag of each factory-hour."""
    from plantwatch.plans.compliance import hourly_feature_store
    return anomaly.attach_anomaly_flag(hourly_feature_store(spark, data_dir),
                                       detect_anomalies(spark, data_dir))


def compliance_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable compliance paragraph per factory-day."""
    return reports.compliance_report_text(load_daily(spark, data_dir))


def anomaly_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plain-language explanation per anomalous hourly temperature."""
    return reports.anomaly_explanation(detect_anomalies(spark, data_dir))


# ---------------------------------------------------------------- result SQL

_CLEAN = ("clean_readings", CLEAN_READINGS_SQL)
_HOURLY_T = ("hourly_t", """
SELECT factory_id, time_bucket(INTERVAL 1 HOUR, reading_timestamp) AS ts, avg(temperature_c) AS y
FROM clean_readings WHERE is_valid GROUP BY 1, 2 HAVING avg(temperature_c) IS NOT NULL""")
_BASE = ("baseline", f"""
SELECT factory_id, CAST(hour(ts) AS INTEGER) AS hour_of_day, avg(y) AS mean, stddev_samp(y) AS std,
       count(*) AS n
FROM hourly_t WHERE ts < {ts_sql(TRAIN_END)} GROUP BY 1, 2""")

ANOMALY_BASELINE_SQL = with_ctes(_CLEAN, _HOURLY_T, _BASE, body="SELECT * FROM baseline")


def _erf_sql(x: str) -> str:
    t = f"abs({x})"
    k = f"(1 / (1 + 0.3275911 * {t}))"
    poly = (f"{k} * (0.254829592 + {k} * (-0.284496736 + {k} * (1.421413741 + {k} * "
            f"(-1.453152027 + {k} * 1.061405429))))")
    y = f"(1 - {poly} * exp(-{t} * {t}))"
    return f"(CASE WHEN {x} < 0 THEN -{y} ELSE {y} END)"


_DETECT_BODY = f"""
SELECT h.factory_id, h.ts, h.y, b.mean AS forecast, b.mean - {ANOMALY_Z} * b.std AS lower,
       b.mean + {ANOMALY_Z} * b.std AS upper,
       h.y < b.mean - {ANOMALY_Z} * b.std OR h.y > b.mean + {ANOMALY_Z} * b.std AS is_anomaly,
       0.5 * (1 + {_erf_sql('((h.y - b.mean) / b.std / sqrt(2))')}) AS percentile,
       (h.y - b.mean) / b.std AS distance
FROM hourly_t h JOIN baseline b ON h.factory_id IS NOT DISTINCT FROM b.factory_id
 AND hour(h.ts) = b.hour_of_day
WHERE h.ts >= {ts_sql(TRAIN_END)} AND b.std > 0"""

DETECT_ANOMALIES_SQL = with_ctes(_CLEAN, _HOURLY_T, _BASE, body=_DETECT_BODY)

TEMPERATURE_FORECAST_SQL = with_ctes(_CLEAN, _HOURLY_T, ("span", """
SELECT factory_id, min(ts) AS t0, max(ts) AS t_last FROM hourly_t GROUP BY 1
HAVING count(*) >= 48"""), ("h", """
SELECT h.factory_id, h.ts, h.y, CAST(date_diff('hour', s.t0, h.ts) AS DOUBLE) AS t
FROM hourly_t h JOIN span s ON h.factory_id IS NOT DISTINCT FROM s.factory_id"""), ("fit", """
SELECT factory_id, regr_intercept(y, t) AS a, regr_slope(y, t) AS b FROM h GROUP BY 1"""),
    ("seas", """
SELECT h.factory_id, hour(h.ts) AS hod, avg(h.y - (f.a + f.b * h.t)) AS s
FROM h JOIN fit f ON h.factory_id IS NOT DISTINCT FROM f.factory_id GROUP BY 1, 2"""), ("resid", """
SELECT h.factory_id, stddev_samp(h.y - (f.a + f.b * h.t) - s.s) AS sd
FROM h JOIN fit f ON h.factory_id IS NOT DISTINCT FROM f.factory_id
JOIN seas s ON h.factory_id IS NOT DISTINCT FROM s.factory_id AND hour(h.ts) = s.hod GROUP BY 1"""), ("fut", """
SELECT factory_id, t0, t_last + k * INTERVAL 1 HOUR AS ts FROM span, range(1, 25) r(k)"""),
    body="""
SELECT u.factory_id, u.ts,
       f.a + f.b * date_diff('hour', u.t0, u.ts) + coalesce(s.s, 0) AS forecast,
       f.a + f.b * date_diff('hour', u.t0, u.ts) + coalesce(s.s, 0) - 1.96 * r.sd AS lower,
       f.a + f.b * date_diff('hour', u.t0, u.ts) + coalesce(s.s, 0) + 1.96 * r.sd AS upper
FROM fut u JOIN fit f ON u.factory_id IS NOT DISTINCT FROM f.factory_id JOIN resid r ON u.factory_id IS NOT DISTINCT FROM r.factory_id
LEFT JOIN seas s ON u.factory_id IS NOT DISTINCT FROM s.factory_id AND hour(u.ts) = s.hod""")

_DAILY_CTES = (_CLEAN, ("hourly_compliance", _HOURLY_BODY), ("daily_compliance", _DAILY_BODY),
               ("dd", """SELECT d.*, f.country, f.region, f.industry_sector FROM daily_compliance d
                         JOIN factories f ON d.factory_id = f.factory_id"""))
_IN_B = f"compliance_date >= DATE '{BEFORE[0]}' AND compliance_date < DATE '{BEFORE[1]}'"
_IN_A = f"compliance_date >= DATE '{AFTER[0]}' AND compliance_date < DATE '{AFTER[1]}'"

COMPLIANCE_CONTRIBUTION_SQL = with_ctes(*_DAILY_CTES, ("c", f"""
SELECT country, region, industry_sector,
       CAST(grouping_id(country, region, industry_sector) AS INTEGER) AS grouping_id,
       count(*) FILTER (WHERE {_IN_B}) AS before_n, count(*) FILTER (WHERE {_IN_A}) AS after_n,
       avg(avg_compliance_score) FILTER (WHERE {_IN_B}) AS before_avg,
       avg(avg_compliance_score) FILTER (WHERE {_IN_A}) AS after_avg,
       coalesce(sum(avg_compliance_score) FILTER (WHERE {_IN_B}), 0) AS bs,
       coalesce(sum(avg_compliance_score) FILTER (WHERE {_IN_A}), 0) AS as_
FROM dd WHERE ({_IN_B}) OR ({_IN_A})
GROUP BY CUBE (country, region, industry_sector)"""), body="""
SELECT country, region, industry_sector, grouping_id, before_n, after_n, before_avg, after_avg,
       after_avg - before_avg AS change,
       CASE WHEN (SELECT as_ - bs FROM c WHERE grouping_id = 7) <> 0
            THEN (as_ - bs) / (SELECT as_ - bs FROM c WHERE grouping_id = 7) END AS contribution
FROM c""")

TOP_INSIGHTS_SQL = with_ctes(*_DAILY_CTES, ("c", """
SELECT country, region, industry_sector,
       CAST(grouping_id(country, region, industry_sector) AS INTEGER) AS grouping_id,
       count(*) AS n, avg(avg_compliance_score) AS slice_avg
FROM dd GROUP BY CUBE (country, region, industry_sector)"""), ("s", """
SELECT *, (SELECT slice_avg FROM c WHERE grouping_id = 7) AS overall_avg FROM c
WHERE grouping_id <> 7"""), body=f"""
SELECT CAST(row_number() OVER (ORDER BY impact DESC, grouping_id, country NULLS FIRST,
            region NULLS FIRST, industry_sector NULLS FIRST) AS INTEGER) AS rank,
       country, region, industry_sector, grouping_id, n, slice_avg, overall_avg, impact
FROM (SELECT *, n * abs(slice_avg - overall_avg) AS impact FROM s) x
ORDER BY impact DESC, grouping_id, country NULLS FIRST, region NULLS FIRST,
         industry_sector NULLS FIRST
LIMIT {INSIGHTS_K}""")

_SESSION = ("sess", f"""
SELECT * FROM sensor_readings WHERE factory_id = '{REPORT_FACTORY}'
  AND reading_timestamp >= {ts_sql(MIDSPAN)} - INTERVAL {SESSION_HOURS} HOUR
ORDER BY reading_timestamp DESC, reading_id DESC LIMIT 1000""")

_RULES = sessions.SESSION_RULES


def _viol(col: str, lo, hi) -> str:
    parts = ([f"{col} < {lo}"] if lo is not None else []) + ([f"{col} > {hi}"] if hi is not None else [])
    return " OR ".join(parts)


_STATS_BODY = " UNION ALL ".join(f"""
SELECT '{name}' AS metric, count(*) AS readings, count({col}) AS "values", avg({col}) AS mean,
       count(*) FILTER (WHERE {_viol(col, lo, hi)}) AS violations,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {_viol(col, lo, hi)}) * 100.0 / count(*) END
         AS violation_rate
FROM sess""" for name, col, lo, hi in _RULES)

SESSION_STATS_SQL = with_ctes(_SESSION, body=_STATS_BODY)

_UPPER = {name: hi for name, _, _, hi in _RULES if hi is not None}
_LOWER = {name: lo for name, _, lo, _ in _RULES if lo is not None}
_HI_CASE = "CASE metric " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in _UPPER.items()) + " END"
_LO_CASE = "CASE metric " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in _LOWER.items()) + " END"

_SESSION_WARNINGS_BODY = f"""
SELECT metric, mean, {round_half_up_sql('violation_rate', 1)} AS violation_rate,
       coalesce({_HI_CASE} IS NOT NULL AND mean > {_HI_CASE}, false) AS is_high,
       coalesce({_LO_CASE} IS NOT NULL AND mean < {_LO_CASE}, false) AS is_low,
       CASE WHEN coalesce(mean > {_HI_CASE}, false) THEN 'high' ELSE 'low' END AS direction,
       CASE WHEN violation_rate > 50 THEN 'high' ELSE 'medium' END AS severity,
       metric || '_' || CASE WHEN coalesce(mean > {_HI_CASE}, false) THEN 'high' ELSE 'low' END
         AS advice_key
FROM stats WHERE violations > 0.1 * readings AND "values" > 0"""

SESSION_WARNINGS_SQL = with_ctes(_SESSION, ("stats", _STATS_BODY), body=_SESSION_WARNINGS_BODY)

FEATURE_STORE_WITH_ANOMALY_FLAGS_SQL = with_ctes(
    ("features", HOURLY_FEATURE_STORE_SQL), _CLEAN, _HOURLY_T, _BASE, ("flags", _DETECT_BODY), body="""
SELECT f.*, a.is_anomaly AS temp_anomaly_flag
FROM features f LEFT JOIN flags a ON f.factory_id IS NOT DISTINCT FROM a.factory_id AND f.feature_timestamp = a.ts""")

_ADVICE_CASE = "CASE advice_key " + " ".join(
    "WHEN '{}' THEN '{}'".format(k, v.replace("'", "''"))
    for k, v in sessions.SESSION_ADVICE.items()) + " END"

SESSION_WARNING_ADVICE_SQL = with_ctes(_SESSION, ("stats", _STATS_BODY),
                                       ("warned", _SESSION_WARNINGS_BODY),
                                       body=f"SELECT *, {_ADVICE_CASE} AS advice FROM warned")
