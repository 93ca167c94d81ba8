"""Jobs over incident logs, threshold configuration, station sources and stored payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import incidents, stations, thresholds
from plantwatch.plans.compliance import CLEAN_READINGS_SQL, load_clean
from plantwatch.plans.sqlparts import with_ctes
from plantwatch.sources import read_table

TEXT_MIN_LEN = 50
SUMMARY_MIN_LEN = 50
CLASSIFY_MIN_LEN = 50


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.load_incidents(read_table(spark, data_dir, "incidents"))


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident log with one row per id, parsed dates and trimmed descriptions."""
    return _loaded(spark, data_dir)


def incident_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts, sites, potential levels and employee types per pattern."""
    return incidents.incident_analytics(_loaded(spark, data_dir))


def incident_text_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with descriptions longer than 50 characters."""
    return incidents.incident_text_filters(_loaded(spark, data_dir), TEXT_MIN_LEN)


def classify_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of six hazard classes per described incident, by keyword hits."""
    return incidents.classify_incidents(_loaded(spark, data_dir), CLASSIFY_MIN_LEN)


def incident_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment score in -1..1 per incident description."""
    return incidents.incident_sentiment(_loaded(spark, data_dir))


def incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """An extractive two-sentence summary per long incident description."""
    return incidents.incident_summary(_loaded(spark, data_dir), SUMMARY_MIN_LEN)


def load_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest safety-threshold revision as tall limit rows."""
    return thresholds.load_thresholds(read_table(spark, data_dir, "threshold_config"))


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading value beyond a configured limit."""
    return thresholds.threshold_breaches(load_clean(spark, data_dir),
                                         load_thresholds(spark, data_dir))


def threshold_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low and high bound per model channel from the latest threshold revision."""
    return thresholds.threshold_bounds(load_thresholds(spark, data_dir))


def _stations(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t)
            for t in ("air_quality_eu", "air_quality_uci", "beijing_pm25", "sml2010")]


def unify_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four station sources in one schema with per-source extras."""
    return stations.unify_air_quality(*_stations(spark, data_dir))


def archive_station_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station row with a typed timestamp and its measurements as JSON."""
    return stations.archive_station_sources(*_stations(spark, data_dir))


# ---------------------------------------------------------------- result SQL

_INC_TIE = ", ".join(f"{c} NULLS FIRST" for c in incidents._TIE)
_INC_TS = ("coalesce(try_strptime(trim(incident_date), '%Y-%m-%d %H:%M:%S'), "
           "try_strptime(trim(incident_date), '%Y-%m-%d'), "
           "try_strptime(trim(incident_date), '%d/%m/%Y'))")

LOAD_INCIDENTS_SQL = f"""
SELECT incident_id, {_INC_TS} AS incident_ts, {_INC_TS} IS NOT NULL AS date_ok, country,
       local_site, industry_sector, accident_level, potential_level, genre, employee_type,
       critical_risk, regexp_replace(description, '[ \\r\\n]+$', '') AS description
FROM (SELECT *, row_number() OVER (PARTITION BY incident_id
        ORDER BY ingestion_timestamp, source_file NULLS FIRST, {_INC_TIE}) AS rn
      FROM incidents) d
WHERE rn = 1
"""

_LOADED = ("loaded", LOAD_INCIDENTS_SQL)
_KEYS = "country, industry_sector, accident_level, critical_risk"
_KEYS_MATCH = " AND ".join(f"a.{k} IS NOT DISTINCT FROM m.{k}" for k in _KEYS.split(", "))

INCIDENT_ANALYTICS_SQL = with_ctes(_LOADED, ("agg", f"""
SELECT {_KEYS}, count(*) AS incident_count, count(DISTINCT local_site) AS affected_sites,
       list_sort(list_distinct(list(potential_level))) AS potential_levels
FROM loaded GROUP BY {_KEYS}"""), ("l1", f"""
SELECT {_KEYS}, CASE WHEN employee_type IS NULL OR employee_type = 'Unknown' THEN 'Unknown'
                     ELSE employee_type END AS emp, count(*) AS n
FROM loaded GROUP BY ALL"""), ("m", f"""
SELECT {_KEYS}, map_from_entries(list({{'k': emp, 'v': n}})) AS employee_type_counts
FROM l1 GROUP BY {_KEYS}"""), body=f"""
SELECT a.country, a.industry_sector, a.accident_level, a.critical_risk, a.incident_count,
       a.affected_sites, a.potential_levels, m.employee_type_counts
FROM agg a JOIN m ON {_KEYS_MATCH}""")

INCIDENT_TEXT_FILTERS_SQL = with_ctes(_LOADED, body=f"""
SELECT incident_id, incident_ts, country, critical_risk, description,
       CAST(length(description) AS INTEGER) AS desc_length
FROM loaded WHERE description IS NOT NULL AND length(description) > {TEXT_MIN_LEN}""")

_LATEST_CFG = "SELECT * FROM threshold_config ORDER BY published_at DESC, config_id DESC LIMIT 1"

_THRESHOLD_CTES = (("cfg", _LATEST_CFG), ("top_", """
SELECT c.config_id, e.key, e.value FROM cfg c, json_each(c.body) e
WHERE e.key <> '_meta' AND e.type = 'OBJECT'"""), ("blocks", """
SELECT config_id, key AS metric, value AS blk FROM top_ WHERE json_exists(value, '$.unit')
UNION ALL
SELECT t.config_id, s.key, s.value FROM top_ t, json_each(t.value) s
WHERE NOT json_exists(t.value, '$.unit') AND s.type = 'OBJECT'
  AND json_exists(s.value, '$.unit')"""))

_THRESHOLD_BODY = """
SELECT b.config_id, b.metric, b.blk ->> '$.unit' AS unit, m.key AS threshold_type,
       CAST(m.value AS DOUBLE) AS threshold_value, CAST(b.blk AS VARCHAR) AS raw_block
FROM blocks b, json_each(b.blk) m
WHERE m.key NOT IN ('unit', 'sources') AND m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')"""

LOAD_THRESHOLDS_SQL = with_ctes(*_THRESHOLD_CTES, body=_THRESHOLD_BODY)

_METRIC_UNPIVOT = " UNION ALL ".join(
    f"SELECT reading_id, factory_id, reading_timestamp, '{m}' AS metric, "
    f"CAST({c} AS DOUBLE) AS value FROM clean_readings WHERE {c} IS NOT NULL"
    for m, c in thresholds.METRIC_COLUMNS.items())

THRESHOLD_BREACHES_SQL = with_ctes(
    ("clean_readings", CLEAN_READINGS_SQL), *_THRESHOLD_CTES, ("limits", _THRESHOLD_BODY),
    ("tall", _METRIC_UNPIVOT), body="""
SELECT t.reading_id, t.factory_id, t.reading_timestamp, t.metric, l.threshold_type, t.value,
       l.threshold_value
FROM tall t JOIN limits l ON t.metric = l.metric
WHERE CASE WHEN contains(l.threshold_type, 'min') THEN t.value < l.threshold_value
           ELSE t.value > l.threshold_value END""")


def _json_no_nulls(pairs: list[tuple[str, str]]) -> str:
    args = ", ".join(f"'{k}', {v}" for k, v in pairs)
    return f"CAST(json_merge_patch('{{}}', json_object({args})) AS VARCHAR)"


_EU_TS = "try_strptime(time_str, '%d/%m/%Y %H:%M')"
_UCI_TS = ("coalesce(try_strptime(trim(date_str) || ' ' || trim(time_str), '%d/%m/%Y %H.%M.%S'), "
           "try_strptime(trim(date_str) || ' ' || trim(time_str), '%d/%m/%Y %H:%M:%S'))")
_BJ_TS = "try(make_timestamp(year, month, day, hour, 0, 0))"
_SML_TS = "make_timestamp(CAST(round(epoch_time * 1000000) AS BIGINT))"
_UCI_CLEAN = ("SELECT date_str, time_str, source_file, "
              + ", ".join(f"nullif({c}, -200) AS {c}" for c in stations.UCI_MEASURES)
              + " FROM air_quality_uci")

UNIFY_AIR_QUALITY_SQL = with_ctes(("uci", _UCI_CLEAN), body=f"""
SELECT source_dataset, source_file, reading_timestamp, co2_ppm, pm25, pm10, temperature_c,
       humidity_pct, voc_indicator, extras FROM (
SELECT 'AQ2023' AS source_dataset, source_file, {_EU_TS} AS reading_timestamp, co2_ppm, pm25, pm10,
       temperature AS temperature_c, humidity AS humidity_pct,
       {_json_no_nulls([('status', 'status'), ('category_1', 'category_1')])} AS extras
FROM air_quality_eu WHERE co2_ppm IS NOT NULL
UNION ALL BY NAME
SELECT 'UCI2004' AS source_dataset, source_file, {_UCI_TS} AS reading_timestamp,
       temperature AS temperature_c, relative_humidity AS humidity_pct, c6h6_gt AS voc_indicator,
       {_json_no_nulls([('co_gt', 'co_gt'), ('nox_gt', 'nox_gt'), ('no2_gt', 'no2_gt')])} AS extras
FROM uci WHERE temperature IS NOT NULL
UNION ALL BY NAME
SELECT 'BEIJING' AS source_dataset, source_file, {_BJ_TS} AS reading_timestamp, pm25,
       temp AS temperature_c,
       {_json_no_nulls([('dewp', 'dewp'), ('pres', 'pres'), ('cbwd', 'cbwd'), ('iws', 'iws')])} AS extras
FROM beijing_pm25 WHERE pm25 IS NOT NULL
UNION ALL BY NAME
SELECT 'SML2010' AS source_dataset, source_file, {_SML_TS} AS reading_timestamp,
       co2_comedor AS co2_ppm, temp_comedor_c AS temperature_c, humidity_comedor AS humidity_pct,
       {_json_no_nulls([('temp_habitacion', 'temp_habitacion_c'), ('co2_habitacion', 'co2_habitacion'), ('lighting', 'lighting_comedor')])} AS extras
FROM sml2010 WHERE temp_comedor_c IS NOT NULL) u""")

_ARCH = stations.ARCHIVE_MEASURES

ARCHIVE_STATION_SOURCES_SQL = with_ctes(("uci", _UCI_CLEAN), body=f"""
SELECT 'AQ2023' AS source_dataset, source_file, {_EU_TS} AS reading_timestamp,
       {_json_no_nulls([(c, c) for c in _ARCH['AQ2023']])} AS row_values FROM air_quality_eu
UNION ALL
SELECT 'UCI2004', source_file, {_UCI_TS}, {_json_no_nulls([(c, c) for c in _ARCH['UCI2004']])}
FROM uci
UNION ALL
SELECT 'BEIJING', source_file, {_BJ_TS}, {_json_no_nulls([(c, c) for c in _ARCH['BEIJING']])}
FROM beijing_pm25
UNION ALL
SELECT 'SML2010', source_file, {_SML_TS}, {_json_no_nulls([(c, c) for c in _ARCH['SML2010']])}
FROM sml2010""")

_NUM_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _payload_num(path: str, name: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN {_NUM_TYPES} "
            f"THEN CAST(json_extract(j, '{path}') AS DOUBLE) END AS {name}")


PAYLOAD_FIELDS_SQL = f"""
SELECT reading_id,
  CASE WHEN json_type(j, '$.deviceId') = 'VARCHAR' THEN j ->> '$.deviceId' END AS device_id,
  CASE WHEN json_type(j, '$.companyId') = 'VARCHAR' THEN j ->> '$.companyId' END AS company_id,
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS payload_ms,
  {_payload_num('$.metrics.temperature', 'temperature')},
  {_payload_num('$.metrics.humidity', 'humidity')},
  {_payload_num('$.metrics.airQuality', 'air_quality')},
  {_payload_num('$.metrics.noise', 'noise')},
  {_payload_num('$.metrics.lighting', 'lighting')},
  {_payload_num('$.metrics.pressure', 'pressure')},
  {_payload_num('$.metrics.vibration', 'vibration')}
FROM (SELECT reading_id, CASE WHEN json_valid(raw_payload) THEN CAST(raw_payload AS JSON) END AS j
      FROM sensor_readings) p
"""

FACTORY_METADATA_FLAT_SQL = """
WITH obj AS (
  SELECT factory_id, factory_name,
         CASE WHEN json_valid(factory_metadata) AND json_type(factory_metadata) = 'OBJECT'
              THEN CAST(factory_metadata AS JSON) END AS j
  FROM factories),
kv AS (
  SELECT o.factory_id, o.factory_name, e.key AS metadata_key,
         CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' WHEN e.type = 'NULL' THEN NULL
              ELSE CAST(e.value AS VARCHAR) END AS metadata_value
  FROM obj o, json_each(o.j) e)
SELECT * FROM kv
UNION ALL
SELECT factory_id, factory_name, NULL, NULL FROM obj o
WHERE NOT EXISTS (SELECT 1 FROM kv WHERE kv.factory_id = o.factory_id)
"""

_TERMS = ", ".join(f"('{t}', '{c}', {i})" for i, (c, ts) in enumerate(incidents.HAZARD_TERMS.items())
                   for t in ts)
_LEXICON = ", ".join(f"('{t}', {v})" for t, v in incidents.SENTIMENT_LEXICON.items())
_TOKENS = ("SELECT incident_id, unnest(regexp_split_to_array(lower(description), '[^\\p{L}]+')) "
           "AS term FROM described")

CLASSIFY_INCIDENTS_SQL = with_ctes(
    _LOADED,
    ("described", f"SELECT * FROM loaded WHERE description IS NOT NULL AND length(description) > {CLASSIFY_MIN_LEN}"),
    ("terms", f"SELECT * FROM (VALUES {_TERMS}) t(term, hazard_class, class_order)"),
    ("words", f"SELECT * FROM ({_TOKENS}) w WHERE term <> ''"),
    ("hits", """SELECT w.incident_id, t.hazard_class, t.class_order, count(*) AS hits
                FROM words w JOIN terms t ON w.term = t.term GROUP BY 1, 2, 3"""),
    ("best", """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id
                ORDER BY hits DESC, class_order) AS rn FROM hits) x WHERE rn = 1"""),
    body="""
SELECT d.incident_id, d.incident_ts, d.country,
       coalesce(b.hazard_class, 'Procedural Failure') AS hazard_class,
       CAST(coalesce(b.hits, 0) AS BIGINT) AS matched_terms
FROM described d LEFT JOIN best b ON d.incident_id = b.incident_id""")

INCIDENT_SENTIMENT_SQL = with_ctes(
    _LOADED,
    ("described", "SELECT * FROM loaded WHERE description IS NOT NULL"),
    ("lex", f"SELECT * FROM (VALUES {_LEXICON}) l(term, score)"),
    ("words", f"SELECT * FROM ({_TOKENS}) w WHERE term <> ''"),
    ("scored", """SELECT w.incident_id, avg(l.score) AS s, count(*) AS n
                  FROM words w JOIN lex l ON w.term = l.term GROUP BY 1"""),
    body="""
SELECT d.incident_id, d.incident_ts, d.country, d.accident_level,
       greatest(-1.0, least(1.0, coalesce(s.s, 0.0))) AS sentiment_score,
       CAST(coalesce(s.n, 0) AS BIGINT) AS matched_terms
FROM described d LEFT JOIN scored s ON d.incident_id = s.incident_id""")

THRESHOLD_BOUNDS_SQL = with_ctes(*_THRESHOLD_CTES, ("limits", _THRESHOLD_BODY), ("conv", """
SELECT CASE metric WHEN 'temperature' THEN 'temperature_c' WHEN 'humidity' THEN 'humidity_pct'
                   WHEN 'pressure' THEN 'pressure_hpa' ELSE 'light_lux' END AS channel,
       threshold_type,
       CASE metric WHEN 'temperature' THEN (threshold_value - 32) * 5 / 9
                   WHEN 'pressure' THEN threshold_value * 10 ELSE threshold_value END AS v
FROM limits WHERE metric IN ('temperature', 'humidity', 'pressure', 'lighting')"""), body="""
SELECT channel, max(v) FILTER (WHERE contains(threshold_type, 'min')) AS low,
       min(v) FILTER (WHERE contains(threshold_type, 'max')) AS high
FROM conv GROUP BY 1""")
