"""Fixed schemas of the landed tables that jobs read as streams (no inference)."""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SENSOR_READINGS = _s(
    ("reading_id", LongType()), ("factory_id", StringType()), ("sensor_node_id", StringType()),
    ("reading_timestamp", TimestampNTZType()), ("temperature_f", DoubleType()),
    ("humidity_pct", DoubleType()), ("co2_ppm", DoubleType()), ("pm25_mg_m3", DoubleType()),
    ("pm10_mg_m3", DoubleType()), ("voc_mg_m3", DoubleType()), ("noise_dba", DoubleType()),
    ("light_lux", DoubleType()), ("vibration_ms2", DoubleType()),
    ("proximity_value", IntegerType()), ("pressure_kpa", DoubleType()),
    ("raw_payload", StringType()), ("ingestion_timestamp", TimestampNTZType()),
    ("source_file", StringType()))

AIR_QUALITY_EU = _s(
    ("time_str", StringType()), ("co2_ppm", DoubleType()), ("pm25", DoubleType()),
    ("pm10", DoubleType()), ("temperature", DoubleType()), ("humidity", DoubleType()),
    ("category_1", StringType()), ("category_2", StringType()), ("status", StringType()),
    ("ingestion_timestamp", TimestampNTZType()), ("source_file", StringType()))

DEVICE_PACKETS = _s(
    ("device_id", StringType()), ("factory_id", StringType()),
    ("received_at", TimestampNTZType()), ("line", StringType()))

RISK_SCORES = _s(
    ("score_id", LongType()), ("factory_id", StringType()), ("sensor_node_id", StringType()),
    ("score_timestamp", TimestampNTZType()), ("risk_score", DoubleType()),
    ("confidence", DoubleType()), ("created_at", TimestampNTZType()))
