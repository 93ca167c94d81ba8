"""Cleaning of landed sensor readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions import f_to_c
from plantwatch.functions.timeparts import ntz_literal

METRICS = ["temperature_f", "humidity_pct", "co2_ppm", "pm25_mg_m3", "pm10_mg_m3",
           "voc_mg_m3", "noise_dba", "light_lux", "vibration_ms2"]

CLEAN_COLUMNS = [
    "reading_id", "factory_id", "sensor_node_id", "reading_timestamp", "temperature_f",
    "temperature_c", "humidity_pct", "co2_ppm", "pm25_mg_m3", "pm10_mg_m3", "voc_mg_m3",
    "noise_dba", "light_lux", "vibration_ms2", "proximity_value", "pressure_kpa",
    "is_valid", "quality_flags", "ingestion_timestamp",
]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() == 1`` lets Spark insert a partial window-group limit before
    the shuffle, so repeated keys are cut map-side and only one candidate per
    key and task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


# Remaining columns that break exact ties between deliveries of one id, so
# the kept row never depends on task order.
TIE_BREAK = ["factory_id", "sensor_node_id", "reading_timestamp"] + METRICS + [
    "proximity_value", "pressure_kpa"]


def delivery_order(columns: list[str]) -> list[Column]:
    """Order of the deliveries of one id: earliest first, ties by source file (null first)."""
    order = [F.col("ingestion_timestamp").asc(), F.col("source_file").asc_nulls_first()]
    return order + [F.col(c).asc_nulls_first() for c in TIE_BREAK if c in columns]


def dedupe_deliveries(readings: DataFrame) -> DataFrame:
    """One row per reading_id: the first delivery."""
    return first_per_key(readings, ["reading_id"], delivery_order(readings.columns))


def validity(co2: Column, temp_f: Column, humidity: Column, noise: Column) -> Column:
    """False only when a present value is impossible; nulls never invalidate."""
    bad = ((co2 < 0) | (temp_f < -40) | (humidity < 0) | (humidity > 100) | (noise < 0))
    return ~F.coalesce(bad, F.lit(False))


def quality_flags(co2: Column, temp_f: Column, humidity: Column, noise: Column,
                  ts: Column, as_of) -> Column:
    """Ordered list of the checks a reading fails (empty when none)."""
    checks = [
        ("NEGATIVE_CO2", co2 < 0),
        ("TEMP_OUT_OF_RANGE", (temp_f < -40) | (temp_f > 160)),
        ("HUMIDITY_OUT_OF_RANGE", (humidity < 0) | (humidity > 100)),
        ("NOISE_OUT_OF_RANGE", (noise < 0) | (noise > 200)),
        ("FUTURE_TIMESTAMP", ts > ntz_literal(as_of)),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))


def clean_rows(readings: DataFrame, as_of: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add Celsius, validity and quality flags to raw rows (no deduplication). Columns
    named in ``keep`` stay beside those of the cleaned table."""
    co2, t, h, n = (F.col(c) for c in ("co2_ppm", "temperature_f", "humidity_pct", "noise_dba"))
    return (readings
            .withColumn("temperature_c", f_to_c("temperature_f"))
            .withColumn("is_valid", validity(co2, t, h, n))
            .withColumn("quality_flags",
                        quality_flags(co2, t, h, n, F.col("reading_timestamp"), as_of))
            .select(*CLEAN_COLUMNS, *keep))


def clean_readings(readings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cleaned readings: one row per reading id, Celsius, validity and quality flags.

    Rerunning on its own output changes nothing: ids are already unique and
    the derived columns depend only on the copied ones.
    """
    cols = [c for c in CLEAN_COLUMNS if c in readings.columns] + (
        ["source_file"] if "source_file" in readings.columns else [])
    base = readings.select(*[c for c in dict.fromkeys(cols)
                             if c not in ("temperature_c", "is_valid", "quality_flags")])
    if "source_file" not in base.columns:
        base = base.withColumn("source_file", F.lit(None).cast("string"))
    return clean_rows(dedupe_deliveries(base), as_of)


def valid_rows(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("is_valid"))
