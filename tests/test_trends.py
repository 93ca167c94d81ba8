"""Restated days, noise dose, drift and score monitoring against result SQL and worked examples."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from plantwatch.operators.faults import SENSORS, sensor_fault_report
METRICS = ["temperature_c", "humidity_pct", "noise_dba", "light_lux", "vibration_ms2"]


def readings(spark, rows):
    """Valid readings from (node, time, arrival, one metric, its value)."""
    frame = spark.createDataFrame([("f", *r) for r in rows], "factory_id string, sensor_node_id string, reading_timestamp "
                                  "timestamp_ntz, ingestion_timestamp timestamp_ntz, metric string, value double")
    return frame.select("*", F.lit(True).alias("is_valid"), *[F.when(F.col("metric") == m, F.col("value")).alias(m) for m in METRICS])


def test_stuck_values_across_midnights(spark):
    """Made-up values of few kinds, with nulls, over days of few readings and days without any."""
    rng, rows, expected = random.Random(8), [], {}
    for node in map(str, range(40)):
        at, values = dt.datetime(2025, 1, 7), []
        for _ in range(rng.randint(1, 30)):
            at += dt.timedelta(hours=rng.choice([0, 5, 9, 14, 50]))
            values.append(rng.choice([None, 1.0, 1.0, 1.0, 2.0]))
            rows.append((len(rows), node, at, values[-1]))
        present = [v for v in values if v is not None]
        expected[node] = (len(values), len(values) - len(present), 0, max((len(list(g)) for _, g in groupby(present)), default=0),
                          next((i for i, v in enumerate(reversed(values)) if v is not None), len(values)))
    clean = spark.createDataFrame(rows, "reading_id long, sensor_node_id string, reading_timestamp timestamp_ntz, light_lux double")
    clean = clean.withColumns({c: F.lit(None).cast("double") for c in SENSORS.values() if c != "light_lux"}
                              | {"quality_flags": F.array().cast("array<string>")})
    nodes = spark.createDataFrame([(n, "f", True, ["light", "light", "radar"]) for n in [*expected, "new"]],
                                  "sensor_node_id string, factory_id string, is_active boolean, sensors_available array<string>")
    found = {r.sensor_node_id: tuple(r)[3:] for r in sensor_fault_report(nodes, clean).collect()}
    assert found == expected | {"new": (0, 0, 0, 0, 0)}
