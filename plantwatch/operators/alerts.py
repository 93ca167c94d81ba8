"""Alert rows: critical hours, loud readings, offline nodes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.timeparts import ntz_literal


def _since(as_of: dt.datetime, delta: dt.timedelta):
    return ntz_literal(as_of - delta)


def critical_hour_alerts(hourly: DataFrame, as_of: dt.datetime,
                         lookback: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    return (hourly.filter((F.col("risk_level") == "CRITICAL")
                          & (F.col("hour_timestamp") >= _since(as_of, lookback)))
            .select("factory_id", "sensor_node_id", "hour_timestamp", "compliance_score"))


def noise_alerts(clean: DataFrame, as_of: dt.datetime, limit_dba: float = 90.0,
                 lookback: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    return (clean.filter((F.col("noise_dba") > limit_dba)
                         & (F.col("reading_timestamp") >= _since(as_of, lookback)))
            .select("reading_id", "factory_id", "sensor_node_id", "reading_timestamp",
                    "noise_dba"))


def last_seen(clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Newest reading time per node at or before ``as_of`` (partial aggregate)."""
    at = ntz_literal(as_of)
    return (clean.filter(F.col("reading_timestamp") <= at)
            .groupBy("sensor_node_id").agg(F.max("reading_timestamp").alias("last_seen")))


def offline_node_alerts(nodes: DataFrame, clean: DataFrame, as_of: dt.datetime,
                        silence: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Active nodes silent for longer than ``silence`` before ``as_of``, never-seen included."""
    seen = last_seen(clean, as_of)
    return (nodes.filter(F.col("is_active")).select("sensor_node_id", "factory_id")
            .join(seen, "sensor_node_id", "left")
            .filter(F.col("last_seen").isNull() | (F.col("last_seen") < _since(as_of, silence)))
            .withColumn("never_seen", F.col("last_seen").isNull()))
