"""Silences of sensor nodes: stretches in which an active node sent no reading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.timeparts import ntz_literal

SILENCE = dt.timedelta(minutes=30)


def _minutes(start: Column, end: Column) -> Column:
    """Minutes between two zone-free timestamps."""
    parts = (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))
    return sum(F.extract(F.lit(unit), end - start).cast("double") * size for unit, size in parts) / 60


def seen_spans(readings: DataFrame, as_of: dt.datetime, silence: dt.timedelta = SILENCE) -> DataFrame:
    """First and last reading of each node in every ``silence``-long part of a day, up to
    ``as_of``. No silence fits into a part, so these few rows show all silences that the
    readings show; spans of several deliveries can simply be put together."""
    at = F.col("reading_timestamp")
    second = F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    return (readings.filter(at <= ntz_literal(as_of))
            .groupBy("sensor_node_id", F.to_date(at).alias("day"),
                     F.floor(second / int(silence.total_seconds())).alias("part"))
            .agg(F.min(at).alias("seen_from"), F.max(at).alias("seen_to")).drop("day", "part"))


def node_outages(nodes: DataFrame, spans: DataFrame, as_of: dt.datetime,
                 silence: dt.timedelta = SILENCE) -> DataFrame:
    """One row for each time an active node was silent for longer than ``silence``, whether
    it came back (``back_at``) or is still silent at ``as_of``. A node without any reading has
    one row without times. ``spans`` are those of :func:`seen_spans` and may overlap."""
    order = Window.partitionBy("sensor_node_id").orderBy("seen_from", "seen_to")
    last_seen, until = F.col("last_seen"), F.coalesce("back_at", ntz_literal(as_of))
    length = F.make_dt_interval(secs=F.lit(silence.total_seconds()))
    followed = spans.select(
        "sensor_node_id", F.lead("seen_from").over(order).alias("back_at"),
        F.max("seen_to").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("last_seen"))
    return (nodes.filter("is_active").select("sensor_node_id", "factory_id")
            .join(followed, "sensor_node_id", "left")
            .filter(last_seen.isNull() | (until > last_seen + length))
            .select("sensor_node_id", "factory_id", "last_seen", (last_seen + length).alias("alert_time"),
                    "back_at", _minutes(last_seen, until).alias("silent_minutes")))
