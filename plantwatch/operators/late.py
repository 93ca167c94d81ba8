"""Readings that arrive after the event-time watermark has passed their hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.timeparts import hour_start
from plantwatch.operators.clean import valid_rows


def late_readings(clean: DataFrame, delay: dt.timedelta = dt.timedelta(hours=2),
                  slice_seconds: int = 60) -> DataFrame:
    """Valid readings whose hour had closed under the watermark when they arrived.

    In arrival order (ingestion time, then id) the watermark before a row is the
    greatest event time seen so far minus ``delay``. A running maximum over one
    global order would run in a single task, so it is computed as a chunked
    scan: per ingestion time slice (a minute by default) a running maximum of
    the slice's earlier rows, combined with the maximum carried from all earlier
    slices, which comes from one summary row per slice.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    slice_id = F.floor(F.timestamp_diff("SECOND", epoch, F.col("ingestion_timestamp"))
                       / slice_seconds)
    rows = (valid_rows(clean)
            .select("reading_id", "factory_id", "sensor_node_id", "reading_timestamp",
                    "ingestion_timestamp")
            .withColumn("_day", slice_id))
    w = (Window.partitionBy("_day").orderBy("ingestion_timestamp", "reading_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_seen_today", F.max("reading_timestamp").over(w))
    days = rows.groupBy("_day").agg(F.max("reading_timestamp").alias("_day_max"))
    # One row per ingestion slice: the running maximum over slices is a small window.
    carry = days.withColumn("_carry", F.max("_day_max").over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))).select("_day", "_carry")
    seen = F.greatest(F.col("_seen_today"), F.col("_carry"))
    watermark = F.timestamp_add("SECOND", F.lit(-int(delay.total_seconds())), seen)
    hour_end = F.timestamp_add("HOUR", F.lit(1), hour_start("reading_timestamp"))
    return (rows.join(F.broadcast(carry), "_day", "left")
            .withColumn("watermark", watermark)
            .filter(hour_end <= F.col("watermark"))
            .select("reading_id", "factory_id", "sensor_node_id", "reading_timestamp",
                    "ingestion_timestamp", "watermark"))
