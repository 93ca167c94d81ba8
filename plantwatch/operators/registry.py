"""Sensor-node registry maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.timeparts import ntz_literal
from plantwatch.operators.clean import first_per_key

NODE_COLUMNS = ["sensor_node_id", "factory_id", "node_type", "location_zone",
                "sensors_available", "firmware_version", "installed_date", "is_active",
                "last_seen"]


def upsert_node_last_seen(nodes: DataFrame, clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Registry with last_seen refreshed from readings and unknown nodes inserted.

    Plain Parquet has no MERGE, so the upsert is a full outer join on the key
    whose result replaces the registry; running it twice gives the same table.
    """
    at = ntz_literal(as_of)
    seen = first_per_key(
        clean.filter((F.col("reading_timestamp") <= at) & F.col("sensor_node_id").isNotNull()),
        ["sensor_node_id"], [F.col("reading_timestamp").desc(), F.col("reading_id").desc()],
    ).select("sensor_node_id", F.col("factory_id").alias("_seen_factory"),
             F.col("reading_timestamp").alias("_seen"))
    joined = nodes.select(*NODE_COLUMNS).join(seen, "sensor_node_id", "full_outer")
    known = F.col("is_active").isNotNull()
    return joined.select(
        "sensor_node_id",
        F.when(known, F.col("factory_id")).otherwise(F.col("_seen_factory")).alias("factory_id"),
        "node_type", "location_zone", "sensors_available", "firmware_version",
        "installed_date",
        F.when(known, F.col("is_active")).otherwise(F.lit(True)).alias("is_active"),
        F.greatest("last_seen", "_seen").alias("last_seen"))
