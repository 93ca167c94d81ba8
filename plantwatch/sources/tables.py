"""Landed raw tables, one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the compliance system, as their jobs receive them.
TABLES = (
    "sensor_readings", "device_packets", "risk_scores", "text_reports", "incidents",
    "factories", "sensor_nodes", "threshold_config", "air_quality_eu",
    "air_quality_uci", "beijing_pm25", "sml2010",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filter pushdown reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def landing_pattern(data_dir: str, name: str) -> str:
    """Path of one landed table for a stream: a pattern with the table's name as its only
    choice, since Spark streams a single file from a pattern but not from its plain path.
    A table that is a folder of files matches too."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
