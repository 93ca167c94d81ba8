"""Shapes of appended records and physical layout of written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.session import ensure_checkpoint_dir


def api_records_to_raw(records: DataFrame, ingested_at: Column | None = None,
                       first_id: int = 1) -> DataFrame:
    """Accepted API records as raw-reading rows: pressure hPa to kPa (0 or missing is null),
    the record kept as JSON payload text, absent metrics null. Ids are distinct from
    ``first_id`` on."""
    metrics = F.col("metrics")
    p = metrics["pressure"]
    return records.select(
        (F.monotonically_increasing_id() + first_id).alias("reading_id"),
        F.col("companyId").alias("factory_id"), F.col("deviceId").alias("sensor_node_id"),
        F.col("record_time").alias("reading_timestamp"),
        metrics["temperature"].alias("temperature_f"), metrics["humidity"].alias("humidity_pct"),
        metrics["airQuality"].alias("co2_ppm"),
        F.lit(None).cast("double").alias("pm25_mg_m3"),
        F.lit(None).cast("double").alias("pm10_mg_m3"),
        F.lit(None).cast("double").alias("voc_mg_m3"),
        metrics["noise"].alias("noise_dba"), metrics["lighting"].alias("light_lux"),
        metrics["vibration"].alias("vibration_ms2"),
        F.lit(None).cast("int").alias("proximity_value"),
        F.when(p.isNotNull() & (p != 0), p / 10).alias("pressure_kpa"),
        F.to_json(F.struct("deviceId", "companyId", "timestamp", "metrics")).alias("raw_payload"),
        (ingested_at if ingested_at is not None else F.col("record_time"))
        .cast("timestamp_ntz").alias("ingestion_timestamp"),
        F.lit(None).cast("string").alias("source_file"))


def risk_score_rows(posted: DataFrame) -> DataFrame:
    """Posted model scores (strings from the API) as typed risk-score rows."""
    return posted.select(
        F.col("score_id").cast("bigint"), "factory_id", "sensor_node_id",
        F.col("score_timestamp").cast("timestamp_ntz"),
        F.col("risk_score").try_cast("double").alias("risk_score"),
        F.col("confidence").try_cast("double").alias("confidence"),
        F.coalesce(F.col("created_at").cast("timestamp_ntz"),
                   F.col("score_timestamp").cast("timestamp_ntz")).alias("created_at"))


def abuse_report_rows(moderated: DataFrame) -> DataFrame:
    """Moderation records for the abuse table: flags kept, categories joined, no text."""
    cols = [c for c in moderated.columns if c != "text"]
    return moderated.select(*cols)


def assign_ids(df: DataFrame, order_by: list[str] | None = None, start: int = 1,
               name: str = "id") -> DataFrame:
    """Sequence ids.

    With an order, ids follow it exactly without a single-task window: the rows
    are range-sorted and checkpointed (so partitions are stable on recovery),
    each partition's row count gives its offset (a table of one row per
    partition), and rows are numbered within their partition. Without an order,
    unique increasing ids need no shuffle but depend on partitioning.
    """
    if not order_by:
        return df.withColumn(name, F.monotonically_increasing_id() + start)
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).alias("_offset"))
    numbered = ordered.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_rn") + (start - 1))
            .drop("_part", "_offset", "_rn"))


def clustered(df: DataFrame, cluster_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Physical clustering by (factory, time): range-partitioned and sorted, so written
    files have tight min/max statistics for row-group skipping."""
    if partitions:
        df = df.repartitionByRange(partitions, *cluster_cols)
    else:
        df = df.repartitionByRange(*cluster_cols)
    return df.sortWithinPartitions(*cluster_cols)
