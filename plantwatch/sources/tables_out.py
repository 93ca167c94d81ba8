"""Writers of the pipeline's tables: replace-by-day facts, rewritten registries,
quarantines, audit-backed publication and backfill merges.

Plain Parquet has no MERGE or in-place rewrite; every "update" writes the new
rows (staged under the checkpoint root when the target is also read) and then
replaces only the partitions it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions.timeparts import ntz_literal
from plantwatch.session import materialize
from plantwatch.sources.sinks import join_null_safe, touched_partitions, upsert_partitions
from plantwatch.sources.writers import assign_ids

# Room for the ids of one ingestion before those of the next millisecond begin.
IDS_PER_MILLISECOND = 10**6
# Raw columns that API records don't have.
ABSENT_FROM_API = {"pm25_mg_m3": "double", "pm10_mg_m3": "double", "voc_mg_m3": "double",
                   "proximity_value": "int", "source_file": "string"}


def replace_day(daily: DataFrame, path: str, day: dt.date) -> None:
    """Write one closed day of daily facts, replacing that day's partition only."""
    rows = daily.filter(F.col("compliance_date") == F.lit(day))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("compliance_date").parquet(path))


def refresh_weekly(spark: SparkSession, daily: DataFrame, weekly_path: str,
                   changed_days: DataFrame) -> None:
    """Recompute the weeks that contain ``changed_days`` (column compliance_date) and
    replace those week partitions of the weekly table."""
    from plantwatch.functions.timeparts import week_start
    from plantwatch.operators.compliance import weekly_trend

    weeks = changed_days.select(week_start("compliance_date").alias("week_start")).distinct()
    touched = daily.withColumn("_w", week_start("compliance_date")).join(
        weeks.withColumnRenamed("week_start", "_w"), "_w", "left_semi").drop("_w")
    upsert_partitions(spark, weekly_trend(touched), weekly_path, ["factory_id", "week_start"],
                      "week_start")


def rewrite_without(spark: SparkSession, path: str, keep) -> DataFrame:
    """Rewrite a table keeping only rows matching ``keep`` (a Column); the kept rows are
    staged first because a path cannot be overwritten while it is read."""
    current = spark.read.parquet(path)
    staged = materialize(current.filter(keep), "rewrite")
    staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def purge_abuse_table(spark: SparkSession, path: str, factory_id: str | None) -> DataFrame:
    """Remove one factory's moderation records (or all) from the abuse table."""
    if factory_id is None:
        keep = F.lit(False)
    else:
        keep = F.col("factory_id").isNull() | (F.col("factory_id") != factory_id)
    return rewrite_without(spark, path, keep)


def rewrite_registry(spark: SparkSession, registry_path: str, clean: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """Replace the node registry with its upserted version (last_seen refreshed,
    unknown nodes added)."""
    from plantwatch.operators.registry import upsert_node_last_seen

    nodes = spark.read.parquet(registry_path)
    staged = materialize(upsert_node_last_seen(nodes, clean, as_of), "registry")
    staged.write.mode("overwrite").parquet(registry_path)
    return spark.read.parquet(registry_path)


def merge_backfill(spark: SparkSession, late_rows: DataFrame, clean: DataFrame,
                   facts_path: str) -> None:
    """Merge readings into the hourly facts: the hours they belong to are recomputed from
    all cleaned rows of those keys and replace the stored rows, so merging twice changes
    nothing. Of a cleaned table partitioned by ``reading_date`` only their days are read."""
    from plantwatch.functions.timeparts import hour_start
    from plantwatch.operators.compliance import HOURLY_KEYS, hourly_compliance

    keys = (late_rows.select("factory_id", "sensor_node_id",
                             hour_start("reading_timestamp").alias("hour_timestamp"))
            .distinct())
    if "reading_date" in clean.columns:
        days = keys.select(F.to_date("hour_timestamp").alias("reading_date"))
        clean = touched_partitions(clean, days, "reading_date")
    affected = join_null_safe(clean.withColumn("hour_timestamp", hour_start("reading_timestamp")),
                              keys, HOURLY_KEYS, "left_semi").drop("hour_timestamp")
    facts = hourly_compliance(affected).withColumn("fact_date", F.to_date("hour_timestamp"))
    upsert_partitions(spark, facts, facts_path, HOURLY_KEYS, "fact_date")


def write_ingested(records: DataFrame, raw_path: str, quarantine_path: str,
                   ingested_at: dt.datetime) -> None:
    """Append accepted API records to the raw readings table (with payload text) and
    the rejected ones, with their reason, to a quarantine folder. Accepted rows get ids
    that count up from the millisecond of the ingestion, so no two appends share one."""
    from plantwatch.operators.packets import ingest_api_records

    ingested = ingest_api_records(records, with_payload=True)
    at = ntz_literal(ingested_at)
    accepted = ingested.filter(F.col("reject_reason").isNull()).drop("device_id", "reject_reason")
    millisecond = (ingested_at - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
    (assign_ids(accepted, ["reading_timestamp", "sensor_node_id"], millisecond * IDS_PER_MILLISECOND,
                "reading_id")
     .withColumns({c: F.lit(None).cast(t) for c, t in ABSENT_FROM_API.items()})
     .withColumn("ingestion_timestamp", at)
     .withColumn("reading_date", F.to_date("reading_timestamp"))
     .write.mode("append").partitionBy("reading_date").parquet(raw_path))
    (ingested.filter(F.col("reject_reason").isNotNull())
     .select("device_id", "reject_reason", at.alias("quarantined_at"))
     .write.mode("append").parquet(quarantine_path))


def write_incidents(loaded: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Loaded incidents as Parquet; rows whose date could not be read also quarantined."""
    loaded.write.mode("overwrite").parquet(table_path)
    loaded.filter(~F.col("date_ok")).write.mode("overwrite").parquet(quarantine_path)


def publish_reports(reports: DataFrame, reports_path: str, audit_path: str) -> None:
    """Append published reports and one REPORT_PUBLISHED audit row per report."""
    from plantwatch.operators.governance import publication_audit_rows

    reports.write.mode("append").partitionBy("report_date").parquet(reports_path)
    audit = publication_audit_rows(reports).withColumn("event_date", F.to_date("event_time"))
    audit.write.mode("append").partitionBy("event_date").parquet(audit_path)
