"""Governance: masking, row access, point-in-time comparison, published reports, audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.timeparts import ntz_literal
from plantwatch.operators.rewards import PAYOUT_COLUMNS

CLEAR_ID_ROLES = ("ADMIN", "AUDITOR")
CLEAR_AMOUNT_ROLES = ("ADMIN", "FINANCE")
CLEAR_TRANSACTION_ROLES = ("ADMIN", "BLOCKCHAIN")
ALL_ROWS_ROLES = ("ADMIN", "AUDITOR")


def mask_factory_id(col: Column, role: str) -> Column:
    """Clear for admins and auditors, 'FAC-' + 8 hex digits of SHA-256 for analysts,
    hidden otherwise."""
    if role in CLEAR_ID_ROLES:
        return col
    if role == "ANALYST":
        return F.concat(F.lit("FAC-"), F.substring(F.sha2(col, 256), 1, 8))
    return F.lit("***MASKED***")


def mask_amount(col: Column, role: str) -> Column:
    """Clear for admins and finance, whole units for auditors, null otherwise."""
    if role in CLEAR_AMOUNT_ROLES:
        return col
    if role == "AUDITOR":
        return F.round(col, 0)
    return F.lit(None).cast("double")


def mask_transaction(col: Column, role: str) -> Column:
    """Clear for admins and the payment service; others see the first 8 and last 4 characters."""
    if role in CLEAR_TRANSACTION_ROLES:
        return col
    return F.concat(F.substring(col, 1, 8), F.lit("..."), F.substring(col, -4, 4))


def payout_ledger(payouts: DataFrame, role: str) -> DataFrame:
    """The payout table as ``role`` may see it; the role changes no other column and no row."""
    masked = {"factory_id": mask_factory_id, "reward_amount_usd": mask_amount, "transaction_id": mask_transaction}
    return payouts.select(*[masked[c](F.col(c), role).alias(c) if c in masked else c for c in PAYOUT_COLUMNS])


def masked_payouts(payouts: DataFrame, role: str) -> DataFrame:
    return payouts.select(
        mask_factory_id(F.col("factory_id"), role).alias("factory_id"),
        "compliance_date", "reward_type",
        mask_amount(F.col("reward_amount_usd"), role).alias("reward_amount_usd"),
        "compliance_period", "payout_status")


def row_access_by_region(daily: DataFrame, factories: DataFrame, role: str, user: str,
                         assignments: DataFrame) -> DataFrame:
    """Daily rows a user may read. ``assignments`` has columns (user, region)."""
    cols = ["factory_id", "compliance_date", "avg_compliance_score", "min_compliance_score",
            "max_compliance_score", "total_breaches", "risk_level"]
    if role in ALL_ROWS_ROLES:
        return daily.select(*cols)
    if role != "ANALYST":
        return daily.select(*cols).limit(0)
    regions = assignments.filter(F.col("user") == user).select("region")
    allowed = (factories.select("factory_id", "region")
               .join(regions, "region", "left_semi").select("factory_id"))
    return daily.join(allowed, "factory_id", "left_semi").select(*cols)


COMPARE_METRICS = [("Temperature (C)", "temperature_c"), ("Humidity (%)", "humidity_pct"),
                   ("Light (lux)", "light_lux"), ("Noise (dBA)", "noise_dba"),
                   ("Vibration (m/s2)", "vibration_ms2")]


def compare_points(clean: DataFrame, factory_id: str, as_of: dt.datetime,
                   minutes: int) -> DataFrame:
    """Last-hour means now versus as recorded ``minutes`` earlier, one row per metric.

    The cleaned table is append-only and stamps when each row was recorded,
    so an earlier state is a filter on that stamp. One conditional aggregate
    computes both points in a single pass.
    """
    at = ntz_literal(as_of)
    past_at = ntz_literal(as_of - dt.timedelta(minutes=minutes))
    rows = clean.filter((F.col("factory_id") == factory_id)
                        & (F.col("reading_timestamp")
                           >= ntz_literal(as_of - dt.timedelta(hours=1))))
    aggs = []
    for i, (_, col) in enumerate(COMPARE_METRICS):
        aggs.append(F.avg(F.when(F.col("ingestion_timestamp") <= at, F.col(col))).alias(f"c{i}"))
        aggs.append(F.avg(F.when(F.col("ingestion_timestamp") <= past_at, F.col(col)))
                    .alias(f"p{i}"))
    wide = rows.agg(*aggs)
    tall = wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(f"c{i}").alias("current_value"),
                 F.col(f"p{i}").alias("past_value"))
        for i, (name, _) in enumerate(COMPARE_METRICS)])).alias("m")).select("m.*")
    change = F.when(F.col("past_value") != 0,
                    (F.col("current_value") - F.col("past_value")) / F.col("past_value") * 100)
    return tall.withColumn("change_pct", change)


def _report_struct() -> Column:
    b = F.col("breach_breakdown")
    breakdown = F.struct(*[b.getItem(k).alias(k)
                           for k in sorted(["temperature", "humidity", "noise", "light",
                                            "vibration"])])
    fields = {
        "avg_score": F.col("avg_compliance_score"),
        "breach_breakdown": breakdown,
        "breaches": F.col("total_breaches"),
        "date": F.date_format("compliance_date", "yyyy-MM-dd"),
        "factory_id": F.col("factory_id"),
        "generated_at": F.date_format("generated_at", "yyyy-MM-dd'T'HH:mm:ss"),
        "max_score": F.col("max_compliance_score"),
        "min_score": F.col("min_compliance_score"),
        "risk_level": F.col("risk_level"),
    }
    return F.struct(*[v.alias(k) for k, v in sorted(fields.items())])


def publish_compliance_reports(daily: DataFrame, generated_at: dt.datetime,
                               factory_id: str | None = None,
                               report_date: dt.date | None = None) -> DataFrame:
    """Hashed report per selected factory-day.

    The report is the JSON of a struct whose fields are in sorted order at
    every level; null members are left out by ``to_json``. The hash is the
    hex SHA-256 of that text, so anyone holding the text can re-verify it.
    """
    rows = daily
    if factory_id is not None:
        rows = rows.filter(F.col("factory_id") == factory_id)
    if report_date is not None:
        rows = rows.filter(F.col("compliance_date") == F.lit(report_date))
    rows = rows.withColumn("generated_at", ntz_literal(generated_at))
    return (rows.withColumn("report_json", F.to_json(_report_struct()))
            .select("factory_id", F.col("compliance_date").alias("report_date"), "report_json",
                    F.sha2("report_json", 256).alias("report_hash"), "generated_at"))


def publication_audit_rows(reports: DataFrame) -> DataFrame:
    """Audit rows recording each publication (event REPORT_PUBLISHED)."""
    return reports.select(
        F.lit("REPORT_PUBLISHED").alias("event_type"), F.lit("SYSTEM").alias("actor"),
        "factory_id", "report_date", "report_hash", F.col("generated_at").alias("event_time"))


def verify_published_reports(reports: DataFrame, factories: DataFrame) -> DataFrame:
    dims = factories.select("factory_id", "country", "region")
    return (reports.join(dims, "factory_id")
            .select("report_date", "report_hash", "country", "region", "report_json",
                    (F.sha2("report_json", 256) == F.col("report_hash")).alias("hash_ok")))


def run_audit_record(clean: DataFrame, as_of: dt.datetime,
                     window: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    at = ntz_literal(as_of)
    since = ntz_literal(as_of - window)
    counted = clean.agg(F.count_if(F.col("ingestion_timestamp").between(since, at))
                        .alias("records_processed"))
    return counted.select(
        F.lit("PIPELINE_COMPLETE").alias("event_type"), F.lit("SYSTEM").alias("actor"),
        F.lit("SENSOR_DATA_PIPELINE").alias("job_name"), at.alias("completed_at"),
        "records_processed", F.lit("RAW").alias("source_schema"))


AUDIT_COLUMNS = ["event_type", "actor", "event_time", "details"]


def audit_event(spark, event_type: str, actor: str, event_time, details: dict) -> DataFrame:
    """One append-only audit row; ``details`` is stored as JSON text."""
    import json

    return spark.createDataFrame([(event_type, actor, event_time, json.dumps(details, sort_keys=True,
                                                                                default=str))],
                                 "event_type string, actor string, event_time timestamp_ntz, "
                                 "details string")


def append_audit(rows: DataFrame, path: str) -> None:
    """Append audit rows to the audit log (Parquet, partitioned by event date)."""
    (rows.withColumn("event_date", F.to_date("event_time"))
     .write.mode("append").partitionBy("event_date").parquet(path))


def export_public(daily: DataFrame, factories: DataFrame, path: str) -> None:
    """Write the anonymized daily summary to a shared export folder, by date."""
    from plantwatch.operators.compliance import public_summary

    (public_summary(daily, factories).write.mode("overwrite")
     .partitionBy("compliance_date").parquet(path))
