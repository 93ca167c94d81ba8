"""Data-quality self-checks, table counts and recency checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plantwatch.operators.clean import clean_readings
from plantwatch.operators.compliance import HOURLY_KEYS, MEANS, daily_compliance, hourly_compliance
from plantwatch.session import materialize


def _check(name: str, found: DataFrame, expected) -> DataFrame:
    """One check row from a one-row DataFrame holding ``found``."""
    exp = expected if isinstance(expected, F.Column) else F.lit(expected)
    return found.select(F.lit(name).alias("test_name"),
                        F.col("found").cast("bigint").alias("found"),
                        exp.cast("bigint").alias("expected"))


def _duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys).count().filter(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("found")))


def _side_by_side(found: DataFrame, expected: DataFrame) -> DataFrame:
    """Two one-row, one-column frames as one row (found, exp), without a cross join."""
    both = (found.select(F.lit("found").alias("k"), "v")
            .unionByName(expected.select(F.lit("exp").alias("k"), "v")))
    return both.agg(F.max(F.when(F.col("k") == "found", F.col("v"))).alias("found"),
                    F.max(F.when(F.col("k") == "exp", F.col("v"))).alias("exp"))


def data_quality_report(raw: DataFrame, clean: DataFrame, hourly: DataFrame,
                        daily: DataFrame) -> DataFrame:
    """PASS/FAIL rows of the pipeline's self-checks."""
    total = F.aggregate(F.map_values("breach_breakdown"), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    clean_counts = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("co2_ppm") < 0) & F.col("is_valid")).alias("neg_co2"))
    expected_rows = raw.agg(F.count_distinct("reading_id").alias("exp"))
    checks = [
        _check("clean_duplicate_ids", _duplicate_keys(clean, ["reading_id"]), 0),
        _check("hourly_duplicate_keys", _duplicate_keys(hourly, HOURLY_KEYS), 0),
        _check("hourly_score_out_of_range",
               hourly.agg(F.count_if((F.col("compliance_score") < 0)
                                     | (F.col("compliance_score") > 100)).alias("found")), 0),
        _check("daily_breach_mismatch",
               daily.agg(F.count_if(F.col("total_breaches") != total).alias("found")), 0),
        _check("negative_co2_valid", clean_counts.select(F.col("neg_co2").alias("found")), 0),
        _check("clean_rows", _side_by_side(clean_counts.select(F.col("rows").alias("v")),
                                           expected_rows.select(F.col("exp").alias("v"))),
               F.col("exp")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("result", F.when(F.col("found") == F.col("expected"), "PASS")
                          .otherwise("FAIL"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its stored row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recent_rows(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest landed rows (a top-n, planned as TakeOrderedAndProject)."""
    return (readings.select("reading_id", "factory_id", "sensor_node_id", "reading_timestamp",
                            "ingestion_timestamp", "source_file")
            .orderBy(F.col("ingestion_timestamp").desc(), F.col("reading_id").desc(),
                     F.col("source_file").asc_nulls_first())
            .limit(n))


# Columns of the cleaned readings that the facts and the trace are made of.
TRACED = ["reading_id", "is_valid", "factory_id", "sensor_node_id", "reading_timestamp", *[source for _, source in MEANS]]
STAGES = "stage string, expected long, found long, result string"


def trace_readings_to_risk(readings: DataFrame, ingested: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Follow stored and newly ingested readings to the risk level of their factory and day.

    Returns the trace, one row per factory and reading date of the cleaned readings, and one
    PASS/FAIL row per stage: what the stage put out, counted while it ran, against what the
    trace holds of it. ``ingested`` readings get new ids after those of ``readings``, so
    repeated ones all count.
    """
    spark = readings.sparkSession
    next_id = (readings.agg(F.max("reading_id")).first()[0] or 0) + 1
    landed, cleaned, hours, days = (Observation(n) for n in ("landed", "cleaned", "hourly", "daily"))
    count = F.count(F.lit(1)).alias("n")
    new = materialize(ingested.observe(landed, count).withColumn("reading_id", F.monotonically_increasing_id() + next_id), "new-readings")
    stored = readings.select("reading_id").distinct().count()
    clean = clean_readings(readings.unionByName(new, allowMissingColumns=True), as_of).select(*TRACED)
    clean = materialize(clean.observe(cleaned, count), "clean")
    hourly = materialize(hourly_compliance(clean).observe(hours, count), "hourly")
    daily = materialize(daily_compliance(hourly).observe(days, count), "daily")

    key = ["factory_id", "reading_date"]
    rows = (clean.groupBy("factory_id", F.to_date("reading_timestamp").alias("reading_date"))
            .agg(F.count_if(F.col("reading_id") < next_id).alias("stored_readings"),
                 F.count_if(F.col("reading_id") >= next_id).alias("device_readings"), F.count_if("is_valid").alias("valid_readings")))
    nodes = hourly.groupBy("factory_id", F.to_date("hour_timestamp").alias("reading_date")).agg(count.alias("node_hours"))
    levels = daily.select("factory_id", F.col("compliance_date").alias("reading_date"), "avg_compliance_score", "risk_level")
    for facts in (nodes, levels):
        other = facts.withColumnsRenamed({k: f"_{k}" for k in key})
        same = F.col("factory_id").eqNullSafe(F.col("_factory_id")) & F.col("reading_date").eqNullSafe(F.col("_reading_date"))
        rows = rows.join(other, same, "left").drop(*[f"_{k}" for k in key])
    trace = materialize(rows.withColumn("node_hours", F.coalesce("node_hours", F.lit(0))).select(
        *key, "stored_readings", "device_readings", "valid_readings", "node_hours", "avg_compliance_score", "risk_level"), "trace")

    held = trace.agg(F.sum("stored_readings").alias("stored"), F.sum("device_readings").alias("device"), F.sum("node_hours").alias("hours"),
                     F.count("avg_compliance_score").alias("days"), F.count("risk_level").alias("levels"),
                     F.count_if(F.col("valid_readings") > 0).alias("valid_days")).first().asDict()
    held = {name: n or 0 for name, n in held.items()}
    both = held["stored"] + held["device"]
    checks = [("landed", stored + landed.get["n"], both), ("cleaned", cleaned.get["n"], both), ("hourly", hours.get["n"], held["hours"]),
              ("daily", days.get["n"], held["days"]), ("risk_level", held["valid_days"], held["levels"])]
    return trace, spark.createDataFrame([(s, e, f, "PASS" if e == f else "FAIL") for s, e, f in checks], STAGES)
