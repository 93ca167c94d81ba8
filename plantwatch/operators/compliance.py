"""Hourly, daily and weekly compliance facts and the views built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions import compliance_score_vector, reward_status, risk_level
from plantwatch.functions.timeparts import hour_start, ntz_literal, week_start
from plantwatch.operators.clean import first_per_key, valid_rows

BREACH_CATEGORIES = ["temperature", "humidity", "noise", "light", "vibration"]

# Breach tests of the hourly facts (Celsius, %RH, dBA, lux, m/s2).
HOURLY_BREACH_TESTS = {
    "temperature": lambda: (F.col("temperature_c") < 20) | (F.col("temperature_c") > 24.4),
    "humidity": lambda: (F.col("humidity_pct") < 20) | (F.col("humidity_pct") > 60),
    "noise": lambda: F.col("noise_dba") > 85,
    "light": lambda: F.col("light_lux") < 300,
    "vibration": lambda: F.col("vibration_ms2") > 2.5,
}

# Points lost per breach in the count-weighted hourly score.
BREACH_WEIGHTS = {"temperature": 8, "humidity": 5, "noise": 15, "light": 8, "vibration": 12}

HOURLY_KEYS = ["factory_id", "sensor_node_id", "hour_timestamp"]

MEANS = [("avg_temperature_c", "temperature_c"), ("avg_humidity_pct", "humidity_pct"),
         ("avg_noise_dba", "noise_dba"), ("avg_light_lux", "light_lux"),
         ("avg_vibration_ms2", "vibration_ms2")]


def breach_map(prefix_cols: dict[str, Column]) -> Column:
    """Map of all five breach categories to their counts (zeros included)."""
    parts = []
    for cat in BREACH_CATEGORIES:
        parts += [F.lit(cat), prefix_cols[cat].cast("bigint")]
    return F.create_map(*parts)


def with_hour(df: DataFrame, ts: str = "reading_timestamp") -> DataFrame:
    return df.withColumn("hour_timestamp", hour_start(ts))


def partial_aggs() -> list[Column]:
    """Mergeable per-hour sums and counts behind the hourly facts."""
    aggs = []
    for name, src in MEANS:
        aggs += [F.sum(src).alias(f"sum_{src}"), F.count(src).alias(f"n_{src}")]
    aggs += [F.count_if(test()).alias(f"{cat}_breaches")
             for cat, test in HOURLY_BREACH_TESTS.items()]
    return aggs


def hourly_partials(clean_valid: DataFrame) -> DataFrame:
    """Per-hour partial sums and counts (the batch form)."""
    return with_hour(clean_valid).groupBy(*HOURLY_KEYS).agg(*partial_aggs())


def breach_score(breaches: dict[str, Column]) -> Column:
    """Compliance score of an hour from its number of breaches in each category."""
    penalty = sum(breaches[cat] * BREACH_WEIGHTS[cat] for cat in BREACH_CATEGORIES)
    return F.greatest(F.lit(0.0), (100 - penalty).cast("double"))


def finish_hourly(partials: DataFrame) -> DataFrame:
    """Turn hourly partial sums and counts into the fact row."""
    cols = [F.col(k) for k in HOURLY_KEYS]
    for name, src in MEANS:
        cols.append(F.try_divide(F.col(f"sum_{src}"), F.col(f"n_{src}")).alias(name))
    cols += [F.col(f"{cat}_breaches").cast("bigint").alias(f"{cat}_breaches")
             for cat in BREACH_CATEGORIES]
    score = breach_score({cat: F.col(f"{cat}_breaches") for cat in BREACH_CATEGORIES})
    return (partials.select(*cols)
            .withColumn("compliance_score", score)
            .withColumn("risk_level", risk_level("compliance_score"))
            .withColumn("breach_details",
                        breach_map({c: F.col(f"{c}_breaches") for c in BREACH_CATEGORIES})))


def hourly_compliance(clean: DataFrame) -> DataFrame:
    """Hourly facts per (factory, node, hour) from valid cleaned readings.

    The aggregate is partial-then-final, so a factory holding a large share
    of all readings is combined map-side before the shuffle.
    """
    return finish_hourly(hourly_partials(valid_rows(clean)))


def hourly_compliance_vector(clean: DataFrame) -> DataFrame:
    """Hourly means scored with the tiered per-vector score instead of breach counts."""
    hourly = (with_hour(valid_rows(clean)).groupBy(*HOURLY_KEYS)
              .agg(*[F.avg(src).alias(name) for name, src in MEANS]))
    # Means are compared at 1e-9 so that summation order (which differs
    # between runs and engines) cannot move a mean across a limit.
    score = compliance_score_vector(*[F.round(F.col(name), 9) for name, _ in MEANS])
    return (hourly.withColumn("compliance_score", score)
                  .withColumn("risk_level", risk_level("compliance_score")))


def daily_compliance(hourly: DataFrame) -> DataFrame:
    """Daily facts per (factory, date) over the hourly rows of all nodes."""
    sums = {c: F.sum(f"{c}_breaches").alias(f"{c}_sum") for c in BREACH_CATEGORIES}
    daily = (hourly.groupBy("factory_id",
                            F.to_date("hour_timestamp").alias("compliance_date"))
             .agg(F.avg("compliance_score").alias("avg_compliance_score"),
                  F.min("compliance_score").alias("min_compliance_score"),
                  F.max("compliance_score").alias("max_compliance_score"),
                  *sums.values()))
    total = sum(F.col(f"{c}_sum") for c in BREACH_CATEGORIES)
    return daily.select(
        "factory_id", "compliance_date", "avg_compliance_score", "min_compliance_score",
        "max_compliance_score", total.cast("bigint").alias("total_breaches"),
        breach_map({c: F.col(f"{c}_sum") for c in BREACH_CATEGORIES}).alias("breach_breakdown"),
        risk_level("avg_compliance_score").alias("risk_level"))


def weekly_trend(daily: DataFrame) -> DataFrame:
    """Weekly trend per factory; Monday-start weeks, most frequent risk level
    (ties to the alphabetically smallest)."""
    return (daily.withColumn("week_start", week_start("compliance_date"))
            .groupBy("factory_id", "week_start")
            .agg(F.avg("avg_compliance_score").alias("weekly_avg_score"),
                 F.min("min_compliance_score").alias("weekly_min_score"),
                 F.sum("total_breaches").cast("bigint").alias("weekly_total_breaches"),
                 F.mode("risk_level", deterministic=True).alias("predominant_risk_level"),
                 F.count(F.lit(1)).alias("days_monitored")))


def breach_details_flat(hourly: DataFrame) -> DataFrame:
    """One row per hourly fact and breach category with a positive count."""
    return (hourly.select(*HOURLY_KEYS, "compliance_score",
                          F.explode("breach_details").alias("breach_category", "breach_count"))
            .filter(F.col("breach_count") > 0))


def breach_summary(flat: DataFrame, factory_id: str, start_date: dt.date,
                   end_date: dt.date) -> DataFrame:
    """Totals per breach category for one factory between two midnights (inclusive)."""
    start = ntz_literal(start_date)
    end = ntz_literal(end_date)
    hours = (end_date - start_date).days * 24
    rows = flat.filter((F.col("factory_id") == factory_id)
                       & F.col("hour_timestamp").between(start, end))
    return (rows.groupBy("breach_category")
            .agg(F.sum("breach_count").cast("bigint").alias("total_breaches"),
                 F.count_distinct("hour_timestamp").alias("breach_hours"))
            .withColumn("pct_of_hours",
                        F.try_divide(F.col("breach_hours") * 100.0, F.lit(float(hours)))
                        if hours else F.lit(None).cast("double")))


def public_summary(daily: DataFrame, factories: DataFrame) -> DataFrame:
    """Anonymized daily summary by country, region and sector (no factory identity)."""
    dims = factories.select("factory_id", "country", "region", "industry_sector")
    return (daily.join(dims, "factory_id")
            .groupBy("country", "region", "industry_sector", "compliance_date")
            .agg(F.count_distinct("factory_id").alias("factories_monitored"),
                 F.avg("avg_compliance_score").alias("region_avg_score"),
                 F.count_if(F.col("risk_level") == "LOW").alias("factories_low_risk"),
                 F.count_if(F.col("risk_level").isin("HIGH", "CRITICAL"))
                  .alias("factories_high_risk")))


def factory_dashboard(factories: DataFrame, hourly: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current status per active factory with its last 24 hours of facts.

    The 24-hour summary is aggregated per factory before it meets the
    dimension, and the latest row per factory is cut with a top-1 window, so
    no join multiplies hourly rows.
    """
    since = ntz_literal(as_of - dt.timedelta(hours=24))
    latest = first_per_key(hourly, ["factory_id"],
                           [F.col("hour_timestamp").desc(), F.col("sensor_node_id").asc_nulls_last()])
    latest = latest.select(
        "factory_id",
        F.col("hour_timestamp").alias("last_reading_time"),
        F.col("avg_temperature_c").alias("current_temp_c"),
        F.col("avg_humidity_pct").alias("current_humidity"),
        F.col("avg_noise_dba").alias("current_noise"),
        F.col("avg_light_lux").alias("current_light"),
        F.col("compliance_score").alias("current_compliance_score"),
        F.col("risk_level").alias("current_risk_level"))
    recent = (hourly.filter(F.col("hour_timestamp") >= since)
              .groupBy("factory_id")
              .agg(F.avg("compliance_score").alias("avg_score_24h"),
                   F.min("compliance_score").alias("min_score_24h"),
                   F.count_distinct("hour_timestamp").alias("active_hours_24h"),
                   F.sum(F.col("temperature_breaches") + F.col("noise_breaches")
                         + F.col("vibration_breaches")).cast("bigint")
                    .alias("critical_breaches_24h")))
    active = factories.filter(F.col("is_active")).select(
        "factory_id", "factory_name", "country", "region", "industry_sector")
    return (active.join(latest, "factory_id", "left")
            .join(recent, "factory_id", "left")
            .withColumn("active_hours_24h", F.coalesce("active_hours_24h", F.lit(0)).cast("bigint"))
            .withColumn("reward_status", reward_status("avg_score_24h"))
            .select("factory_id", "factory_name", "country", "region", "industry_sector",
                    "last_reading_time", "current_temp_c", "current_humidity", "current_noise",
                    "current_light", "current_compliance_score", "current_risk_level",
                    "avg_score_24h", "min_score_24h", "active_hours_24h",
                    "critical_breaches_24h", "reward_status"))
