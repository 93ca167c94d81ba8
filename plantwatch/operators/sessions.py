"""Work-session analysis: per-metric statistics, warnings and insight cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions import noise_score, round_half_up
from plantwatch.functions.timeparts import ntz_literal

# Session rule per metric: (metric, reading column, lower bound, upper bound).
SESSION_RULES = [
    ("temperature", "temperature_f", 68.0, 76.0),
    ("humidity", "humidity_pct", 20.0, 60.0),
    ("airQuality", "co2_ppm", None, 1000.0),
    ("noise", "noise_dba", None, 85.0),
    ("lighting", "light_lux", 300.0, None),
]
SESSION_CAP = 1000


def session_rows(readings: DataFrame, factory_id: str, hours: int | None,
                 as_of: dt.datetime | None) -> DataFrame:
    """The factory's stored rows; with ``hours``, those of the last hours before
    ``as_of``, newest 1000 only (the session view's own limit)."""
    rows = readings.filter(F.col("factory_id") == factory_id)
    if hours is None:
        return rows
    since = ntz_literal(as_of - dt.timedelta(hours=hours))
    return (rows.filter(F.col("reading_timestamp") >= since)
            .orderBy(F.col("reading_timestamp").desc(), F.col("reading_id").desc())
            .limit(SESSION_CAP))


def _violation(x: Column, lo, hi) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (x < lo)
    if hi is not None:
        cond = cond | (x > hi)
    return cond


def session_stats(rows: DataFrame) -> DataFrame:
    """Five rows, one per metric: readings, non-null values, mean, violations, rate.

    One aggregate pass computes all metrics; the rate divides by every session
    row, nulls included."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (_, col, lo, hi) in enumerate(SESSION_RULES):
        x = F.col(col)
        aggs += [F.count(x).alias(f"v{i}"), F.avg(x).alias(f"m{i}"),
                 F.count_if(_violation(x, lo, hi)).alias(f"x{i}")]
    wide = rows.agg(*aggs)
    tall = wide.select(F.col("n"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(f"v{i}").alias("values"),
                 F.col(f"m{i}").alias("mean"), F.col(f"x{i}").alias("violations"))
        for i, (name, _, _, _) in enumerate(SESSION_RULES)])).alias("s"))
    return tall.select(
        "s.metric", F.col("n").alias("readings"), "s.values", "s.mean", "s.violations",
        F.try_divide(F.col("s.violations") * 100.0, F.col("n")).alias("violation_rate"))


def session_warnings(stats: DataFrame) -> DataFrame:
    """Metrics violated in more than a tenth of the session's readings."""
    upper = F.create_map(*[x for name, _, _, hi in SESSION_RULES if hi is not None
                           for x in (F.lit(name), F.lit(hi))])
    lower = F.create_map(*[x for name, _, lo, _ in SESSION_RULES if lo is not None
                           for x in (F.lit(name), F.lit(lo))])
    hi = F.try_element_at(upper, F.col("metric"))
    lo = F.try_element_at(lower, F.col("metric"))
    is_high = F.coalesce(hi.isNotNull() & (F.col("mean") > hi), F.lit(False))
    is_low = F.coalesce(lo.isNotNull() & (F.col("mean") < lo), F.lit(False))
    direction = F.when(is_high, "high").otherwise("low")
    return (stats.filter((F.col("violations") > 0.1 * F.col("readings")) & (F.col("values") > 0))
            .select("metric", "mean", round_half_up("violation_rate", 1).alias("violation_rate"),
                    is_high.alias("is_high"), is_low.alias("is_low"),
                    direction.alias("direction"),
                    F.when(F.col("violation_rate") > 50, "high").otherwise("medium")
                     .alias("severity"),
                    F.concat(F.col("metric"), F.lit("_"), direction).alias("advice_key")))


def session_values(rows: DataFrame, morale: Column | None = None) -> DataFrame:
    """One row of session values for the insight rules: morale, mean temperature (C),
    magnetic field, mean pressure (hPa) and the noise score of the mean level."""
    return rows.agg(
        (F.avg("temperature_f") - 32) * 5 / 9,
        F.avg(F.col("pressure_kpa") * 10),
        F.avg("noise_dba"),
        F.count(F.lit(1))).toDF("temperature_c", "pressure_hpa", "noise_dba", "readings") \
        .select((morale if morale is not None else F.lit(75.0)).alias("morale"),
                "temperature_c", F.lit(None).cast("double").alias("magnetic_ut"),
                "pressure_hpa", noise_score("noise_dba").alias("noise_score"), "readings")


def dashboard_risk(morale: Column, temp_f: Column, mag: Column, pressure: Column,
                   ns: Column) -> Column:
    """Dashboard risk in 0..1 from morale, temperature (F), magnetic field, pressure and
    the noise score; null inputs add nothing."""
    def pts(cond, v):
        return F.when(cond, F.lit(v)).otherwise(F.lit(0.0))

    risk = (F.when(morale < 60, 0.15).when(morale < 75, 0.05).otherwise(0.0)
            + pts((temp_f < 68) | (temp_f > 76), 0.1) + pts((temp_f < 65) | (temp_f > 80), 0.15)
            + pts(mag > 80, 0.1) + pts(mag > 120, 0.1)
            + pts((pressure < 990) | (pressure > 1030), 0.05)
            + F.when(ns > 70, (ns - 70) / 300).otherwise(0.0) + pts(ns > 85, 0.1))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), risk))


# Per metric: severe low, low, high and severe high limit (null: no such limit).
INSIGHT_LIMITS = {
    "noise_score": (None, None, 70.0, 85.0), "temperature_c": (14.0, 18.0, 28.0, 34.0),
    "magnetic_ut": (None, None, 80.0, 120.0), "pressure_hpa": (None, 990.0, 1030.0, None),
    "morale": (40.0, 60.0, None, None),
}
HIGH_RISK = 0.3
INSIGHT_ADVICE = {
    "noise_score_high": "Measure at the loudest machine, then shield it or shorten the shifts beside it.",
    "temperature_c_high": "Move heavy work to cooler hours and check that fresh air reaches the floor.",
    "temperature_c_low": "Heat the places where people stand longest and let crews take turns there.",
    "magnetic_ut_high": "Look for the cable or motor behind the field and move seats away from it.",
    "pressure_hpa_high": "Compare with the nearest weather station; a difference means blocked air exchange.",
    "pressure_hpa_low": "Compare with the nearest weather station; a difference means a leaking extractor.",
    "morale_low": "Ask each crew what changed since its last good week and act on the first answer.",
    "risk_high": "Work through the other cards by severity before the next shift starts.",
}


def _insight(metric: str, value: Column, crossed: Column, severe: Column) -> Column:
    """Card of one metric; ``crossed`` is the signed limit that it is beyond, as a struct of
    side and limit, or null within the limits. No card without a value."""
    advice = F.create_map(*[F.lit(x) for pair in INSIGHT_ADVICE.items() for x in pair])
    return F.when(value.isNotNull(), F.struct(
        F.lit(metric).alias("metric"),
        F.when(crossed.isNull(), "info").when(severe, "danger").otherwise("warning").alias("severity"),
        value.cast("double").alias("value"), crossed["limit"].alias("limit"),
        F.try_element_at(advice, F.concat(F.lit(f"{metric}_"), crossed["side"])).alias("advice")))


def session_insights(values: DataFrame) -> DataFrame:
    """Up to six insight cards per session row: one for each metric that has a value and one
    for the overall risk, with severity (info, warning, danger), value, the limit that the
    value crossed, and advice. Within the limits, limit and advice are null."""
    cards = []
    for metric, (severe_low, low, high, severe_high) in INSIGHT_LIMITS.items():
        v, crossed, severe = F.col(metric), F.lit(None), F.lit(False)
        for side, limit in (("high", high), ("low", low)):
            if limit is not None:
                beyond = v > limit if side == "high" else v < limit
                crossed = F.when(beyond, F.struct(F.lit(side).alias("side"), F.lit(limit).alias("limit"))
                                 ).otherwise(crossed)
        if severe_high is not None:
            severe = severe | (v > severe_high)
        if severe_low is not None:
            severe = severe | (v < severe_low)
        cards.append(_insight(metric, v, crossed, severe))
    risk = dashboard_risk(F.col("morale"), F.col("temperature_c") * 9 / 5 + 32, F.col("magnetic_ut"),
                          F.col("pressure_hpa"), F.col("noise_score"))
    above = F.when(risk >= HIGH_RISK, F.struct(F.lit("high").alias("side"), F.lit(HIGH_RISK).alias("limit")))
    cards.append(_insight("risk", risk, above, F.lit(True)))
    keep = [c for c in values.columns if c not in (*INSIGHT_LIMITS, "readings")]
    return (values.select(*keep, F.posexplode(F.array_compact(F.array(*cards))).alias("card", "c"))
            .select(*keep, (F.col("card") + 1).alias("card"), "c.*"))


# Advice shown with a session warning, by metric and direction.
SESSION_ADVICE = {
    "temperature_high": "Cool the work area: check ventilation and air conditioning, and schedule hydration breaks.",
    "temperature_low": "Warm the work area: check heating and provide insulated clothing and warm breaks.",
    "humidity_high": "Reduce humidity: improve ventilation or run dehumidifiers and check for leaks.",
    "humidity_low": "Raise humidity: check the air handling settings and consider humidifiers.",
    "airQuality_high": "Improve air exchange: increase ventilation and find the source of the CO2 build-up.",
    "airQuality_low": "Check the air-quality sensor: readings fell below the expected range.",
    "noise_high": "Reduce noise exposure: enforce hearing protection and rotate workers away from loud machines.",
    "noise_low": "Check the noise sensor: readings fell below the expected range.",
    "lighting_high": "Reduce glare: adjust fixtures or add shading at the work stations.",
    "lighting_low": "Improve lighting: replace failed fixtures and add task lighting at the work stations.",
}


def with_advice(warnings: DataFrame) -> DataFrame:
    """Session warnings with their advice text (a literal lookup, no join)."""
    table = F.create_map(*[F.lit(x) for kv in SESSION_ADVICE.items() for x in kv])
    return warnings.withColumn("advice", F.try_element_at(table, F.col("advice_key")))
