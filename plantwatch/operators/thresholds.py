"""Safety-threshold configuration: nested JSON revisions to tall limit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
SKIPPED_MEMBERS = ("unit", "sources")

# Threshold metric -> reading column it limits.
METRIC_COLUMNS = {
    "temperature": "temperature_f", "humidity": "humidity_pct", "co2": "co2_ppm",
    "pm25": "pm25_mg_m3", "noise": "noise_dba", "lighting": "light_lux",
    "vibration": "vibration_ms2", "pressure": "pressure_kpa",
}


def _members(v: F.Column) -> F.Column:
    """Object members of a variant as map<string, variant> (null when not an object)."""
    return F.from_json(F.to_json(v), "map<string,variant>")


def select_revision(config: DataFrame, revision: str | None = None) -> DataFrame:
    """The named revision, or the latest published one (a top-1, not a global sort)."""
    if revision is not None:
        return config.filter(F.col("revision") == revision)
    return config.orderBy(F.col("published_at").desc(), F.col("config_id").desc()).limit(1)


def load_thresholds(config: DataFrame, revision: str | None = None) -> DataFrame:
    """One row per numeric limit of a revision: metric, unit, limit name, value, raw block.

    A top-level object with a ``unit`` is a metric block; a top-level object
    without one (air quality) holds metric blocks one level deeper.
    """
    top = (select_revision(config, revision)
           .select("config_id", F.explode(F.from_json("body", "map<string,variant>"))
                   .alias("key", "v"))
           .filter(F.col("key") != "_meta")
           .withColumn("m", _members(F.col("v"))))
    direct = top.filter(F.col("m").getItem("unit").isNotNull()).select(
        "config_id", F.col("key").alias("metric"), F.col("v").alias("block"))
    nested = (top.filter(F.col("m").isNotNull() & F.col("m").getItem("unit").isNull())
              .select("config_id", F.explode("m").alias("metric", "block"))
              .filter(_members(F.col("block")).getItem("unit").isNotNull()))
    blocks = direct.unionByName(nested)
    rows = blocks.select(
        "config_id", "metric",
        F.try_variant_get("block", "$.unit", "string").alias("unit"),
        F.to_json("block").alias("raw_block"),
        F.explode(_members(F.col("block"))).alias("threshold_type", "value"))
    return (rows.filter(~F.col("threshold_type").isin(*SKIPPED_MEMBERS)
                        & F.schema_of_variant("value").rlike(NUMERIC))
            .select("config_id", "metric", "unit", "threshold_type",
                    F.try_variant_get("value", "$", "double").alias("threshold_value"),
                    "raw_block"))


def threshold_breaches(clean: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Every reading value beyond a configured limit, one row per (reading, metric, limit).

    Readings are unpivoted to (metric, value) and joined to the limit rows of
    one revision; that table is a few dozen rows, bounded by one config body,
    so it is broadcast. Limits whose name contains 'min' are lower bounds.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
        for m, c in METRIC_COLUMNS.items()]))
    tall = (clean.select("reading_id", "factory_id", "reading_timestamp", pairs.alias("p"))
            .select("reading_id", "factory_id", "reading_timestamp", "p.metric", "p.value")
            .filter(F.col("value").isNotNull()))
    limits = thresholds.select("metric", "threshold_type", "threshold_value")
    lower = F.col("threshold_type").contains("min")
    breach = F.when(lower, F.col("value") < F.col("threshold_value")).otherwise(
        F.col("value") > F.col("threshold_value"))
    return (tall.join(F.broadcast(limits), "metric").filter(breach)
            .select("reading_id", "factory_id", "reading_timestamp", "metric", "threshold_type",
                    "value", "threshold_value"))


# Configured metric -> model channel, and the unit conversion applied to its limits.
CHANNEL_OF = {"temperature": ("temperature_c", lambda v: (v - 32) * 5 / 9),
              "humidity": ("humidity_pct", lambda v: v),
              "pressure": ("pressure_hpa", lambda v: v * 10),
              "lighting": ("light_lux", lambda v: v)}


def threshold_bounds(thresholds: DataFrame) -> DataFrame:
    """(low, high) per model channel from one revision's limits.

    Lower bounds are the largest limit whose name contains 'min', upper bounds
    the smallest 'max' limit; a channel with only one kind is one-sided.
    Temperatures are converted from F to C and kPa pressures to hPa.
    """
    lower = F.col("threshold_type").contains("min")
    upper = F.col("threshold_type").contains("max")
    rows = thresholds.filter(F.col("metric").isin(*CHANNEL_OF))
    conv = None
    for metric, (_, fn) in CHANNEL_OF.items():
        v = fn(F.col("threshold_value"))
        conv = F.when(F.col("metric") == metric, v) if conv is None else conv.when(
            F.col("metric") == metric, v)
    chan = None
    for metric, (channel, _) in CHANNEL_OF.items():
        chan = (F.when(F.col("metric") == metric, F.lit(channel)) if chan is None
                else chan.when(F.col("metric") == metric, F.lit(channel)))
    return (rows.withColumn("channel", chan).withColumn("v", conv)
            .groupBy("channel")
            .agg(F.max(F.when(lower, F.col("v"))).alias("low"),
                 F.min(F.when(upper, F.col("v"))).alias("high")))
