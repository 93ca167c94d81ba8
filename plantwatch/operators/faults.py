"""Faults of single sensors: values that are missing, out of range or stuck."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Column with the values of each sensor that a node may carry.
SENSORS = {"temperature": "temperature_f", "humidity": "humidity_pct", "co2": "co2_ppm", "pm25": "pm25_mg_m3",
           "pm10": "pm10_mg_m3", "voc": "voc_mg_m3", "noise": "noise_dba", "light": "light_lux",
           "vibration": "vibration_ms2", "proximity": "proximity_value", "pressure": "pressure_kpa"}
FLAGS = {"temperature": "TEMP_OUT_OF_RANGE", "humidity": "HUMIDITY_OUT_OF_RANGE", "co2": "NEGATIVE_CO2",
         "noise": "NOISE_OUT_OF_RANGE"}
DAY = ["sensor_node_id", "day"]


def _sensor_days(clean: DataFrame) -> DataFrame:
    """One row per node, day and sensor. A stretch of equal values (nulls skipped) that touches
    the start or end of the day has its length in ``head`` or ``tail``."""
    order = Window.partitionBy(*DAY).orderBy("reading_timestamp", "reading_id")
    before, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    rows = (clean.filter("sensor_node_id IS NOT NULL AND reading_timestamp IS NOT NULL")
            .select("sensor_node_id", F.to_date("reading_timestamp").alias("day"), "reading_timestamp", "reading_id",
                    "quality_flags", *[F.col(c).cast("double").alias(s) for s, c in SENSORS.items()])
            .withColumn("at", F.row_number().over(order))
            .withColumns({f"{s}_n": F.count(s).over(so_far) for s in SENSORS}
                         | {f"{s}_new": F.col(s).isNotNull() & ~F.col(s).eqNullSafe(F.last(s, True).over(before))
                            for s in SENSORS}))
    rows = rows.withColumns({f"{s}_start": F.last(F.when(F.col(f"{s}_new"), F.col(f"{s}_n")), True).over(so_far)
                             for s in SENSORS})
    summaries = []
    for s in SENSORS:
        value, n, start = F.col(s), F.col(f"{s}_n"), F.col(f"{s}_start")
        length = F.when(value.isNotNull(), n - start + 1)
        flagged = F.count_if(F.array_contains("quality_flags", FLAGS[s])) if s in FLAGS else F.lit(0)
        summaries.append(F.struct(
            F.lit(s).alias("sensor"), F.count_if(value.isNull()).alias("missing"), flagged.cast("long").alias("flagged"),
            (F.count(F.lit(1)) - F.coalesce(F.max(F.when(value.isNotNull(), F.col("at"))), F.lit(0))).alias("trailing"),
            F.count(value).alias("present"), F.max(length).alias("longest"),
            F.max(F.when(start == 1, length)).alias("head"), F.max_by(length, F.when(value.isNotNull(), n)).alias("tail"),
            F.min_by(value, F.when(value.isNotNull(), n)).alias("first_value"),
            F.max_by(value, F.when(value.isNotNull(), n)).alias("last_value")))
    return (rows.groupBy(*DAY).agg(F.count(F.lit(1)).alias("readings"), F.array(*summaries).alias("sensors"))
            .select(*DAY, "readings", F.inline("sensors")))


def sensor_fault_report(nodes: DataFrame, clean: DataFrame) -> DataFrame:
    """For each sensor of each active node: its readings, how many lack a value or are out of
    range, the longest stretch of equal values (nulls skipped), and how many readings came after
    the last value. Days are judged on their own first, so that a busy node spreads over tasks;
    stretches that cross midnight are then joined from one row per day."""
    days = _sensor_days(clean)
    sensor = Window.partitionBy("sensor_node_id", "sensor")
    order = sensor.orderBy("day")
    valued = F.when(F.col("present") > 0, F.col("day"))
    # A day's first stretch may continue the last one of the day before. Days in a row that are
    # one stretch throughout form a chain; only the first day of a chain can follow a tail.
    linked = (days.filter("present > 0").withColumn("whole", F.col("head") == F.col("present"))
              .withColumn("joins", F.coalesce(F.lag("last_value").over(order) == F.col("first_value"), F.lit(False)))
              .withColumns({"ahead": F.when(F.col("joins"), F.lag("tail").over(order)).otherwise(0),
                            "starts": F.when(F.col("joins") & F.lag("whole").over(order), 0).otherwise(1)})
              .withColumn("chain", F.sum("starts").over(order)))
    so_far = Window.partitionBy("sensor_node_id", "sensor", "chain").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stuck = (linked.withColumn("joined", F.first("ahead").over(so_far) + F.sum("head").over(so_far))
             .groupBy("sensor_node_id", "sensor").agg(F.max(F.greatest("longest", "joined")).alias("longest_stuck")))
    last = days.withColumn("last_day", F.max(valued).over(sensor))
    after = F.when(F.col("last_day").isNull() | (F.col("day") > F.col("last_day")), F.col("readings")).when(
        F.col("day") == F.col("last_day"), F.col("trailing")).otherwise(0)
    totals = last.groupBy("sensor_node_id", "sensor").agg(
        F.sum("readings").alias("readings"), F.sum("missing").alias("missing"), F.sum("flagged").alias("out_of_range"),
        F.sum(after).alias("missing_at_end"))
    carries = (nodes.filter("is_active").select("sensor_node_id", "factory_id", F.explode(
        F.array_distinct("sensors_available")).alias("sensor")).filter(F.col("sensor").isin(*SENSORS)))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (carries.join(totals, ["sensor_node_id", "sensor"], "left").join(stuck, ["sensor_node_id", "sensor"], "left")
            .select("sensor_node_id", "factory_id", F.col("sensor").alias("sensor_type"), *map(
                count, ["readings", "missing", "out_of_range", "longest_stuck", "missing_at_end"])))
