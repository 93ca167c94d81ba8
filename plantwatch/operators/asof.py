"""As-of lookup: for each left row, the latest right row of the same key at or before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                value: str, right_order: list[str] | None = None,
                out: str | None = None, slice_seconds: int = 3600) -> DataFrame:
    """Every left row with the ``value`` of the latest right row of the same key whose
    ``right_ts <= left_ts`` (ties among right rows by ``right_order``), null when none.

    Spark has no as-of join, and one window per key would put a hot key into
    a single task. Both sides are bucketed by (key, time slice of
    ``slice_seconds``): within a bucket a
    running ``last(ignorenulls)`` over the merged, time-ordered rows answers
    left rows that have an earlier right row that day. The others take the
    value carried from the latest earlier slice, found with a window over one
    summary row per (key, slice). Left rows travel through as a struct, so no
    synthetic row id (which recomputation could change) is needed.
    """
    out = out or value
    order_cols = [right_ts] + (right_order or [])
    r = right.select(F.col(key).alias("_k"), F.col(right_ts).alias("_t"),
                     F.struct(*[F.col(c) for c in order_cols]).alias("_o"),
                     F.col(value).alias("_v"))
    o_type = r.schema["_o"].dataType
    v_type = r.schema["_v"].dataType
    row_type = F.struct(*[F.col(c) for c in left.columns])
    l_side = left.select(F.col(key).alias("_k"), F.col(left_ts).alias("_t"),
                         F.lit(1).alias("_side"), F.lit(None).cast(o_type).alias("_o"),
                         F.lit(None).cast(v_type).alias("_v"), row_type.alias("_row"))
    r_side = r.select("_k", "_t", F.lit(0).alias("_side"), "_o", "_v",
                      F.lit(None).cast(l_side.schema["_row"].dataType).alias("_row"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def slice_of(c: str):
        return F.floor(F.timestamp_diff("SECOND", epoch, F.col(c)) / slice_seconds)

    merged = r_side.unionByName(l_side).withColumn("_day", slice_of("_t"))
    w_day = (Window.partitionBy("_k", "_day").orderBy("_t", "_side", "_o")
             .rowsBetween(Window.unboundedPreceding, 0))
    in_day = (merged.withColumn("_has", F.max(1 - F.col("_side")).over(w_day))
              .withColumn("_in_day", F.last("_v", ignorenulls=True).over(w_day))
              .filter(F.col("_side") == 1)
              .select("_k", "_day", "_row", "_in_day", "_has"))
    day_end = (r.withColumn("_day", slice_of("_t")).groupBy("_k", "_day")
               .agg(F.max_by("_v", F.struct("_t", "_o")).alias("_end"))
               .withColumn("_has_end", F.lit(True)))
    days = in_day.select("_k", "_day").distinct().join(day_end, ["_k", "_day"], "full_outer")
    w_prev = (Window.partitionBy("_k").orderBy("_day")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = (days.withColumn("_carry", F.last(F.when(F.col("_has_end"), F.struct("_end")),
                                              ignorenulls=True).over(w_prev)["_end"])
             .select("_k", "_day", "_carry"))
    return (in_day.join(carry, ["_k", "_day"], "left")
            .select("_row.*", F.when(F.col("_has") == 1, F.col("_in_day"))
                    .otherwise(F.col("_carry")).alias(out)))
