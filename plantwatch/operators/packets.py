"""Serial device packets: decoding, smoothing, throttling, bridge records, API intake."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from plantwatch.functions.parsing import parse_as_item, whole_item
from plantwatch.functions import c_to_f, round_half_up
from plantwatch.functions.packets import (
    estimate_co2, estimate_humidity, light_from_clear, magnitude, mic_rms_to_dba, pressure_hpa,
)
from plantwatch.operators.chunked import OrderedFold, chunked_fold
from plantwatch.operators.parallel import spread_for_cpu

NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

DECODED_COLUMNS = ["device_id", "factory_id", "received_at", "layout", "temperature_f",
                   "humidity_pct", "co2_ppm", "mic_rms", "light_lux", "pressure_hpa",
                   "vibration_ms2", "magnetic_ut"]

# API metrics a record must carry (a JSON null counts as carried).
REQUIRED_METRICS = ["temperature", "humidity", "airQuality", "noise", "lighting"]
API_METRICS = REQUIRED_METRICS + ["pressure", "vibration", "magnetic_uT"]


def _num(v: Column, path: str) -> Column:
    """Numeric JSON value at ``path`` as double; null when absent or not a number."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field).rlike(NUMERIC),
                  F.try_variant_get(v, path, "double"))


def _present(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant").isNotNull()


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once a row. A plain column would be computed
    again for each of the columns and filters that use it."""
    return df.withColumn(name, F.explode(F.array(value)))


def _read_apart(df: DataFrame, name: str, source: str, read: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``read`` of the column ``source``, computed once a row in a function of its own.
    Many JSON fields read in place make the generated method so long that the JVM never compiles it."""
    return df.withColumn(name, F.explode(F.transform(F.array(source), read)))


def classify_lines(packets: DataFrame) -> DataFrame:
    """Parse each line once and label it: layout A, layout B or a drop reason."""
    line = F.trim(F.col("line"))
    parsed = F.when(line.startswith("{") & ~line.contains('"err"') & ~line.contains('"status"'), parse_as_item(line))
    df = _computed(spread_for_cpu(packets), "_item", parsed)
    df = _computed(df, "_v", whole_item(line, F.col("_item"))).drop("_item")
    v = F.col("_v")
    is_a = (F.schema_of_variant(F.try_variant_get(v, "$.temp_c", "variant")).rlike(NUMERIC)
            & (_present(v, "$.ts_ms") | _present(v, "$.accel")))
    is_b = _present(v, "$.metrics") & _present(v, "$.deviceId") & _present(v, "$.companyId")
    reason = (F.when(v.isNotNull(), F.when(F.col("layout").isNull(), "unknown_layout"))
              .when(line == "", "empty")
              .when(~line.startswith("{"), "not_json")
              .when(line.contains('"err"'), "error_line")
              .when(line.contains('"status"'), "status_line")
              .otherwise("malformed_json"))
    return (_computed(df, "layout", F.when(is_a, "A").when(is_b, "B"))
            .withColumn("drop_reason", reason))


# Where the numbers of a line stand, by layout; those of layout A by the object that holds them.
NUMBERS_A = {"": ["temp_c", "pressure_hPa", "mic_rms"], "color": ["c"], "accel": ["x", "y", "z"], "mag": ["mag_uT"]}
PATHS_B = {"temperature_f": "$.metrics.temperature", "humidity_pct": "$.metrics.humidity",
           "co2_ppm": "$.metrics.airQuality", "light_lux": "$.metrics.lighting",
           "pressure_hpa": "$.metrics.pressure", "vibration_ms2": "$.metrics.vibration",
           "magnetic_ut": "$.metrics.magnetic_uT", "noise_dba": "$.metrics.noise"}


def _numbers(v: Column, paths: dict[str, str]) -> Column:
    return F.struct(*[_num(v, path).alias(name) for name, path in paths.items()])


# How a field starts whose value is a text or a truth value, which a cast would turn into a number.
# A space may hide one. Devices send none, and searching for a pattern takes longer than all of these.
NOT_PLAIN = [':"', ":t", ":f", ": ", ":\t", ":\n", ":\r"]


def _numbers_a(v: Column, plain: Column) -> Column:
    """Numbers of a layout-A line, nested as there. A ``plain`` line has neither texts nor truth
    values, so one cast reads all its numbers; in others each value's type is looked at first."""
    def nested(number: Callable[[str, str], object], group: Callable[[str, list], object]) -> list:
        return [f for held, names in NUMBERS_A.items()
                for f in ([number("$", n) for n in names] if not held else
                          [group(held, [number(f"$.{held}", n) for n in names])])]

    types = nested(lambda at, n: f"{n}: double", lambda held, inner: f"{held}: struct<{', '.join(inner)}>")
    each = nested(lambda at, n: _num(v, f"{at}.{n}").alias(n), lambda held, inner: F.struct(*inner).alias(held))
    return F.when(plain, F.try_variant_get(v, "$", f"struct<{', '.join(types)}>")).otherwise(F.struct(*each))


def _api_fields(v: Column) -> Column:
    """Who sent an API-shaped line, and which metrics it carries."""
    filled = F.schema_of_variant(F.try_variant_get(v, "$.metrics", "variant")) != "OBJECT<>"
    return F.struct(F.try_variant_get(v, "$.deviceId", "string").alias("api_device_id"),
                    F.try_variant_get(v, "$.companyId", "string").alias("api_company_id"),
                    (_present(v, "$.metrics") & filled).alias("has_metrics"),
                    *[_present(v, f"$.metrics.{m}").alias(f"has_{m}") for m in API_METRICS])


def _decode_a(n: Column) -> dict[str, Column]:
    p, mic, accel = pressure_hpa(n["pressure_hPa"]), n["mic_rms"], n["accel"]
    return {
        "temperature_f": c_to_f(n["temp_c"]),
        "humidity_pct": estimate_humidity(n["temp_c"], p),
        "co2_ppm": estimate_co2(mic),
        "mic_rms": mic,
        "light_lux": light_from_clear(n["color"]["c"]),
        "pressure_hpa": p,
        "vibration_ms2": magnitude(accel["x"], accel["y"], accel["z"]),
        "magnetic_ut": round_half_up(n["mag"]["mag_uT"], 1),
        "noise_dba": F.lit(None).cast("double"),
    }


def decode_lines(packets: DataFrame) -> DataFrame:
    """Kept lines as typed rows, with the line text, API fields and metric presence
    flags that the bridge and the API intake need."""
    df = classify_lines(packets).filter(F.col("drop_reason").isNull())
    is_a = F.col("layout") == "A"
    df = df.withColumn("_plain", ~reduce(or_, [F.col("line").contains(start) for start in NOT_PLAIN]))
    df = _read_apart(df, "_f", "_v", lambda v: F.struct(
        F.when(is_a, _numbers_a(v, F.col("_plain"))).alias("a"),
        F.when(~is_a, F.struct(_numbers(v, PATHS_B).alias("n"), _api_fields(v).alias("api"))).alias("b")))
    a, b = _decode_a(F.col("_f.a")), F.col("_f.b.n")
    cols = [F.col(c) for c in ("device_id", "factory_id", "received_at", "layout", "line")]
    cols += [F.when(is_a, a[k]).otherwise(b[k] if k in PATHS_B else F.lit(None)).alias(k) for k in a]
    cols += [F.col(f"_f.b.api.{c}") for c in ("api_device_id", "api_company_id")]
    cols += [F.when(is_a, F.lit(True)).otherwise(F.col(f"_f.b.api.{c}")).alias(c)
             for c in ("has_metrics", *[f"has_{m}" for m in API_METRICS])]
    return df.select(*cols)


def decode_device_packets(packets: DataFrame) -> DataFrame:
    """Typed metric rows of the kept device lines (both layouts)."""
    return decode_lines(packets).select(*DECODED_COLUMNS)


def dropped_line_counts(packets: DataFrame) -> DataFrame:
    """Side output: how many lines were dropped, by reason."""
    return (classify_lines(packets).filter(F.col("drop_reason").isNotNull())
            .groupBy("drop_reason").count())


EWMA_ALPHA = 0.4
EWMA_START = 45.0
# Rows folded per window frame: older terms weigh (1 - alpha)^100 < 1e-22 relative,
# below double precision, so the frame is exact in floating point.
EWMA_FRAME = 100


def _fold_ewma(values: Column, start: Column) -> Column:
    return F.aggregate(values, start,
                       lambda s, x: F.lit(EWMA_ALPHA) * x + F.lit(1 - EWMA_ALPHA) * s)


def ewma_noise_smoothing(decoded: DataFrame) -> DataFrame:
    """Per device EWMA of the microphone-derived dBA, rounded half up to 0.1.

    The recurrence ``s = a x + (1 - a) s`` is linear, so it is computed as a
    scan in chunks instead of one ordered pass per device: each (device, day)
    chunk folds its own rows from zero (a bounded row frame), one summary row
    per chunk gives the state carried in from earlier days, and each row adds
    ``(1 - a)^position * carry``. A device holding a large share of packets is
    thus spread over its days.
    """
    rows = (decoded.filter(F.col("layout") == "A")
            .withColumn("raw_dba", mic_rms_to_dba("mic_rms"))
            .withColumn("_day", F.to_date("received_at")))
    w = Window.partitionBy("device_id", "_day").orderBy("received_at", "line")
    local = (rows.withColumn("_pos", F.row_number().over(w))
             .withColumn("_local", _fold_ewma(
                 F.collect_list("raw_dba").over(w.rowsBetween(-(EWMA_FRAME - 1), 0)),
                 F.lit(0.0))))
    decay = F.lit(1 - EWMA_ALPHA)
    chunks = (local.groupBy("device_id", "_day")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.max_by("_local", "_pos").alias("_end")))
    wd = Window.partitionBy("device_id").orderBy("_day")
    chunks = chunks.withColumn(
        "_before", F.coalesce(F.sum("_n").over(wd.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    prior = F.collect_list(F.struct(F.col("_end").alias("e"),
                                    (F.col("_before") + F.col("_n")).alias("after")))
    chunks = chunks.withColumn(
        "_carry",
        F.pow(decay, F.col("_before")) * EWMA_START + F.aggregate(
            prior.over(wd.rowsBetween(-EWMA_FRAME, -1)), F.lit(0.0),
            lambda acc, c: acc + c["e"] * F.pow(decay, F.col("_before") - c["after"])))
    smoothed = (local.join(chunks.select("device_id", "_day", "_carry"), ["device_id", "_day"])
                .withColumn("_s", F.col("_local") + F.pow(decay, F.col("_pos")) * F.col("_carry")))
    keep = [c for c in decoded.columns if c != "noise_dba"]
    return smoothed.select(*keep, "raw_dba", round_half_up("_s", 1).alias("noise_dba"))


# Forwarding rules of the bridge: minimum gap and similarity tolerances.
THROTTLE_MS = 2000
SIMILAR = {"temperature_f": 1.0, "humidity_pct": 2.0, "noise_dba": 2.0, "light_lux": 20.0,
           "pressure_hpa": 5.0, "vibration_ms2": 0.1}
SIMILAR_MAGNETIC = 5.0

FORWARD_COLUMNS = ["device_id", "factory_id", "received_at", "temperature_f", "humidity_pct",
                   "co2_ppm", "noise_dba", "light_lux", "pressure_hpa", "vibration_ms2",
                   "magnetic_ut"]
FORWARD_STRUCT = StructType(
    [StructField("device_id", StringType()), StructField("factory_id", StringType()),
     StructField("received_at", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in FORWARD_COLUMNS[3:]])
FORWARD_SCHEMA = ("device_id string, factory_id string, received_at timestamp_ntz, "
                  "temperature_f double, humidity_pct double, co2_ppm double, noise_dba double, "
                  "light_lux double, pressure_hpa double, vibration_ms2 double, "
                  "magnetic_ut double")


COMPARED = list(SIMILAR) + ["magnetic_ut"]
TOLERANCES = list(SIMILAR.values())


def _similar(a: list, b: list) -> bool:
    """Whether two packets, given by their plain ``COMPARED`` values, differ in no value by more than allowed."""
    for x, y, tolerance in zip(a, b, TOLERANCES):
        if abs((x or 0.0) - (y or 0.0)) > tolerance:
            return False
    if a[-1] is None or b[-1] is None:
        return a[-1] is b[-1]
    return abs(a[-1] - b[-1]) <= SIMILAR_MAGNETIC


def _forward(rows: Iterable[tuple], state: dict | None) -> tuple[list[bool], dict | None]:
    """Throttle on the last passed time, then drop packets similar to the last
    forwarded one. State = (last pass time, compared values of the last sent packet)."""
    last_pass = state["last_pass"] if state else None
    last_sent = [state["last_sent"][c] for c in COMPARED] if state and state["last_sent"] else None
    keep = []
    for row in rows:
        if last_pass is not None and row[0] - last_pass < THROTTLE_MS * 1000:
            keep.append(False)
            continue
        last_pass, values = row[0], [None if v != v else v for v in row[1:]]
        new = last_sent is None or not _similar(values, last_sent)
        if new:
            last_sent = values
        keep.append(new)
    sent = None if last_sent is None else dict(zip(COMPARED, last_sent))
    return keep, None if last_pass is None else {"last_pass": last_pass, "last_sent": sent}


forward_fold = OrderedFold(_forward, order=["received_at", "line"], reads=["received_at", *COMPARED],
                           columns=FORWARD_COLUMNS)


def forward_packets(pdf: pd.DataFrame) -> pd.DataFrame:
    """The forwarding fold over one device's whole history."""
    return forward_fold(pdf, None)[0]


def dedupe_similar_packets(smoothed: DataFrame) -> DataFrame:
    """Layout-A packets that pass the 2 s throttle and differ from the last forwarded one.

    ``smoothed`` is the output of :func:`ewma_noise_smoothing`. Both decisions
    depend on the last kept packet, so this is an ordered fold, run per
    (device, day) chunk with the carried throttle and last-sent state
    (:func:`plantwatch.operators.chunked.chunked_fold`) over only the columns
    it compares.
    """
    a = smoothed.select(*FORWARD_COLUMNS, "line")
    return chunked_fold(a, "device_id", "received_at", forward_fold, FORWARD_STRUCT,
                        entry_matters=forward_entry_matters)


def forward_entry_matters(entry: Column, first: Column) -> Column:
    """A carried forwarding state changes a chunk only if the chunk's first packet is
    throttled by it or similar to its last sent packet; otherwise that packet is
    forwarded either way and both folds continue identically."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    last_pass = F.get_json_object(entry, "$.last_pass").cast("bigint")
    first_us = F.timestamp_diff("MICROSECOND", epoch, first["received_at"])
    throttled = F.coalesce(first_us - last_pass < THROTTLE_MS * 1000, F.lit(False))

    def sent(c):
        return F.get_json_object(entry, f"$.last_sent.{c}").cast("double")

    similar = F.get_json_object(entry, "$.last_sent").isNotNull()
    for c, tol in SIMILAR.items():
        similar = similar & (F.abs(F.coalesce(first[c], F.lit(0.0))
                                   - F.coalesce(sent(c), F.lit(0.0))) <= tol)
    m_first, m_sent = first["magnetic_ut"], sent("magnetic_ut")
    similar = similar & ((m_first.isNull() & m_sent.isNull())
                         | (m_first.isNotNull() & m_sent.isNotNull()
                            & (F.abs(m_first - m_sent) <= SIMILAR_MAGNETIC)))
    return throttled | similar


RECORD_COLUMNS = ["device_id", "factory_id", "record_time", "layout", "temperature_f",
                  "humidity_pct", "co2_ppm", "noise_dba", "light_lux", "pressure_hpa",
                  "vibration_ms2", "magnetic_ut"]


def bridge_records(decoded: DataFrame, forwarded: DataFrame) -> DataFrame:
    """API records the bridge posts: forwarded layout-A packets plus every layout-B line.

    Keeps the API fields and metric presence flags for the intake step.
    """
    flags = [f"has_{m}" for m in API_METRICS]
    a = forwarded.select(
        "device_id", "factory_id", F.col("received_at").alias("record_time"),
        F.lit("A").alias("layout"), *[c for c in FORWARD_COLUMNS[3:]],
        F.col("device_id").alias("api_device_id"), F.col("factory_id").alias("api_company_id"),
        F.lit(True).alias("has_metrics"), *[F.lit(True).alias(f) for f in flags])
    b = decoded.filter(F.col("layout") == "B").select(
        "device_id", "factory_id", F.col("received_at").alias("record_time"), "layout",
        *[c for c in FORWARD_COLUMNS[3:]], "api_device_id", "api_company_id", "has_metrics",
        *flags)
    return a.unionByName(b)


def bridge_packets(records: DataFrame) -> DataFrame:
    return records.select(*RECORD_COLUMNS)


INGEST_COLUMNS = ["device_id", "reject_reason", "factory_id", "sensor_node_id",
                  "reading_timestamp", "temperature_f", "humidity_pct", "co2_ppm", "noise_dba",
                  "light_lux", "vibration_ms2", "pressure_kpa"]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def ingest_api_records(records: DataFrame, with_payload: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Validate API records; accepted ones become raw-reading rows, rejected keep a reason.
    With ``with_payload`` the record's JSON text is added for the raw table; columns named in
    ``extra`` stay as the record has them."""
    reason = (F.when(_blank(F.col("api_device_id")) | _blank(F.col("api_company_id"))
                     | ~F.col("has_metrics"), F.lit("MISSING_FIELDS"))
              .when(~F.expr(" AND ".join(f"has_{m}" for m in REQUIRED_METRICS)),
                    F.lit("MISSING_METRICS")))
    ok = reason.isNull()
    p = F.col("pressure_hpa")

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return records.select(
        F.col("api_device_id").alias("device_id"), reason.alias("reject_reason"),
        keep(F.col("api_company_id")).alias("factory_id"),
        keep(F.col("api_device_id")).alias("sensor_node_id"),
        keep(F.col("record_time")).alias("reading_timestamp"),
        *[keep(F.col(c)).alias(c) for c in ("temperature_f", "humidity_pct", "co2_ppm",
                                            "noise_dba", "light_lux", "vibration_ms2")],
        keep(F.when(p.isNotNull() & (p != 0), p / 10)).alias("pressure_kpa"),
        *([keep(api_payload_text(records)).alias("raw_payload")] if with_payload else []),
        *[keep(F.col(c)).alias(c) for c in extra])


def api_payload_text(records: DataFrame) -> Column:
    """The API record as JSON text, as stored in the raw table's payload column."""
    metrics = F.struct(F.col("temperature_f").alias("temperature"),
                       F.col("humidity_pct").alias("humidity"),
                       F.col("co2_ppm").alias("airQuality"), F.col("noise_dba").alias("noise"),
                       F.col("light_lux").alias("lighting"),
                       F.col("pressure_hpa").alias("pressure"),
                       F.col("vibration_ms2").alias("vibration"))
    return F.to_json(F.struct(F.col("api_device_id").alias("deviceId"),
                              F.col("api_company_id").alias("companyId"),
                              metrics.alias("metrics")))


def idle_device_sessions(packets: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Per device, sessions separated by at least ``gap_seconds`` of silence.

    Sessions are cut per (device, day) with a running count of gaps, so a busy
    device is spread over its days; the per-day sessions (far fewer rows than
    packets) are then merged across midnight when the gap between them is short.
    The result equals one ordered pass per device.
    """
    gap_us = gap_seconds * 1_000_000
    rows = packets.select("device_id", "received_at").withColumn(
        "_day", F.to_date("received_at"))
    w = Window.partitionBy("device_id", "_day").orderBy("received_at")
    step = F.timestamp_diff("MICROSECOND", F.lag("received_at").over(w), F.col("received_at"))
    rows = rows.withColumn("_new", F.when(step.isNull() | (step >= gap_us), 1).otherwise(0))
    rows = rows.withColumn("_sid", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    daily = (rows.groupBy("device_id", "_day", "_sid")
             .agg(F.min("received_at").alias("session_start"),
                  F.max("received_at").alias("last_packet"),
                  F.count(F.lit(1)).alias("packets")))
    ws = Window.partitionBy("device_id").orderBy("session_start")
    gap = F.timestamp_diff("MICROSECOND", F.lag("last_packet").over(ws), F.col("session_start"))
    merged = (daily.withColumn("_new", F.when(gap.isNull() | (gap >= gap_us), 1).otherwise(0))
              .withColumn("_gid", F.sum("_new").over(ws.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("device_id", "_gid")
              .agg(F.min("session_start").alias("session_start"),
                   F.max("last_packet").alias("last_packet"),
                   F.sum("packets").cast("bigint").alias("packets")))
    return merged.select("device_id", "session_start", "last_packet",
                         F.timestamp_add("SECOND", F.lit(gap_seconds), F.col("last_packet"))
                         .alias("session_end"), "packets")


def noise_score_column(noise) -> Column:
    from plantwatch.functions import noise_score
    return noise_score(noise)


def dashboard_live_risk(records: DataFrame, morale: DataFrame) -> DataFrame:
    """Live risk per bridge record from morale, temperature, magnetic field, pressure, noise."""
    from plantwatch.operators.asof import asof_latest
    recs = records.select("device_id", "factory_id", "record_time", "temperature_f",
                          "magnetic_ut", "pressure_hpa", "noise_dba")
    joined = asof_latest(recs, morale, "factory_id", "record_time", "submitted_at", "morale",
                         right_order=["report_id"])
    m = F.coalesce(F.col("morale"), F.lit(75.0))
    ns = noise_score_column("noise_dba")
    t, mag, p = F.col("temperature_f"), F.col("magnetic_ut"), F.col("pressure_hpa")

    def pts(cond: Column, v: float) -> Column:
        return F.when(cond, F.lit(v)).otherwise(F.lit(0.0))

    risk = (F.when(m < 60, 0.15).when(m < 75, 0.05).otherwise(0.0)
            + pts((t < 68) | (t > 76), 0.1) + pts((t < 65) | (t > 80), 0.15)
            + pts(mag > 80, 0.1) + pts(mag > 120, 0.1)
            + pts((p < 990) | (p > 1030), 0.05)
            + F.when(ns > 70, (ns - 70) / 300).otherwise(0.0) + pts(ns > 85, 0.1))
    return joined.select("device_id", "record_time", m.alias("morale"),
                         ns.alias("noise_score"),
                         F.greatest(F.lit(0.0), F.least(F.lit(1.0), risk)).alias("risk"))
