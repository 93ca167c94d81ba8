"""Watch for sensor nodes that fall silent, as their readings arrive.

Each batch adds the spans in which it saw nodes; late readings thereby shorten, split or remove
silences that looked longer before. Silence itself brings no batch, so a running watch gets a
tick every second beside the readings and looks at the clock once a minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.operators.outages import SILENCE, node_outages, seen_spans
from plantwatch.sources.commits import append_together, committed_runs, read_committed
from plantwatch.sources.sinks import join_null_safe
from plantwatch.streaming.pipeline import read_stream, run_stream

SPAN = "sensor_node_id string, seen_from timestamp_ntz, seen_to timestamp_ntz"
ALERT_KEY = ["sensor_node_id", "last_seen"]


def _spans(spark: SparkSession, store: str) -> DataFrame:
    spans = read_committed(spark, store, "seen")
    return spark.createDataFrame([], SPAN) if spans is None else spans


def read_outages(nodes: DataFrame, store: str, as_of: dt.datetime, silence: dt.timedelta = SILENCE) -> DataFrame:
    """All silences up to ``as_of``, as the readings that have arrived show them."""
    return node_outages(nodes, _spans(nodes.sparkSession, store), as_of, silence)


def send_alerts(nodes: DataFrame, store: str, as_of: dt.datetime, silence: dt.timedelta = SILENCE) -> None:
    """Append an alert for each silence known at ``as_of`` that has none yet. An alert stays,
    also if a late reading shows afterwards that the node wasn't silent."""
    alerts = (read_outages(nodes, store, as_of, silence).filter("last_seen IS NOT NULL")
              .select("sensor_node_id", "factory_id", "last_seen", "alert_time"))
    sent = read_committed(nodes.sparkSession, store, "alerts")
    if sent is not None:
        alerts = join_null_safe(alerts, sent, ALERT_KEY, "left_anti")
    if not alerts.isEmpty():
        append_together(nodes.sparkSession, store, {"alerts": (alerts, ALERT_KEY)})


def watch_arrivals(batch: DataFrame, batch_id: int, nodes: DataFrame, store: str, as_of: dt.datetime | None,
                   silence: dt.timedelta = SILENCE) -> None:
    """Store where a batch saw nodes, then send the alerts that are due. The clock is the wall
    clock (UTC), or with ``as_of`` the newest reading so far. A batch that runs again after a
    crash adds nothing twice."""
    spark, run = batch.sparkSession, f"batch-{batch_id}"
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spans = seen_spans(batch, as_of or now, silence)
    if run not in committed_runs(spark, store) and not spans.isEmpty():
        append_together(spark, store, {"seen": (spans, None)}, run)
    clock = _spans(spark, store).agg(F.max("seen_to")).first()[0] if as_of else now
    if clock:
        send_alerts(nodes, store, clock, silence)


def stream_node_outages(nodes: DataFrame, clean_table: str, store: str, checkpoint: str,
                        as_of: dt.datetime | None = None, silence: dt.timedelta = SILENCE,
                        max_files: int | None = None, every: str = "1 minute"):
    """Watch the readings that arrive in the cleaned table and append alerts under ``store``.

    With ``as_of``, catch up with all readings up to that time and stop; without it, keep
    watching and return the running query."""
    spark = nodes.sparkSession
    readings = read_stream(spark, clean_table, spark.read.parquet(clean_table).schema, max_files=max_files)
    readings = readings.select("sensor_node_id", "reading_timestamp")
    if not as_of:
        ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        readings = readings.union(ticks.select(F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")))
    writer = (readings.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, n: watch_arrivals(batch, n, nodes, store, as_of, silence)))
    writer = writer.trigger(availableNow=True) if as_of else writer.trigger(processingTime=every)
    query = run_stream(writer.start(), bool(as_of))
    if as_of:
        send_alerts(nodes, store, as_of, silence)
    return query
