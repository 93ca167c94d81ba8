"""Silences of sensor nodes: result SQL, any order of arrival, restarts, and a running watch."""

import datetime as dt
import random
import time

import pytest
from plantwatch.sources.commits import read_committed
from plantwatch.streaming.outages import read_outages, stream_node_outages

START = dt.datetime(2025, 1, 7, 22, 10)
AS_OF = dt.datetime(2025, 1, 9)
HALF_HOUR = dt.timedelta(minutes=30)


def minutes(n: float) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def write(spark, rows, folder):
    (spark.createDataFrame(rows, "sensor_node_id string, reading_timestamp timestamp_ntz")
     .coalesce(1).write.mode("append").parquet(folder))


def made_up_nodes(spark):
    return spark.createDataFrame([("a", "F1", True), ("b", "F1", True), ("never", "F2", True), ("off", "F2", False)],
                                 "sensor_node_id string, factory_id string, is_active boolean")


def test_any_order_of_arrival_and_restarts(spark, tmp_out):
    """Made-up readings with gaps of exactly, just under and over 30 minutes, in shuffled files;
    the watch is started anew for each file."""
    rng, times = random.Random(3), {}
    for node in "ab":
        at, times[node] = START, []
        for _ in range(40):
            times[node].append(at)
            at += dt.timedelta(seconds=rng.choice([0, 40, 600, 1799.5, 1800, 1800.000001, 1900, 5000]))
    expected = {("never", None, None)}
    for node, seen in times.items():
        seen = [t for t in seen if t <= AS_OF]
        for last, back in zip(seen, seen[1:] + [None]):
            if (back or AS_OF) - last > HALF_HOUR:
                expected.add((node, last, back))
    rows = [(node, t) for node, seen in times.items() for t in seen]
    rows += [("a", None), (None, START), ("off", START), ("a", AS_OF + HALF_HOUR)]
    rng.shuffle(rows)
    nodes, folder, store = made_up_nodes(spark), f"{tmp_out}/clean", f"{tmp_out}/store"
    for part in range(3):
        write(spark, rows[part::3], folder)
        stream_node_outages(nodes, folder, store, f"{tmp_out}/checkpoint", AS_OF)
    found = read_outages(nodes, store, AS_OF).collect()
    assert len(found) == len(expected)
    assert {(r.sensor_node_id, r.last_seen, r.back_at) for r in found} == expected
    for r in found:
        if r.last_seen:
            assert r.alert_time == r.last_seen + HALF_HOUR
            assert abs(r.silent_minutes - ((r.back_at or AS_OF) - r.last_seen).total_seconds() / 60) < 1e-9
    alerts = [(r.sensor_node_id, r.last_seen) for r in read_committed(spark, store, "alerts").collect()]
    assert len(alerts) == len(set(alerts))
    assert {key[:2] for key in expected if key[1]} <= set(alerts)


def test_running_watch_alerts_without_a_next_reading(spark, tmp_out):
    """The node sends readings until a moment ago; the alert comes while nothing arrives."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    nodes, store = made_up_nodes(spark), f"{tmp_out}/store"
    write(spark, [("a", now)], f"{tmp_out}/clean")
    query = stream_node_outages(nodes, f"{tmp_out}/clean", store, f"{tmp_out}/checkpoint",
                                silence=dt.timedelta(seconds=8), every="1 second")
    try:
        until = time.time() + 90
        while read_committed(spark, store, "alerts") is None and time.time() < until and query.isActive:
            time.sleep(1)
        time.sleep(3)
    finally:
        query.stop()
    assert query.exception() is None
    assert [(r.sensor_node_id, r.last_seen) for r in read_committed(spark, store, "alerts").collect()] == [("a", now)]
