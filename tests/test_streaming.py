"""Streams against their batch twins, over the landed tables read as arriving files."""

import datetime as dt
import os
import uuid

import pytest
from plantwatch.operators import compliance as comp
from plantwatch.operators import packets as pk
from plantwatch.operators import rewards
from plantwatch.sources import read_table
from plantwatch.streaming import stateful
from tests.helpers import sf_dir

AS_OF = dt.datetime(2025, 3, 3)


def _fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _same_facts(got, want):
    key = comp.HOURLY_KEYS
    g = {tuple(r[k] for k in key): r for r in got.collect()}
    w = {tuple(r[k] for k in key): r for r in want.collect()}
    assert got.count() == len(g) and g.keys() == w.keys()
    for k in w:
        for c in want.columns:
            a, b = g[k][c], w[k][c]
            assert (a is None and b is None) or (abs(a - b) < 1e-9 if isinstance(b, float) else a == b)


def test_ewma_stream_equals_batch(spark, tmp_path):
    src = sf_dir("sf0.001")
    decoded_stream = pk.decode_lines(
        spark.readStream.schema(read_table(spark, src, "device_packets").schema)
        .option("pathGlobFilter", "device_packets.parquet").parquet(src))
    name = f"ewma_{uuid.uuid4().hex[:8]}"
    q = (stateful.stream_ewma(decoded_stream).writeStream.format("memory").queryName(name)
         .option("checkpointLocation", _fresh(tmp_path, "c")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table(name)
    want = pk.ewma_noise_smoothing(pk.decode_lines(read_table(spark, src, "device_packets")))
    cols = ["device_id", "received_at", "noise_dba"]
    assert _rows(got, cols) == _rows(want, cols)


def test_cooldown_stream_equals_batch(spark, tmp_path):
    src = sf_dir("sf0.01")
    scores = read_table(spark, src, "risk_scores")
    stream = (spark.readStream.schema(scores.schema)
              .option("pathGlobFilter", "risk_scores.parquet").parquet(src))
    name = f"cool_{uuid.uuid4().hex[:8]}"
    q = (stateful.stream_rewards_cooldown(stream, read_table(spark, src, "factories"))
         .writeStream.format("memory").queryName(name)
         .option("checkpointLocation", _fresh(tmp_path, "c")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table(name).filter("granted").select("score_id")
    want = rewards.rewards_with_cooldown(scores, read_table(spark, src, "factories")) \
        .filter("granted").select("score_id")
    assert _rows(got, ["score_id"]) == _rows(want, ["score_id"])
