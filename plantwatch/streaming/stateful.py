"""Stateful streams: per-key folds whose state survives micro-batches and restarts.

Each uses ``applyInPandasWithState``: rows of one key in a micro-batch arrive
as pandas frames, are folded in time order starting from the stored state,
and the new state is written back to the checkpointed state store.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from plantwatch.operators import packets as pk
from plantwatch.operators import rewards, text
from plantwatch.operators.rewards import SAFE_RISK

EWMA_OUT = ("device_id string, received_at timestamp_ntz, mic_rms double, raw_dba double, "
            "noise_dba double")


def _concat(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(frames)
    return pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]


def _ewma_step(key, frames, state: GroupState):
    pdf = _concat(frames).sort_values(["received_at", "line"], kind="mergesort")
    s = state.get[0] if state.exists else pk.EWMA_START
    out = []
    for raw in pdf["raw_dba"].to_numpy(dtype="float64"):
        s = pk.EWMA_ALPHA * raw + (1 - pk.EWMA_ALPHA) * s
        out.append(np.floor(s * 10 + 0.5) / 10)
    state.update((float(s),))
    yield pd.DataFrame({"device_id": pdf["device_id"], "received_at": pdf["received_at"],
                        "mic_rms": pdf["mic_rms"], "raw_dba": pdf["raw_dba"], "noise_dba": out})


def stream_ewma(decoded_stream: DataFrame) -> DataFrame:
    """Streaming EWMA of microphone dBA per device; the smoothed value is the state."""
    rows = (decoded_stream.filter(F.col("layout") == "A")
            .select("device_id", "received_at", "line", "mic_rms",
                    pk.mic_rms_to_dba("mic_rms").alias("raw_dba")))
    return rows.groupBy("device_id").applyInPandasWithState(
        _ewma_step, EWMA_OUT, "s double", "append", GroupStateTimeout.NoTimeout)


def _fold_step(fold):
    """Adapt a chunk fold ``fold(pdf, entry) -> (out, exit)`` to a state-store step
    whose state is the fold state as JSON text."""
    def step(key, frames, state: GroupState):
        entry = json.loads(state.get[0]) if state.exists and state.get[0] else None
        out, exit_state = fold(_concat(frames), entry)
        if exit_state is not None:
            state.update((json.dumps(exit_state),))
        yield out
    return step


def stream_forward_packets(smoothed_stream: DataFrame) -> DataFrame:
    """Streaming throttle and similarity drop; last pass time and last sent packet are state."""
    rows = smoothed_stream.select(*pk.FORWARD_COLUMNS, "line")
    return rows.groupBy("device_id").applyInPandasWithState(
        _fold_step(pk.forward_fold), pk.FORWARD_SCHEMA, "state string", "append",
        GroupStateTimeout.NoTimeout)


def stream_rewards_cooldown(scores_stream: DataFrame, factories: DataFrame,
                            cooldown: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Instant-reward decisions as a stream; the last grant time per factory is state.
    Safe scores of registered factories enter the fold (stream-static join)."""
    known = factories.select("factory_id").distinct()
    safe = (scores_stream.filter(F.col("risk_score") < SAFE_RISK)
            .join(known, "factory_id", "left_semi")
            .select("score_id", "factory_id", "created_at"))
    fold = rewards.cooldown_fold(int(cooldown.total_seconds() * 1_000_000))
    return safe.groupBy("factory_id").applyInPandasWithState(
        _fold_step(fold), rewards.COOLDOWN_SCHEMA, "state string", "append",
        GroupStateTimeout.NoTimeout)


def stream_morale(moderated_stream: DataFrame) -> DataFrame:
    """Worker morale per factory as a stream; morale and last report time are state."""
    rows = (moderated_stream.filter(F.col("is_abusive").isNotNull())
            .select("report_id", "factory_id", "submitted_at", "is_abusive", "severity"))
    return rows.groupBy("factory_id").applyInPandasWithState(
        _fold_step(text.morale_fold), text.MORALE_SCHEMA, "state string", "append",
        GroupStateTimeout.NoTimeout)


def stream_idle_sessions(packets_stream: DataFrame, gap_seconds: int = 30,
                         watermark: str = "10 minutes") -> DataFrame:
    """Idle-gap sessions per device with an event-time watermark; sessions are emitted
    once the watermark closes them (append mode). A packet exactly one gap after the last
    one starts a new session, so the window is a microsecond shorter than the gap."""
    ev = packets_stream.withColumn("_event", F.col("received_at").cast("timestamp")) \
        .withWatermark("_event", watermark)
    return (ev.groupBy("device_id", F.session_window("_event", f"{gap_seconds - 1} seconds 999999 microseconds").alias("s"))
            .agg(F.min("received_at").alias("session_start"),
                 F.max("received_at").alias("last_packet"), F.count(F.lit(1)).alias("packets"))
            .select("device_id", "session_start", "last_packet",
                    (F.col("last_packet") + F.expr(f"INTERVAL {gap_seconds} SECONDS"))
                    .alias("session_end"), "packets"))
