"""Intake of a device feed: records are checked, scored by the online model and rewarded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.timeparts import hour_start
from plantwatch.operators.online import OnlineModel, reach_seconds, score_events
from plantwatch.operators.packets import ingest_api_records
from plantwatch.operators.rewards import payout_records, rewards_with_cooldown
from plantwatch.session import materialize
from plantwatch.sources.commits import append_together, committed_runs, read_committed
from plantwatch.sources.sinks import join_null_safe

EVENT_COLUMNS = ["record_id", "device_id", "ts", "temperature_f", "humidity_pct", "pressure_hpa", "light_lux", "magnetic_ut"]
DECISION_COLUMNS = ["device_id", "factory_id", "record_time", "buffer_size", "violation_ratio", "magnetic_penalty",
                    "anomaly_part", "risk_score", "confidence", "is_safe", "granted", "reason", "reward_amount"]


def _events(accepted: DataFrame) -> DataFrame:
    return accepted.withColumns({"device_id": F.col("sensor_node_id"), "ts": F.col("reading_timestamp")}).select(*EVENT_COLUMNS)


def _recent(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Stored events that may still be in the buffers of new ones, with ids before theirs."""
    hours = [hour_start(F.timestamp_add("SECOND", F.lit(-s), F.col("ts"))) for s in (0, reach_seconds())]
    near = events.select("device_id", F.explode(F.array_distinct(F.array(*hours))).alias("hour")).distinct()
    kept = join_null_safe(_events(stored).withColumn("hour", hour_start("ts")), near, ["device_id", "hour"], "left_semi")
    return kept.withColumn("record_id", -1 - F.col("record_id")).select(*EVENT_COLUMNS)


def score_feed(accepted: DataFrame, factories: DataFrame, model: OnlineModel, stored: DataFrame | None = None,
               decided: DataFrame | None = None) -> DataFrame:
    """Risk and instant reward of every accepted record, with its ``record_id``.

    ``stored`` and ``decided`` are the accepted records and the decisions of earlier
    deliveries: they fill the devices' buffers and start the factories' cooldowns.
    """
    events = _events(accepted)
    if stored is not None:
        events = events.unionByName(_recent(stored, events))
    risks = materialize(accepted.select("record_id", "sensor_node_id", "factory_id", "reading_timestamp")
                        .join(score_events(events, model, "record_id"), "record_id"), "feed-risks")
    posted = risks.select(F.col("record_id").alias("score_id"), "factory_id", F.col("reading_timestamp").alias("created_at"), "risk_score")
    if decided is not None:
        # The first safe score of a factory is granted, so its last grant stands before the new ones.
        grants = decided.filter("granted").groupBy("factory_id").agg(F.max("record_time").alias("created_at"))
        posted = posted.unionByName(grants.select(F.lit(-1).cast("long").alias("score_id"), "factory_id", "created_at",
                                                  F.lit(0.0).alias("risk_score")))
    rewards = (rewards_with_cooldown(posted, factories).filter("score_id >= 0")
               .select(F.col("score_id").alias("record_id"), "is_safe", "granted", "reason", "reward_amount"))
    return (risks.join(rewards, "record_id").withColumnsRenamed({"sensor_node_id": "device_id", "reading_timestamp": "record_time"})
            .select("record_id", *DECISION_COLUMNS))


def take_delivery(records: DataFrame, factories: DataFrame, model: OnlineModel, store: str, delivery: str) -> DataFrame:
    """Process one delivery of API records and return the decisions on all deliveries so far.

    Accepted records, rejected ones with their reason, risk scores and payouts appear in the
    tables of ``store`` together. A delivery that was taken already changes nothing. Each
    device's deliveries have to come in the order of their times.
    """
    spark = records.sparkSession
    if delivery not in committed_runs(spark, store):
        ingested = materialize(ingest_api_records(records, with_payload=True, extra=("pressure_hpa", "magnetic_ut"))
                               .withColumn("record_id", F.monotonically_increasing_id()), "feed")
        accepted = ingested.filter("reject_reason is null").drop("reject_reason", "device_id")
        decisions = materialize(score_feed(accepted, factories, model, read_committed(spark, store, "readings"),
                                           read_committed(spark, store, "decisions")), "feed-decisions")
        scores = decisions.select("factory_id", F.col("device_id").alias("sensor_node_id"),
                                  F.col("record_time").alias("score_timestamp"), "risk_score", "confidence")
        payouts = payout_records(decisions.withColumnsRenamed({"record_id": "score_id", "record_time": "created_at"}))
        append_together(spark, store, {
            "readings": (accepted, None), "quarantine": (ingested.filter("reject_reason is not null")
                                                         .select("device_id", "reject_reason"), None),
            "risk_scores": (scores, None), "payouts": (payouts.drop("score_id"), None),
            "decisions": (decisions.drop("record_id"), None)}, delivery)
    return read_committed(spark, store, "decisions")
