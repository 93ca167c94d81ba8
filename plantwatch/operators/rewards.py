"""Reward rules: daily payouts, instant rewards with cooldown, totals, eligibility."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from plantwatch.functions import round_half_up, week_label
from plantwatch.functions.timeparts import ntz_literal
from plantwatch.operators.chunked import OrderedFold, chunked_fold

# Daily payout tiers on the average compliance score: (lowest score, type, USD).
DAILY_REWARD_TIERS = [(95, "CERTIFICATION", 500.0), (85, "INSURANCE_DISCOUNT", 200.0),
                      (75, "STABLECOIN", 100.0)]

SAFE_RISK = 0.3
LAMPORTS_PER_SOL = 1_000_000_000


def daily_reward_tier(score: F.Column) -> tuple[F.Column, F.Column]:
    """Type and USD amount of the reward for a day's average score; null below the lowest tier."""
    tiers = [(score >= low, F.lit(name), F.lit(usd)) for low, name, usd in DAILY_REWARD_TIERS]
    return (F.coalesce(*[F.when(reached, name) for reached, name, _ in tiers]),
            F.coalesce(*[F.when(reached, usd) for reached, _, usd in tiers]))


def daily_reward_evaluation(daily: DataFrame) -> DataFrame:
    """Pending payout per factory-day whose average score reaches the lowest tier."""
    rtype, amount = daily_reward_tier(F.col("avg_compliance_score"))
    return (daily.filter(F.col("avg_compliance_score") >= DAILY_REWARD_TIERS[-1][0])
            .select("factory_id", "compliance_date",
                    F.date_add("compliance_date", 1).alias("payout_date"),
                    rtype.alias("reward_type"), amount.alias("reward_amount_usd"),
                    week_label("compliance_date").alias("compliance_period"),
                    "avg_compliance_score", F.lit("PENDING").alias("payout_status"),
                    "risk_level", "total_breaches"))


def instant_reward_amount(risk) -> F.Column:
    """SOL reward for a safe score: 0.1 + (0.3 - risk) * 0.1, kept within 0.1..0.2."""
    r = risk if isinstance(risk, F.Column) else F.col(risk)
    return F.greatest(F.lit(0.1), F.least(F.lit(0.2), 0.1 + (SAFE_RISK - r) * 0.1))


COOLDOWN_SCHEMA = StructType([StructField("score_id", LongType()),
                              StructField("factory_id", StringType()),
                              StructField("granted", BooleanType())])


def cooldown_fold(cooldown_us: int) -> OrderedFold:
    """Grant a safe score when strictly more than the cooldown has passed since the
    last grant; state = time of the last grant (microseconds)."""
    def walk(rows: Iterable[tuple], state: dict | None) -> tuple[list[bool], dict | None]:
        last = state["last"] if state else None
        granted = []
        for t, in rows:
            ok = last is None or t - last > cooldown_us
            granted.append(ok)
            if ok:
                last = t
        return granted, ({"last": last} if last is not None else None)
    return OrderedFold(walk, order=["created_at", "score_id"], reads=["created_at"],
                       columns=COOLDOWN_SCHEMA.fieldNames(), result="granted")


def cooldown_entry_matters(cooldown_us: int):
    """A carried last-grant time only matters to a chunk whose first score falls
    within the cooldown after it."""
    def matters(entry, first):
        last = F.get_json_object(entry, "$.last").cast("bigint")
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        first_us = F.timestamp_diff("MICROSECOND", epoch, first["created_at"])
        return last.isNotNull() & (first_us - last <= cooldown_us)
    return matters


def rewards_with_cooldown(scores: DataFrame, factories: DataFrame,
                          cooldown: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Instant reward decision per posted score.

    Safety and registration are plain column tests and a join; only the
    safe scores of registered factories enter the order-dependent cooldown
    fold, projected to (score_id, factory_id, created_at) and folded per
    (factory, day) chunk with the carried last-grant time (see
    :func:`plantwatch.operators.chunked.chunked_fold`).
    """
    registered = factories.select("factory_id").distinct().withColumn("_known", F.lit(True))
    base = (scores.select("score_id", "factory_id", "created_at", "risk_score")
            .join(registered, "factory_id", "left")
            .withColumn("is_safe", F.coalesce(F.col("risk_score") < SAFE_RISK, F.lit(False)))
            .withColumn("_known", F.coalesce("_known", F.lit(False))))
    candidates = base.filter(F.col("is_safe") & F.col("_known")).select(
        "score_id", "factory_id", "created_at")
    cooldown_us = int(cooldown.total_seconds() * 1_000_000)
    decided = chunked_fold(candidates, "factory_id", "created_at", cooldown_fold(cooldown_us),
                           COOLDOWN_SCHEMA, cooldown_entry_matters(cooldown_us)
                           ).select("score_id", "granted")
    out = base.join(decided, "score_id", "left").withColumn(
        "granted", F.coalesce("granted", F.lit(False)))
    reason = (F.when(~F.col("is_safe"), F.lit("RISK_TOO_HIGH"))
              .when(~F.col("_known"), F.lit("COMPANY_NOT_FOUND"))
              .when(~F.col("granted"), F.lit("COOLDOWN")))
    amount = F.when(F.col("granted"), instant_reward_amount("risk_score")).otherwise(F.lit(0.0))
    return (out.withColumn("reason", reason)
            .withColumn("reward_amount", amount)
            .withColumn("lamports", F.floor(F.col("reward_amount") * LAMPORTS_PER_SOL)
                        .cast("bigint"))
            .select("score_id", "factory_id", "created_at", "risk_score", "is_safe",
                    "granted", "reason", "reward_amount", "lamports"))


def reward_totals(decisions: DataFrame) -> DataFrame:
    """Per factory: total granted reward, grant count, lamports and last grant time."""
    return (decisions.filter(F.col("granted")).groupBy("factory_id")
            .agg(F.sum("reward_amount").alias("total_reward"),
                 F.count(F.lit(1)).alias("rewards_granted"),
                 F.sum("lamports").cast("bigint").alias("total_lamports"),
                 F.max("created_at").alias("last_reward_at")))


def payout_records(decisions: DataFrame) -> DataFrame:
    """Granted instant rewards as payout rows (type SOL, status CONFIRMED)."""
    return (decisions.filter(F.col("granted"))
            .select("factory_id", "score_id", "created_at",
                    F.lit("SOL").alias("reward_type"),
                    F.col("reward_amount"),
                    F.lit("CONFIRMED").alias("payout_status"),
                    ((1 - F.col("risk_score")) * 100).alias("compliance_score"),
                    week_label(F.to_date("created_at")).alias("compliance_period")))


PAYOUT_COLUMNS = ["factory_id", "payout_date", "reward_type", "reward_amount_usd", "transaction_id",
                  "compliance_period", "avg_compliance_score", "payout_status"]


def payouts(daily_payouts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Daily and granted instant rewards as rows of one payout table, unmasked. ``payout_key``
    tells payouts apart: the factory and day, or the score that was rewarded. The transaction
    id of an instant payout is a stand-in, the hash of its score's id."""
    day = F.concat_ws(" ", F.lit("daily"), F.date_format("compliance_date", "yyyy-MM-dd"), "factory_id")
    daily = daily_payouts.withColumns({"payout_key": day, "transaction_id": F.lit(None).cast("string")})
    instant = payout_records(decisions).select(
        F.concat_ws(" ", F.lit("instant"), F.col("score_id").cast("string")).alias("payout_key"), "factory_id",
        F.to_date("created_at").alias("payout_date"), "reward_type",
        F.lit(None).cast("double").alias("reward_amount_usd"),
        F.sha2(F.col("score_id").cast("string"), 256).alias("transaction_id"), "compliance_period",
        F.col("compliance_score").alias("avg_compliance_score"), "payout_status")
    return daily.select("payout_key", *PAYOUT_COLUMNS).unionByName(instant)


def safety_score(risk) -> F.Column:
    r = risk if isinstance(risk, F.Column) else F.col(risk)
    return round_half_up((1 - r) * 100, 0).cast("int")


def qualifying_companies(factories: DataFrame, scores: DataFrame, decisions: DataFrame,
                         as_of: dt.datetime, min_score: int = 80,
                         cooldown: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Active factories whose latest safety score qualifies and whose last reward
    is at least the cooldown old at ``as_of``."""
    from plantwatch.operators.clean import first_per_key
    at = ntz_literal(as_of)
    posted = scores.filter(F.col("risk_score").isNotNull() & (F.col("created_at") <= at))
    latest = first_per_key(posted, ["factory_id"],
                           [F.col("created_at").desc(), F.col("score_id").desc()])
    last_grant = (decisions.filter(F.col("granted") & (F.col("created_at") <= at))
                  .groupBy("factory_id").agg(F.max("created_at").alias("last_reward_at")))
    active = factories.filter(F.col("is_active")).select("factory_id")
    s = F.col("safety_score")
    cooled = (F.col("last_reward_at").isNull()
              | (F.col("last_reward_at") <= ntz_literal(as_of - cooldown)))
    eligible = (s >= min_score) & cooled
    return (active.join(latest.select("factory_id", F.col("created_at").alias("latest_score_at"),
                                      safety_score("risk_score").alias("safety_score")),
                        "factory_id")
            .join(last_grant, "factory_id", "left")
            .withColumn("eligible", eligible)
            .withColumn("reward_amount",
                        F.when(F.col("eligible"),
                               F.least(F.lit(0.2), 0.1 + 0.1 * (s - min_score) / 20))
                        .otherwise(F.lit(0.0)))
            .select("factory_id", "latest_score_at", "safety_score", "last_reward_at",
                    "eligible", "reward_amount"))


def reward_projection(scores: DataFrame) -> DataFrame:
    """Display values of the reward rules per posted score."""
    r = F.col("risk_score")
    hour = F.when(r >= SAFE_RISK, F.lit(0.0)).otherwise(instant_reward_amount(r))
    s = safety_score(r)
    return (scores.filter(r.isNotNull())
            .select("score_id", s.alias("safety_score"),
                    F.when(s >= 80, "good").when(s >= 60, "fair").otherwise("poor").alias("band"),
                    hour.alias("reward_hour"))
            .withColumn("reward_day", F.col("reward_hour") * 24)
            .withColumn("reward_week", F.col("reward_day") * 7)
            .withColumn("reward_month", F.col("reward_day") * 30)
            .withColumn("lamports",
                        F.floor(F.col("reward_hour") * LAMPORTS_PER_SOL).cast("bigint")))
