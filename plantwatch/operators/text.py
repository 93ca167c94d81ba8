"""Worker text reports: moderation records, abuse summaries, morale, classifier."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from plantwatch.operators.chunked import OrderedFold, chunked_fold

# Moderation categories in reporting order, with the default flag threshold.
CATEGORIES = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
DEFAULT_THRESHOLD = 0.25

MODERATION_COLUMNS = ["report_id", "factory_id", "worker_id", "submitted_at", "is_abusive",
                      "severity", "flagged", "flagged_categories"]


def moderate_text_reports(reports: DataFrame,
                          thresholds: dict[str, float] | None = None) -> DataFrame:
    """Moderation record per report; the text itself is dropped.

    Flags are the categories whose score reaches its threshold, in reporting
    order; severity is the largest score. Unscored reports (null score map)
    keep null flags.
    """
    thr = {c: DEFAULT_THRESHOLD for c in CATEGORIES}
    thr.update(thresholds or {})
    scores = F.col("model_scores")
    flagged = F.filter(
        F.array(*[F.lit(c) for c in CATEGORIES]),
        lambda c: F.coalesce(F.try_element_at(scores, c)
                             >= F.create_map(*[x for k in CATEGORIES
                                               for x in (F.lit(k), F.lit(float(thr[k])))])[c],
                             F.lit(False)))
    scored = scores.isNotNull()
    return reports.select(
        "report_id", "factory_id",
        F.coalesce("worker_id", F.lit("anonymous")).alias("worker_id"),
        "submitted_at",
        F.when(scored, F.size(flagged) > 0).alias("is_abusive"),
        F.when(scored, F.coalesce(F.array_max(F.map_values(scores)), F.lit(0.0)))
         .alias("severity"),
        F.when(scored, flagged).alias("flagged"),
        F.when(scored, F.array_join(flagged, ",")).alias("flagged_categories"))


def abuse_summary(moderated: DataFrame) -> DataFrame:
    """Per factory: totals, abusive share, severity and per-category flag counts."""
    rows = moderated.filter(F.col("is_abusive").isNotNull())
    totals = (rows.groupBy("factory_id")
              .agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("is_abusive")).alias("abusive"),
                   F.avg("severity").alias("mean_severity"),
                   F.max("severity").alias("max_severity")))
    per_cat = (rows.select("factory_id", F.explode("flagged").alias("category"))
               .groupBy("factory_id", "category").count()
               .groupBy("factory_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("category", "count")))
                    .alias("category_counts")))
    empty = F.create_map().cast("map<string,bigint>")
    return (totals.join(per_cat, totals["factory_id"].eqNullSafe(per_cat["factory_id"]), "left")
            .select(totals["factory_id"], "total", "abusive",
                    (F.col("abusive") / F.col("total")).alias("abuse_rate"),
                    "mean_severity", "max_severity",
                    F.coalesce("category_counts", empty).alias("category_counts")))


def abuse_warnings(moderated: DataFrame, factory_id: str, n: int = 10) -> DataFrame:
    """The ``n`` newest abusive reports of one factory (a top-n report)."""
    return (moderated.filter((F.col("factory_id") == factory_id) & F.col("is_abusive"))
            .orderBy(F.col("submitted_at").desc(), F.col("report_id").desc()).limit(n)
            .select("report_id", "worker_id", "submitted_at", "severity",
                    F.when(F.col("severity") > 0.5, "high").otherwise("medium")
                     .alias("severity_label"),
                    "flagged_categories"))


def latest_reports_top(moderated: DataFrame, factory_id: str, n: int = 100,
                       window: int = 1000) -> DataFrame:
    """A factory's newest records within the newest ``window`` records overall."""
    order = [F.col("submitted_at").desc(), F.col("report_id").desc()]
    newest = moderated.orderBy(*order).limit(window)
    return (newest.filter(F.col("factory_id") == factory_id).orderBy(*order).limit(n)
            .select("report_id", "factory_id", "submitted_at", "is_abusive", "severity",
                    "flagged_categories"))


def purge_reports(moderated: DataFrame, factory_id: str | None) -> DataFrame:
    """Records that remain after removing one factory's (or, with None, all) records."""
    cols = ["report_id", "factory_id", "worker_id", "submitted_at", "is_abusive", "severity",
            "flagged_categories"]
    if factory_id is None:
        return moderated.select(*cols).limit(0)
    keep = F.col("factory_id").isNull() | (F.col("factory_id") != factory_id)
    return moderated.filter(keep).select(*cols)


MORALE_START = 75.0
MORALE_SCHEMA = StructType([StructField("report_id", LongType()),
                            StructField("factory_id", StringType()),
                            StructField("submitted_at", TimestampNTZType()),
                            StructField("morale", DoubleType())])


def _morale(rows: Iterable[tuple], state: dict | None) -> tuple[list[float], dict | None]:
    """Morale after each report; state = (morale, time of the previous report)."""
    m = state["m"] if state else MORALE_START
    prev = state["prev"] if state else None
    out = []
    for t, abusive, severity in rows:
        if prev is not None and m < MORALE_START:
            m = min(MORALE_START, m + float((t - prev) // 1_000_000))
        m = max(0.0, m - 40.0 * severity) if abusive else min(100.0, m + 5.0)
        out.append(m)
        prev = t
    return out, ({"m": m, "prev": prev} if prev is not None else None)


morale_fold = OrderedFold(_morale, order=["submitted_at", "report_id"], reads=["submitted_at", "is_abusive", "severity"],
                          columns=MORALE_SCHEMA.fieldNames(), result="morale")


def worker_morale(moderated: DataFrame) -> DataFrame:
    """Morale after each moderated report, folded per factory in time order.

    The update depends on the previous value (clamps and recovery), so it is
    an ordered fold, run per (factory, day) chunk with the carried morale and
    last report time (:func:`plantwatch.operators.chunked.chunked_fold`).
    """
    rows = (moderated.filter(F.col("is_abusive").isNotNull())
            .select("report_id", "factory_id", "submitted_at", "is_abusive", "severity"))
    return chunked_fold(rows, "factory_id", "submitted_at", morale_fold, MORALE_SCHEMA,
                        entry_matters=morale_entry_matters)


def morale_entry_matters(entry: F.Column, first: F.Column) -> F.Column:
    """A carried morale changes a chunk unless it equals the start value by the chunk's
    first report: exactly 75, or below 75 and fully recovered by then."""
    m = F.get_json_object(entry, "$.m").cast("double")
    prev = F.get_json_object(entry, "$.prev").cast("bigint")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    first_us = F.timestamp_diff("MICROSECOND", epoch, first["submitted_at"])
    recovered = F.least(F.lit(MORALE_START), m + F.floor((first_us - prev) / 1_000_000))
    return F.coalesce(F.when(m < MORALE_START, recovered).otherwise(m) != MORALE_START,
                      F.lit(True))


def normalized_text(col: str = "text") -> F.Column:
    """Lower case with runs of white space collapsed and ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(F.col(col)), r"\s+", " "))


def toxicity_pipeline(num_features: int = 1 << 16) -> Pipeline:
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}']+",
                            toLowercase=True, minTokenLength=1)
    stop = StopWordsRemover(inputCol="_tokens", outputCol="_words")
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=1)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[tokens, stop, tf, idf, lr])


def fit_toxicity_model(reports: DataFrame) -> PipelineModel:
    """Fit the abusive-text classifier on moderator-labelled reports."""
    train = (reports.filter(F.col("moderator_label").isNotNull())
             .select(normalized_text().alias("_text"),
                     F.col("moderator_label").cast("double").alias("label")))
    return toxicity_pipeline().fit(train)


def score_toxicity(model: PipelineModel, reports: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(reports.select("report_id",
                                            F.coalesce(normalized_text(), F.lit(""))
                                            .alias("_text")))
    p = vector_to_array("probability")[1]
    return scored.select("report_id", p.alias("toxic_probability"),
                         (p >= 0.5).alias("predicted_toxic"))


def save_toxicity_model(model: PipelineModel, path: str) -> None:
    """Save the fitted classifier for later scoring."""
    model.write().overwrite().save(path)


def load_toxicity_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
