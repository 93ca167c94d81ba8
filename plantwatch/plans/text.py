"""Jobs over worker text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import text
from plantwatch.plans.defaults import REPORT_FACTORY
from plantwatch.plans.sqlparts import with_ctes
from plantwatch.sources import read_table

WARNINGS_N = 10
CLIENT_LIST_N = 100


def _moderated(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.moderate_text_reports(read_table(spark, data_dir, "text_reports"))


def moderate_text_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderation record per worker report (flags, abuse, severity), without the text."""
    return _moderated(spark, data_dir)


def abuse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per factory totals of moderated reports, abuse rate, severity and per-category counts."""
    return text.abuse_summary(_moderated(spark, data_dir))


def abuse_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report factory's newest abusive reports as warnings."""
    return text.abuse_warnings(_moderated(spark, data_dir), REPORT_FACTORY, WARNINGS_N)


def latest_reports_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report factory's newest records among the newest thousand overall."""
    return text.latest_reports_top(_moderated(spark, data_dir), REPORT_FACTORY, CLIENT_LIST_N)


def purge_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moderation records left after removing the report factory's records."""
    return text.purge_reports(_moderated(spark, data_dir), REPORT_FACTORY)


def worker_morale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morale per factory after each moderated report, in time order."""
    return text.worker_morale(_moderated(spark, data_dir))


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on moderator labels and score every report."""
    reports = read_table(spark, data_dir, "text_reports")
    return text.score_toxicity(text.fit_toxicity_model(reports), reports)


# ---------------------------------------------------------------- result SQL

_CATS = ", ".join(f"'{c}'" for c in text.CATEGORIES)

MODERATE_TEXT_REPORTS_SQL = f"""
SELECT report_id, factory_id, coalesce(worker_id, 'anonymous') AS worker_id, submitted_at,
  CASE WHEN model_scores IS NOT NULL THEN len(fl) > 0 END AS is_abusive,
  CASE WHEN model_scores IS NOT NULL
       THEN coalesce(list_max(map_values(model_scores)), 0.0) END AS severity,
  CASE WHEN model_scores IS NOT NULL THEN fl END AS flagged,
  CASE WHEN model_scores IS NOT NULL THEN array_to_string(fl, ',') END AS flagged_categories
FROM (SELECT *, list_filter([{_CATS}],
        lambda c: coalesce(model_scores[c] >= {text.DEFAULT_THRESHOLD}, false)) AS fl
      FROM text_reports) t
"""

_MOD = ("moderated", MODERATE_TEXT_REPORTS_SQL)

ABUSE_SUMMARY_SQL = with_ctes(_MOD, ("rows_", "SELECT * FROM moderated WHERE is_abusive IS NOT NULL"),
    ("cats", """SELECT factory_id, map_from_entries(list({'k': category, 'v': n})) AS m FROM (
                  SELECT factory_id, category, count(*) AS n FROM (
                    SELECT factory_id, unnest(flagged) AS category FROM rows_) x
                  GROUP BY 1, 2) y GROUP BY 1"""), body="""
SELECT r.factory_id, count(*) AS total, count(*) FILTER (WHERE is_abusive) AS abusive,
       count(*) FILTER (WHERE is_abusive) / count(*) AS abuse_rate,
       avg(severity) AS mean_severity, max(severity) AS max_severity,
       coalesce(any_value(c.m), MAP {}) AS category_counts
FROM rows_ r LEFT JOIN cats c ON r.factory_id IS NOT DISTINCT FROM c.factory_id
GROUP BY r.factory_id""")

ABUSE_WARNINGS_SQL = with_ctes(_MOD, body=f"""
SELECT report_id, worker_id, submitted_at, severity,
       CASE WHEN severity > 0.5 THEN 'high' ELSE 'medium' END AS severity_label,
       flagged_categories
FROM moderated WHERE factory_id = '{REPORT_FACTORY}' AND is_abusive
ORDER BY submitted_at DESC, report_id DESC LIMIT {WARNINGS_N}""")

LATEST_REPORTS_TOP_SQL = with_ctes(_MOD, ("newest", """
SELECT * FROM moderated ORDER BY submitted_at DESC, report_id DESC LIMIT 1000"""), body=f"""
SELECT report_id, factory_id, submitted_at, is_abusive, severity, flagged_categories
FROM newest WHERE factory_id = '{REPORT_FACTORY}'
ORDER BY submitted_at DESC, report_id DESC LIMIT {CLIENT_LIST_N}""")

PURGE_REPORTS_SQL = with_ctes(_MOD, body=f"""
SELECT report_id, factory_id, worker_id, submitted_at, is_abusive, severity, flagged_categories
FROM moderated WHERE factory_id IS NULL OR factory_id <> '{REPORT_FACTORY}'""")

_RECOVER = ("CASE WHEN m.morale < 75 THEN least(75, m.morale + floor((epoch_us(r.submitted_at)"
            " - epoch_us(m.submitted_at)) / 1000000)) ELSE m.morale END")

WORKER_MORALE_SQL = with_ctes(_MOD, ("r", """
SELECT report_id, factory_id, submitted_at, is_abusive, severity,
       row_number() OVER (PARTITION BY factory_id ORDER BY submitted_at, report_id) AS rn
FROM moderated WHERE is_abusive IS NOT NULL"""), ("m", f"""
SELECT report_id, factory_id, rn, submitted_at,
       CAST(CASE WHEN is_abusive THEN greatest(0, 75 - 40 * severity) ELSE 80 END AS DOUBLE)
         AS morale
FROM r WHERE rn = 1
UNION ALL
SELECT r.report_id, r.factory_id, r.rn, r.submitted_at,
       CAST(CASE WHEN r.is_abusive THEN greatest(0, {_RECOVER} - 40 * r.severity)
            ELSE least(100, {_RECOVER} + 5) END AS DOUBLE)
FROM m JOIN r ON r.factory_id IS NOT DISTINCT FROM m.factory_id AND r.rn = m.rn + 1"""),
    body="SELECT report_id, factory_id, submitted_at, morale FROM m", recursive=True)
