"""Text-report jobs against result SQL, and the classifier's held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from plantwatch.operators import text as text_ops
from plantwatch.plans import text as t
from plantwatch.sources import read_table
from tests.helpers import assert_same, sf_dir

CASES = [
    (t.moderate_text_reports, t.MODERATE_TEXT_REPORTS_SQL),
    (t.abuse_summary, t.ABUSE_SUMMARY_SQL),
    (t.abuse_warnings, t.ABUSE_WARNINGS_SQL),
    (t.latest_reports_top, t.LATEST_REPORTS_TOP_SQL),
    (t.purge_reports, t.PURGE_REPORTS_SQL),
    (t.worker_morale, t.WORKER_MORALE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_result_sql(spark, job, sql, folder):
    assert_same(job(spark, sf_dir(folder)), sql, sf_dir(folder))


def test_purge_is_idempotent(spark):
    mod = t.moderate_text_reports(spark, sf_dir("sf0.001"))
    once = text_ops.purge_reports(mod, "FAC-40213")
    twice = text_ops.purge_reports(once, "FAC-40213")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert text_ops.purge_reports(mod, None).count() == 0


def test_morale_stays_in_range(spark):
    rows = t.worker_morale(spark, sf_dir("sf0.01")).collect()
    assert rows and all(0 <= r.morale <= 100 for r in rows)


def test_toxicity_held_out_accuracy(spark):
    reports = read_table(spark, sf_dir("sf0.1"), "text_reports")
    labelled = reports.filter(F.col("moderator_label").isNotNull())
    held = labelled.filter(F.xxhash64("report_id") % 5 == 0)
    train = reports.join(held.select("report_id"), "report_id", "left_anti")
    model = text_ops.fit_toxicity_model(train)
    scored = text_ops.score_toxicity(model, held).join(
        held.select("report_id", "moderator_label"), "report_id")
    agree = scored.agg(F.avg((F.col("predicted_toxic").cast("int")
                              == F.col("moderator_label")).cast("double"))).first()[0]
    assert agree >= 0.85, agree


def test_toxicity_scores_every_report(spark):
    out = t.toxicity_classifier(spark, sf_dir("sf0.01"))
    n = read_table(spark, sf_dir("sf0.01"), "text_reports").count()
    rows = out.collect()
    assert len(rows) == n
    assert all(0.0 <= r.toxic_probability <= 1.0 for r in rows)
