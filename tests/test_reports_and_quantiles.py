"""Published report hashes and approximate risk quantiles, checked by brute force."""

import hashlib
import json
import math
from collections import defaultdict

from plantwatch.plans import operations as o
from plantwatch.sources import read_table
from tests.helpers import sf_dir


def test_published_reports_hash_and_content(spark):
    reports = o.publish_compliance_reports(spark, sf_dir("sf0.001")).collect()
    daily = {(r.factory_id, r.compliance_date): r
             for r in o.load_daily(spark, sf_dir("sf0.001")).collect()}
    assert len(reports) == len(daily)
    for r in reports:
        assert hashlib.sha256(r.report_json.encode("utf-8")).hexdigest() == r.report_hash
        body = json.loads(r.report_json)
        assert list(body) == sorted(body)
        d = daily[(r.factory_id, r.report_date)]
        assert body["date"] == r.report_date.isoformat()
        assert body["breaches"] == d.total_breaches
        assert body["breach_breakdown"] == dict(d.breach_breakdown)
        assert abs(body["avg_score"] - d.avg_compliance_score) < 1e-9
        assert body["risk_level"] == d.risk_level


def test_verify_flags_tampering(spark):
    ok = o.verify_published_reports(spark, sf_dir("sf0.001")).collect()
    assert ok and all(r.hash_ok for r in ok)
    from plantwatch.operators import governance as g
    pub = o.publish_compliance_reports(spark, sf_dir("sf0.001"))
    from pyspark.sql import functions as F
    tampered = pub.withColumn("report_json", F.regexp_replace("report_json", "LOW", "HIGH"))
    checked = g.verify_published_reports(tampered, read_table(spark, sf_dir("sf0.001"), "factories"))
    changed = [r for r in checked.collect() if "HIGH" in r.report_json]
    assert any(not r.hash_ok for r in changed)


def test_risk_quantiles_within_rank_tolerance(spark):
    got = {r.factory_id: r for r in o.risk_score_quantiles(spark, sf_dir("sf0.01")).collect()}
    by_factory = defaultdict(list)
    for r in read_table(spark, sf_dir("sf0.01"), "risk_scores").collect():
        if r.risk_score is not None:
            by_factory[r.factory_id].append(r.risk_score)
    assert set(got) == set(by_factory)
    for f, values in by_factory.items():
        values.sort()
        n = len(values)
        row = got[f]
        assert row.n == n and row.max_risk == values[-1]
        assert row.high_count == sum(1 for v in values if v > 0.5)
        for q, v in ((0.5, row.median_risk), (0.95, row.p95_risk)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n
