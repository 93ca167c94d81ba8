"""Table writers: day replacement, weekly refresh, purge, registry, backfill, intake."""

import datetime as dt

from pyspark.sql import functions as F

from plantwatch.operators import clean as clean_ops, compliance as comp, late, packets as pk
from plantwatch.plans import compliance, operations, packets, text
from plantwatch.plans.defaults import AS_OF
from plantwatch.sources import read_table, tables_out
from tests.helpers import sf_dir


def test_replace_day_and_weekly(spark, tmp_path):
    daily = compliance.daily_compliance(spark, sf_dir("sf0.001")).cache()
    path = str(tmp_path / "daily")
    days = [r.compliance_date for r in daily.select("compliance_date").distinct().collect()
            if r.compliance_date is not None]
    for d in days:
        tables_out.replace_day(daily, path, d)
    tables_out.replace_day(daily, path, days[0])
    stored = spark.read.parquet(path)
    assert stored.count() == daily.filter(F.col("compliance_date").isNotNull()).count()
    weekly = str(tmp_path / "weekly")
    tables_out.refresh_weekly(spark, stored, weekly, stored.select("compliance_date"))
    tables_out.refresh_weekly(spark, stored, weekly, stored.select("compliance_date").limit(1))
    want = comp.weekly_trend(stored)
    assert spark.read.parquet(weekly).count() == want.count()


def test_purge_and_registry(spark, tmp_path):
    mod = text.moderate_text_reports(spark, sf_dir("sf0.001"))
    path = str(tmp_path / "abuse")
    mod.drop("flagged").write.parquet(path)
    left = tables_out.purge_abuse_table(spark, path, "FAC-40213")
    assert left.filter(F.col("factory_id") == "FAC-40213").count() == 0
    assert left.count() == mod.filter(F.col("factory_id").isNull()
                                      | (F.col("factory_id") != "FAC-40213")).count()
    reg = str(tmp_path / "nodes")
    read_table(spark, sf_dir("sf0.001"), "sensor_nodes").write.parquet(reg)
    clean = compliance.clean_readings(spark, sf_dir("sf0.001"))
    once = sorted(map(tuple, tables_out.rewrite_registry(spark, reg, clean, AS_OF).collect()),
                  key=str)
    twice = sorted(map(tuple, tables_out.rewrite_registry(spark, reg, clean, AS_OF).collect()),
                   key=str)
    assert once == twice


def test_backfill_merge_fixes_late_hours(spark, tmp_path):
    clean = compliance.clean_readings(spark, sf_dir("sf0.01")).cache()
    late_rows = late.late_readings(clean)
    on_time = clean.join(late_rows.select("reading_id"), "reading_id", "left_anti")
    facts = str(tmp_path / "facts")
    (comp.hourly_compliance(on_time).withColumn("fact_date", F.to_date("hour_timestamp"))
     .write.partitionBy("fact_date").parquet(facts))
    tables_out.merge_backfill(spark, late_rows, clean, facts)
    got = spark.read.parquet(facts).drop("fact_date")
    want = comp.hourly_compliance(clean)
    key = comp.HOURLY_KEYS + ["compliance_score"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == \
        sorted(map(tuple, want.select(*key).collect()), key=str)


def test_write_ingested(spark, tmp_path):
    packets_df = read_table(spark, sf_dir("sf0.001"), "device_packets")
    decoded = pk.decode_lines(packets_df)
    records = pk.bridge_records(decoded, pk.dedupe_similar_packets(pk.ewma_noise_smoothing(decoded)))
    raw, quarantine = str(tmp_path / "raw"), str(tmp_path / "q")
    tables_out.write_ingested(records, raw, quarantine, dt.datetime(2025, 3, 3))
    ingested = pk.ingest_api_records(records)
    assert spark.read.parquet(raw).count() == ingested.filter("reject_reason IS NULL").count()
    assert spark.read.parquet(raw).filter("raw_payload IS NULL").count() == 0
    tables_out.write_ingested(records, raw, quarantine, dt.datetime(2025, 3, 3, 0, 0, 1))
    appended = spark.read.parquet(raw).drop("reading_date")
    cleaned = clean_ops.clean_readings(appended, dt.datetime(2025, 3, 4))
    assert cleaned.count() == 2 * ingested.filter("reject_reason IS NULL").count() > 0
