"""File readers, writers and layout helpers on small files written for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from plantwatch.sources import files, writers


def _write(tmp_path, name, text):
    p = tmp_path / name
    p.write_text(text, encoding="utf-8")
    return str(p)


def test_delimited_null_tokens_and_decimal_comma(spark, tmp_path):
    # Made-up station rows in the semicolon preset: -200 marks a missing value.
    path = _write(tmp_path, "uci.csv",
                  "date;co;temp\n10/03/2004; 2,6 ;13,6\n11/03/2004;-200;NA\n12/03/2004;1,9\n")
    schema = StructType([StructField("date", StringType()), StructField("co", DoubleType()),
                         StructField("temp", DoubleType())])
    rows = files.read_delimited(spark, path, schema, sep=";", null_tokens=files.SEMICOLON_NULLS,
                                decimal_comma=True).orderBy("date").collect()
    assert [(r.co, r.temp) for r in rows] == [(2.6, 13.6), (None, None), (1.9, None)]


def test_tolerant_load_splits_rejects(spark, tmp_path):
    path = _write(tmp_path, "aq.csv", "a,b\n1,2.5\nx,3\n4,5\n")
    schema = StructType([StructField("a", DoubleType()), StructField("b", DoubleType())])
    good, rejects = files.tolerant_load(spark, path, schema)
    assert sorted((r.a, r.b) for r in good.collect()) == [(1.0, 2.5), (4.0, 5.0)]
    assert rejects.count() == 1


def test_sml_layouts(spark, tmp_path):
    tab = _write(tmp_path, "sml.txt", "1336000000.0\t18.5\t17.9\t40\t41\t210\t220\t30\t31\t12\t60\t1010\n")
    row = files.load_sml2010(spark, tab, "tab").first()
    assert row.epoch_time == 1336000000.0 and row.co2_comedor == 210.0 and row.pressure == 1010.0
    vals = " ".join(str(float(i)) for i in range(22))
    space = _write(tmp_path, "sml2.txt", f"13/03/2012 11:45 {vals}\n")
    row2 = files.load_sml2010(spark, space, "space").first()
    assert row2.temp_comedor_c == 0.0 and row2.co2_comedor == 3.0 and row2.humidity_exterior == 20.0


def test_assign_ids_follow_order(spark):
    df = spark.createDataFrame([(i, f"k{(i * 7) % 50}") for i in range(200)], "v int, k string")
    out = writers.assign_ids(df.repartition(5), ["k", "v"], start=10, name="rid").collect()
    ordered = sorted(out, key=lambda r: (r.k, r.v))
    assert [r.rid for r in ordered] == list(range(10, 210))


def test_api_records_to_raw(spark):
    # Made-up API record of a device for the test.
    rec = spark.createDataFrame(
        [("D1", "F1", 1736934330362, dt.datetime(2025, 1, 15, 9, 45),
          (75.7, 56.4, 670.0, None, 562.0, 1010.7, 1.84))],
        "deviceId string, companyId string, timestamp long, record_time timestamp_ntz, "
        "metrics struct<temperature double, humidity double, airQuality double, noise double, "
        "lighting double, pressure double, vibration double>")
    row = writers.api_records_to_raw(rec).first()
    assert row.pressure_kpa == pytest.approx(101.07) and row.noise_dba is None
    assert '"deviceId":"D1"' in row.raw_payload


def test_clustered_layout(spark):
    df = spark.createDataFrame([(f"F{i % 3}", i) for i in range(30)], "f string, t int")
    parts = writers.clustered(df, ["f", "t"], 3).rdd.glom().collect()
    for p in parts:
        keys = [(r.f, r.t) for r in p]
        assert keys == sorted(keys)
