"""SQL-registered functions equal the Column functions; fixed checks of the scoring rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantwatch.functions import (
    aqi_pm25, c_to_f, compliance_score_vector, f_to_c, fallback_risk, heat_index, max_noise_hours,
    risk_level,
)
from plantwatch.functions.sql import register_breach_summary, register_sql_functions
from plantwatch.plans import compliance as cp
from tests.helpers import sf_dir


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_scoring_rules(spark):
    assert _one(spark, compliance_score_vector(F.lit(22.0), F.lit(40.0), F.lit(70.0),
                                               F.lit(500.0), F.lit(1.0))) == 100
    assert _one(spark, compliance_score_vector(F.lit(35.0), F.lit(80.0), F.lit(95.0),
                                               F.lit(50.0), F.lit(6.0))) == 15
    assert [_one(spark, risk_level(F.lit(float(s)))) for s in (90, 60, 30, 10)] == [
        "LOW", "MEDIUM", "HIGH", "CRITICAL"]
    assert _one(spark, f_to_c(F.lit(212.0))) == pytest.approx(100)
    assert _one(spark, c_to_f(F.lit(0.0))) == pytest.approx(32)
    assert _one(spark, max_noise_hours(F.lit(90.0))) == pytest.approx(8.0)
    assert _one(spark, max_noise_hours(F.lit(95.0))) == pytest.approx(4.0)
    assert 0 <= _one(spark, aqi_pm25(F.lit(0.005))) <= 50
    assert _one(spark, aqi_pm25(F.lit(0.0121))) == pytest.approx(50)  # first segment wins
    assert _one(spark, heat_index(F.lit(95.0), F.lit(80.0))) > 100
    assert _one(spark, fallback_risk(F.lit(85.0), F.lit(70.0), F.lit(1500.0), F.lit(90.0),
                                     F.lit(200.0))) == pytest.approx(0.4433)
    assert _one(spark, fallback_risk(F.lit(72.0), F.lit(45.0), F.lit(850.0), F.lit(70.0),
                                     F.lit(400.0))) == 0


def test_sql_functions_match_columns(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame(
        [(t, h, n, l, v, p) for t in (-1.0, 20.0, 24.4, 30.0) for h in (19.0, 45.0, 61.0)
         for n in (80.0, 85.0, 90.0, 115.0) for l in (100.0, 300.0) for v in (1.0, 5.0)
         for p in (None, 0.0121, 0.3, 0.6)],
        "t double, h double, n double, l double, v double, p double")
    got = df.selectExpr("compliance_score(t, h, n, l, v) a", "risk_level(t * 3) b",
                        "heat_index(t * 4, h) c", "max_noise_hours(n) d", "aqi_pm25(p) e",
                        "f_to_c(t) f")
    want = df.select(compliance_score_vector("t", "h", "n", "l", "v").alias("a"),
                     risk_level(F.col("t") * 3).alias("b"),
                     heat_index(F.col("t") * 4, "h").alias("c"), max_noise_hours("n").alias("d"),
                     aqi_pm25("p").alias("e"), f_to_c("t").alias("f"))
    def key(rows):
        return sorted((tuple((x is None, x) for x in r) for r in rows))

    assert key(got.collect()) == key(want.collect())


def test_breach_summary_table_function(spark):
    flat = cp.breach_details_flat(spark, sf_dir("sf0.001"))
    register_breach_summary(spark, flat)
    got = spark.sql("SELECT * FROM breach_summary('FAC-40213', DATE'2025-02-03', "
                    "DATE'2025-02-10')")
    want = cp.breach_summary(spark, sf_dir("sf0.001"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
