"""The health and scoring functions registered for SQL users.

``register_sql_functions`` creates session-scoped SQL functions (``CREATE
TEMPORARY FUNCTION ... RETURN``): plain SQL expressions, so they run in the JVM
and inline into whole-stage code generation like built-ins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.functions.scores import AQI_PM25_SEGMENTS

_AQI_BRANCHES = " ".join(
    f"WHEN x >= {lo} AND x <= {hi} THEN {ilo} + ({ihi} - {ilo}) * (x - {lo}) / ({hi} - {lo})"
    for lo, hi, ilo, ihi in AQI_PM25_SEGMENTS)

SQL_FUNCTIONS = {
    "f_to_c": "(f DOUBLE) RETURNS DOUBLE RETURN (f - 32) * 5 / 9",
    "c_to_f": "(c DOUBLE) RETURNS DOUBLE RETURN c * 9 / 5 + 32",
    "heat_index": """(f DOUBLE, rh DOUBLE) RETURNS DOUBLE RETURN
        CASE WHEN f < 80 THEN f ELSE
          -42.379 + 2.04901523 * f + 10.14333127 * rh - 0.22475541 * f * rh
          - 0.00683783 * f * f - 0.05481717 * rh * rh + 0.00122874 * f * f * rh
          + 0.00085282 * f * rh * rh - 0.00000199 * f * f * rh * rh END""",
    "max_noise_hours": """(dba DOUBLE) RETURNS DOUBLE RETURN
        CASE WHEN dba < 85 THEN NULL WHEN dba >= 115 THEN 0.25
             ELSE 8 / power(2, (dba - 90) / 5) END""",
    "compliance_score": """(t DOUBLE, h DOUBLE, n DOUBLE, l DOUBLE, v DOUBLE) RETURNS DOUBLE RETURN
        greatest(0, least(100, 100
          - CASE WHEN t < 20 OR t > 24.4 THEN 15 ELSE 0 END
          - CASE WHEN h < 20 OR h > 60 THEN 10 ELSE 0 END
          - CASE WHEN n > 90 THEN 25 WHEN n > 85 THEN 15 ELSE 0 END
          - CASE WHEN l < 110 THEN 15 WHEN l < 300 THEN 8 ELSE 0 END
          - CASE WHEN v > 5 THEN 20 WHEN v > 2.5 THEN 12 ELSE 0 END))""",
    "risk_level": """(score DOUBLE) RETURNS STRING RETURN
        CASE WHEN score >= 80 THEN 'LOW' WHEN score >= 50 THEN 'MEDIUM'
             WHEN score >= 20 THEN 'HIGH' ELSE 'CRITICAL' END""",
    "aqi_pm25": f"""(x DOUBLE) RETURNS DOUBLE RETURN
        CASE WHEN x IS NULL OR x < 0 THEN NULL {_AQI_BRANCHES} ELSE 500 END""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the scalar functions for SQL in this session; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)


def register_breach_summary(spark: SparkSession, breach_details_flat: DataFrame,
                            view: str = "breach_details_flat") -> None:
    """Expose the breach summary as a SQL table function over a breach-details view:
    ``SELECT * FROM breach_summary('FAC-1', DATE'2025-02-03', DATE'2025-02-10')``."""
    breach_details_flat.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION breach_summary(
            p_factory STRING, p_start DATE, p_end DATE)
        RETURNS TABLE (breach_category STRING, total_breaches BIGINT, breach_hours BIGINT,
                       pct_of_hours DOUBLE)
        RETURN SELECT breach_category, CAST(sum(breach_count) AS BIGINT),
                      count(DISTINCT hour_timestamp),
                      try_divide(count(DISTINCT hour_timestamp) * 100.0,
                                 CAST(datediff(p_end, p_start) * 24 AS DOUBLE))
               FROM {view}
               WHERE factory_id = p_factory
                 AND hour_timestamp BETWEEN CAST(p_start AS TIMESTAMP_NTZ)
                                        AND CAST(p_end AS TIMESTAMP_NTZ)
               GROUP BY breach_category""")
