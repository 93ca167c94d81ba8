"""Loaders of the published files, completeness, week labels, flags and streams."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from plantwatch.functions import completeness, week_label
from plantwatch.sources import files


def test_station_loaders(spark, tmp_path):
    # Made-up lines in the layout of the published hourly chemical-sensor file.
    p = tmp_path / "uci.csv"
    p.write_text("Date;Time;CO;S1;NMHC;C6H6;S2;NOx;S3;NO2;S4;S5;T;RH;AH\n"
                 "10/03/2004;18.00.00;2,6;1360;150;11,9;1046;166;1056;113;1692;1268;13,6;48,9;0,7578\n"
                 "10/03/2004;19.00.00;-200;1292;112;9,4;955;103;1174;92;1559;972;13,3;47,7;0,7255\n",
                 encoding="utf-8")
    rows = files.load_air_quality_uci(spark, str(p)).orderBy("time_str").collect()
    assert rows[0].co_gt == 2.6 and rows[1].co_gt is None and rows[0].temperature == 13.6
    assert rows[0].source_file.endswith("uci.csv")
    q = tmp_path / "inc.csv"
    q.write_text('incident_id,incident_date,country,local_site,industry_sector,accident_level,'
                 'potential_level,genre,employee_type,critical_risk,description\n'
                 '7,2024-06-01 07:00:00,C1,S1,Mining,I,IV,Male,Employee,Others,"line one\r\n'
                 'line two"\n', encoding="utf-8")
    inc = files.load_incidents_csv(spark, str(q)).first()
    assert inc.incident_id == 7 and "line two" in inc.description


def test_completeness_and_week_labels(spark):
    row = spark.range(1).select(
        completeness(F.lit(1.0), F.lit(None), F.lit(2.0), F.lit(None)).alias("c"),
        week_label(F.lit(dt.date(2025, 1, 30))).alias("w"),
        week_label(F.lit(dt.date(2025, 1, 30)), padded=False).alias("s"),
        week_label(F.lit(dt.date(2024, 12, 30))).alias("y")).first()
    assert (row.c, row.w, row.s, row.y) == (0.5, "2025-W05", "2025-W5", "2025-W01")
