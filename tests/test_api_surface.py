"""Writers, model persistence and the remaining streams, on small data."""

import datetime as dt
import json
import uuid
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from plantwatch.operators import text
from plantwatch.sources import files, read_table, writers
from tests.helpers import sf_dir


def test_json_records_and_row_writers(spark, tmp_path):
    # Made-up posted scores, as the API sends them (numbers as strings).
    p = tmp_path / "scores.json"
    p.write_text(json.dumps([{"score_id": "1", "factory_id": "F1", "sensor_node_id": "N1",
                              "score_timestamp": "2025-01-06 10:00:00", "risk_score": "0.25",
                              "confidence": "0.9", "created_at": None}]), encoding="utf-8")
    schema = StructType([StructField(n, StringType()) for n in (
        "score_id", "factory_id", "sensor_node_id", "score_timestamp", "risk_score",
        "confidence", "created_at")])
    posted = files.read_json_records(spark, str(p), schema)
    row = writers.risk_score_rows(posted).first()
    assert row.risk_score == 0.25 and row.created_at == dt.datetime(2025, 1, 6, 10)
    mod = text.moderate_text_reports(read_table(spark, sf_dir("sf0.001"), "text_reports"))
    assert "text" not in writers.abuse_report_rows(mod).columns


def test_toxicity_model_roundtrip(spark, tmp_path):
    reports = read_table(spark, sf_dir("sf0.01"), "text_reports")
    model = text.fit_toxicity_model(reports)
    text.save_toxicity_model(model, str(tmp_path / "model"))
    again = text.load_toxicity_model(str(tmp_path / "model"))
    a = {r.report_id: r.toxic_probability for r in text.score_toxicity(model, reports).collect()}
    b = {r.report_id: r.toxic_probability for r in text.score_toxicity(again, reports).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def _memory_run(spark, df, tmp_path, mode="append"):
    name = f"q_{uuid.uuid4().hex[:8]}"
    q = (df.writeStream.format("memory").queryName(name).outputMode(mode)
         .option("checkpointLocation", str(tmp_path / name)).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.table(name)
