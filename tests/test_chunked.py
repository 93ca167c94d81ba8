"""Chunked folds equal one sequential fold, including state carried across days."""

import datetime as dt
import random

import pandas as pd
import pyarrow as pa

from plantwatch.operators import chunked, rewards, text


def _scores(spark, rows):
    return spark.createDataFrame(rows, "score_id long, factory_id string, created_at timestamp_ntz")


def test_cooldown_carries_across_midnight(spark):
    base = dt.datetime(2025, 1, 6, 23, 30)
    rows = [(1, "F", base), (2, "F", base + dt.timedelta(minutes=40)),
            (3, "F", base + dt.timedelta(minutes=95)), (4, "F", base + dt.timedelta(hours=2, minutes=31)),
            (5, None, base), (6, None, base + dt.timedelta(minutes=61))]
    fold = rewards.cooldown_fold(3_600_000_000)
    out = chunked.chunked_fold(_scores(spark, rows), "factory_id", "created_at", fold,
                               rewards.COOLDOWN_SCHEMA)
    got = {r.score_id: r.granted for r in out.collect()}
    # 2 falls 40 min after grant 1 (next day), 3 is 95 min after 1, 4 is 56 min after 3.
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True, 6: True}


def test_random_folds_match_sequential(spark):
    rng = random.Random(7)
    start = dt.datetime(2025, 1, 6)
    rows = []
    for i in range(600):
        f = rng.choice(["A", "B", "C"])
        rows.append((i, f, start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 6))))
    df = _scores(spark, rows)
    fold = rewards.cooldown_fold(3_600_000_000)
    got = {r.score_id: r.granted for r in
           chunked.chunked_fold(df, "factory_id", "created_at", fold,
                                rewards.COOLDOWN_SCHEMA).collect()}
    shortcut = {r.score_id: r.granted for r in
                chunked.chunked_fold(df, "factory_id", "created_at", fold,
                                     rewards.COOLDOWN_SCHEMA,
                                     rewards.cooldown_entry_matters(3_600_000_000)).collect()}
    assert shortcut == got
    pdf = pd.DataFrame(rows, columns=["score_id", "factory_id", "created_at"])
    want = {}
    for _, g in pdf.groupby("factory_id"):
        out, _ = fold(g, None)
        want.update(dict(zip(out["score_id"], out["granted"])))
    assert got == want


def test_morale_chunks_match_sequential(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 6, 20)
    rows = [(i, "F", start + dt.timedelta(minutes=17 * i), rng.random() < 0.4, rng.random())
            for i in range(120)]
    df = spark.createDataFrame(rows, "report_id long, factory_id string, submitted_at timestamp_ntz, "
                                     "is_abusive boolean, severity double")
    got = {r.report_id: r.morale for r in
           chunked.chunked_fold(df, "factory_id", "submitted_at", text.morale_fold,
                                text.MORALE_SCHEMA).collect()}
    pdf = pd.DataFrame(rows, columns=["report_id", "factory_id", "submitted_at", "is_abusive",
                                      "severity"])
    out, _ = text.morale_fold(pdf, None)
    assert got == dict(zip(out["report_id"], out["morale"]))


def test_forwarding_chunks_match_sequential(spark):
    from plantwatch.operators import packets as pk
    rng = random.Random(11)
    start = dt.datetime(2025, 1, 6, 23, 58)
    rows, t = [], start
    for i in range(400):
        t += dt.timedelta(milliseconds=rng.choice([200, 200, 2000, 2100, 30000, 3_600_000]))
        rows.append(("D", "F", t, 70 + rng.choice([0.0, 0.5, 3.0]), 40.0, 450.0,
                     50 + rng.choice([0.0, 1.0, 5.0]), 300.0, 1000.0,
                     rng.choice([None, 0.5]), rng.choice([None, 40.0, 50.0]), str(i)))
    schema = ("device_id string, factory_id string, received_at timestamp_ntz, "
              "temperature_f double, humidity_pct double, co2_ppm double, noise_dba double, "
              "light_lux double, pressure_hpa double, vibration_ms2 double, magnetic_ut double, "
              "line string")
    df = spark.createDataFrame(rows, schema)
    got = sorted(r.received_at for r in pk.dedupe_similar_packets(df).collect())
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    want = sorted(pk.forward_packets(pdf)["received_at"].dt.to_pydatetime())
    assert got == want


def test_tiny_chunks_on_real_data_match_sequential(spark):
    """Forcing slices of a few rows (as a very hot key would get) keeps every fold exact."""
    from plantwatch.operators import packets as pk
    from plantwatch.plans import packets as pp, text as tp
    from plantwatch.sources import read_table
    from tests.helpers import sf_dir

    scores = read_table(spark, sf_dir("sf0.01"), "risk_scores").filter("risk_score < 0.3") \
        .select("score_id", "factory_id", "created_at")
    fold = rewards.cooldown_fold(3_600_000_000)
    tiny = {r.score_id: r.granted for r in chunked.chunked_fold(
        scores, "factory_id", "created_at", fold, rewards.COOLDOWN_SCHEMA,
        rewards.cooldown_entry_matters(3_600_000_000), target_rows=3).collect()}
    pdf = scores.toPandas()
    want = {}
    for _, g in pdf.groupby("factory_id", dropna=False):
        out, _ = fold(g, None)
        want.update(dict(zip(out["score_id"], out["granted"])))
    assert tiny == want

    smoothed = pk.ewma_noise_smoothing(pk.decode_lines(
        read_table(spark, sf_dir("sf0.01"), "device_packets"))).select(*pk.FORWARD_COLUMNS, "line")
    fwd = sorted((r.device_id, r.received_at) for r in chunked.chunked_fold(
        smoothed, "device_id", "received_at", pk.forward_fold, pk.FORWARD_STRUCT,
        pk.forward_entry_matters, target_rows=5, order=["received_at", "line"]).collect())
    spdf = smoothed.toPandas()
    seq = sorted((d, t.to_pydatetime()) for d, g in spdf.groupby("device_id")
                 for t in pk.forward_packets(g)["received_at"])
    assert fwd == seq

    mod = tp.moderate_text_reports(spark, sf_dir("sf0.01")).filter("is_abusive IS NOT NULL") \
        .select("report_id", "factory_id", "submitted_at", "is_abusive", "severity")
    mor = {r.report_id: r.morale for r in chunked.chunked_fold(
        mod, "factory_id", "submitted_at", text.morale_fold, text.MORALE_SCHEMA,
        text.morale_entry_matters, target_rows=2, order=["submitted_at", "report_id"]).collect()}
    mpdf = mod.toPandas()
    mwant = {}
    for _, g in mpdf.groupby("factory_id", dropna=False):
        out, _ = text.morale_fold(g, None)
        mwant.update(dict(zip(out["report_id"], out["morale"])))
    assert mor == mwant


def test_quiet_keys_are_not_cut_into_weeks(spark):
    rows = [(i, "F", dt.datetime(2025, 1, 6) + dt.timedelta(days=i)) for i in range(50)]
    assert chunked.chunk_seconds(_scores(spark, rows), "factory_id", "created_at", 200_000) > 50 * 86_400


def test_many_keys_are_folded_in_one_batch(spark):
    start = dt.datetime(2025, 1, 6)
    rows = [(10 * k + i, f"F{k:03}", start + dt.timedelta(minutes=40 * i)) for k in range(300) for i in range(4)]
    data = _scores(spark, rows).selectExpr("*", "0L AS _chunk", "CAST(NULL AS string) AS _entry")
    out = data.limit(0).selectExpr("score_id", "factory_id", "true AS granted", "'' AS _exit", "0L AS _chunk",
                                   "struct(created_at) AS _first").toArrow().schema
    fold = chunked._runner(rewards.cooldown_fold(3_600_000_000), "factory_id", out)
    batches = list(fold(data.toArrow().combine_chunks().to_batches()))
    assert len(batches) <= 3
    got = [r for b in batches for r in b.to_pylist() if r["_exit"] is None]
    assert [r["granted"] for r in got] == [True, False, True, False] * 300
    assert sum(r["_exit"] is not None for b in batches for r in b.to_pylist()) == 300


def test_stretches_end_where_key_or_chunk_changes():
    keys = pa.array(["a", "a", None, None, "b", "b", "b"])
    assert chunked._chunk_ends(keys, pa.array([1, 1, 1, 2, 2, None, None])) == [2, 3, 4, 5, 7]
