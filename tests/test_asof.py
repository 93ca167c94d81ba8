"""As-of lookup against a brute-force scan, with ties, nulls and gaps of days."""

import datetime as dt
import random

from plantwatch.operators.asof import asof_latest


def test_asof_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 1, 6)
    right = [(rng.choice(["A", "B"]), base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 4)),
              i, float(i)) for i in range(150)]
    left = [(rng.choice(["A", "B", "C", None]),
             base + dt.timedelta(minutes=rng.randint(-120, 60 * 24 * 5)), j) for j in range(300)]
    left.append(("A", right[0][1], 999))  # same time as a right row: counts as earlier
    r = spark.createDataFrame(right, "k string, t timestamp_ntz, rid long, v double")
    l = spark.createDataFrame(left, "k string, t timestamp_ntz, lid long")
    got = {row.lid: row.v for row in asof_latest(l, r, "k", "t", "t", "v",
                                                  right_order=["rid"]).collect()}
    want = {}
    for k, t, lid in left:
        cands = [(rt, rid, v) for rk, rt, rid, v in right if rk == k and k is not None and rt <= t]
        want[lid] = max(cands)[2] if cands else None
    assert got == want
