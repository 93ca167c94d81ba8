import numpy as np
from pyspark.sql import functions as F

from plantwatch.llm import vector_search
from plantwatch.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def exact(rows, k):
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    out = {}
    for q in (i for i in vectors if i % 10 == 0):
        scores = [(-round(float(vectors[q] @ v / np.linalg.norm(vectors[q]) / np.linalg.norm(v)), 10), i)
                  for i, v in vectors.items() if i != q]
        out[q] = [i for _, i in sorted(scores)[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(1500)]
    rows += [(i, rows[7][1]) for i in range(1500, 1700)]
    got = found(nearest_neighbours(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), F.col("vec_id") % 10 == 0, 5))
    want = exact(rows, 5)
    assert all(len(v) == 5 for v in got.values()) and got.keys() == want.keys()
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)
    assert got[1500] == [7, 1501, 1502, 1503, 1504]


def test_recall_holds_with_many_lists():
    """Lists posted to and read for 300,000 vectors without clusters, against brute force."""
    x = np.random.default_rng(5).normal(size=(300_000, 64)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1)[:, None]
    lists = len(x) // vector_search.LIST_SIZE
    graph = vector_search.CentroidGraph(vector_search.balanced_centroids(x[:20_000].astype(float), lists))
    hits = []
    for q in range(100):
        best = np.argpartition(-(x @ x[q]), 6)[:6]
        posted, distance = graph.nearest(x[best[best != q]].astype(float))
        posted = np.where(distance <= vector_search.POST_RATIO * distance[:, :1], posted, -1)
        read = graph.nearest(x[q:q + 1].astype(float), vector_search.search_width(lists))[0]
        hits += np.isin(posted, read).any(axis=1).tolist()
    assert np.mean(hits) >= 0.95


def test_odd_vectors_take_no_part(spark):
    bad = [(20, None), (21, []), (22, [0.0, 0.0]), (23, [1.0, None]), (30, [float("nan"), 1.0]),
           (31, [float("inf"), 1.0]), (40, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    good = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (1, [1.0, 0.1]), (2, [0.0, 5.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in bad + good], SCHEMA)
    assert found(nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, 5)) == {0: [1, 2]}
    assert nearest_neighbours(vectors.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0
