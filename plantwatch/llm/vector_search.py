"""Approximate nearest neighbours with balanced posting lists.

Balanced clustering of a bounded sample gives centroids. Every vector is posted to its
nearest centroid and, near a boundary, to the other close ones. A query walks a small graph
of the centroids and reads the lists whose distance is within a ratio of the nearest one. It
reads more of them the more lists there are, as its neighbours then lie in more lists.
Equal vectors are one entry, and long lists are read in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from plantwatch.session import materialize
from plantwatch.sources.tables import read_table

FIT_VECTORS = 20_000
LIST_SIZE, MAX_LISTS = 200, 4096
EDGES, BEAM = 12, 24
POST_RATIO, SEARCH_RATIO = 1.1, 1.6
BLOCK = 2000
NEIGHBOURS = 5


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors. Large clusters become dearer from round to round, so
    that sizes stay close to each other."""
    rng = np.random.default_rng(1)
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    price = np.zeros(lists)
    for _ in range(rounds):
        near = np.concatenate([(part @ centroids.T - price).argmax(axis=1)
                               for part in np.array_split(sample, len(sample) // 4096 + 1)])
        count = np.bincount(near, minlength=lists)
        price += 0.05 * (count / (len(sample) / lists) - 1).clip(-1, 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, sample)
        norm = np.linalg.norm(sums, axis=1)
        centroids = np.where(norm[:, None] > 0, sums / np.maximum(norm, 1e-30)[:, None], centroids)
    return centroids


class CentroidGraph:
    """Centroids, each linked to its nearest ones and to a few others, searched by a beam."""

    def __init__(self, centroids: np.ndarray):
        n = len(centroids)
        self.centroids = centroids
        near = np.stack([np.argsort(-(c @ centroids.T), kind="stable")[:EDGES] for c in centroids])
        far = np.random.default_rng(2).integers(0, n, (n, 4))
        self.links = np.concatenate([near, far], axis=1)

    def nearest(self, vectors: np.ndarray, width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Centroids of each unit vector's final beam, nearest first, and their distances."""
        n = len(self.centroids)
        entries = np.linspace(0, n - 1, min(n, width)).astype(np.int64)
        beam = np.tile(entries, (len(vectors), 1))
        while True:
            seen = np.sort(np.concatenate([beam, self.links[beam].reshape(len(beam), -1)], axis=1), axis=1)
            distance = np.linalg.norm(self.centroids[seen] - vectors[:, None], axis=2)
            distance[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
            order = np.argsort(distance, axis=1, kind="stable")[:, :len(entries)]
            new = np.take_along_axis(seen, order, axis=1)
            if (new == beam).all():
                return new, np.take_along_axis(distance, order, axis=1)
            beam = new


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, also very short and very long ones."""
    vectors = vectors / np.abs(vectors).max(axis=1)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def search_width(lists: int) -> int:
    """Lists that a query may read: all of a few, and more by the root of their number."""
    return max(BEAM, int(np.ceil(2.5 * np.sqrt(lists))))


def _lists(shared, ratio: float, width: int):
    """Task function: the entry and each list, of the nearest ``width``, whose distance is
    within ``ratio`` of the nearest centroid's."""
    step = max(1, 128 * BEAM // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                lists, distance = shared.value.nearest(unit(_matrix(part["vector"])), width)
                row, k = np.nonzero((distance <= ratio * distance[:, :1] + 1e-12) & np.isfinite(distance))
                yield pa.RecordBatch.from_arrays(
                    [part["entry"].take(pa.array(row)), pa.array(lists[row, k].astype(np.int32))], ["entry", "list"])
    return run


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _best(k: int):
    """Task function: for each query of a block, the best ``k`` ids among the vectors of a
    block, and all that tie with the last of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, posted = batch["asked"][i].values, batch["posted"][i].values
                q, v = _matrix(asked.field("vector")), _matrix(posted.field("vector"))
                scores = (q / np.sqrt((q * q).sum(axis=1))[:, None]) @ (v / np.sqrt((v * v).sum(axis=1))[:, None]).T
                last = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(q), -2.0)
                row, at = np.nonzero(scores >= last[:, None] - 1e-12)
                yield pa.RecordBatch.from_arrays(
                    [asked.field("entry").take(pa.array(row)), posted.field("ids").take(pa.array(at)),
                     pa.array(cosines(q[row], v[at]))], ["query", "ids", "score"])
    return run


def _in_lists(rows: DataFrame, fields: list[str], name: str) -> DataFrame:
    """The rows of each list, gathered in blocks of bounded size. The block counts, at most
    ``MAX_LISTS`` rows, are broadcast, so the blocks of a long list spread over many tasks."""
    blocks = rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return (rows.join(F.broadcast(blocks), "list")
            .groupBy("list", F.pmod(F.xxhash64("entry"), F.col("blocks")).alias("block"))
            .agg(F.collect_list(F.struct(*fields)).alias(name)).drop("block"))


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors of the most frequent length that have a direction and only finite parts."""
    v = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                       F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    v = v.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~bad
                & F.exists("vector", lambda x: x != 0))
    usual = v.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return v.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest_neighbours(vectors: DataFrame, asked, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other vectors of each query by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are its rows that fulfil ``asked``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id. Vectors that are null, zero, not finite or of an unusual length take no part.
    Repeated ids count once; of a query's different vectors the smallest is asked. A query
    whose lists hold fewer than ``k`` candidates is compared with all lists.
    """
    spark, usable = vectors.sparkSession, _usable(vectors)
    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = materialize(
        usable.withColumn("place", smallest).where(F.col("place") <= k + 1).groupBy("vector")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
        .withColumn("entry", F.monotonically_increasing_id()), "vectors")
    queries = materialize(usable.where(asked).groupBy(F.col("vec_id").alias("query_id"))
                          .agg(F.min("vector").alias("vector")), "queries")
    wanted = materialize(queries.groupBy("vector").agg(F.min("query_id").alias("entry")), "wanted")

    total = entries.count()
    sample = (entries.where(F.pmod(F.xxhash64("entry"), F.lit(1 << 20))
                            < int(min(1.0, FIT_VECTORS / max(total, 1)) * (1 << 20))).select("vector").toPandas())
    rows = sample["vector"].tolist() or [r["vector"] for r in entries.select("vector").head(1)] or [[1.0]]
    points = unit(np.array(rows, np.float64))
    lists = int(min(max(total // LIST_SIZE, 1), MAX_LISTS, len(points)))
    graph = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(points, lists)))

    def posted(rows: DataFrame, ratio: float, width: int) -> DataFrame:
        return rows.select("entry", "vector").mapInArrow(_lists(graph, ratio, width), "entry long, list int")

    index = materialize(_in_lists(posted(entries, POST_RATIO, BEAM).join(entries, "entry"),
                               ["ids", "vector"], "posted"), "lists")

    def search(probes: DataFrame) -> DataFrame:
        pairs = _in_lists(probes.join(wanted, "entry"), ["entry", "vector"], "asked").join(index, "list")
        found = (pairs.select("asked", "posted")
                 .mapInArrow(_best(k + 1), "query long, ids array<long>, score double")
                 .select("query", "score", F.explode("ids").alias("vec_id"))
                 .groupBy("query", "vec_id").agg(F.max("score").alias("score")))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")

    found = materialize(search(posted(wanted, SEARCH_RATIO, search_width(lists))), "found")
    enough = found.groupBy("query").count().where(F.col("count") > k).select(F.col("query").alias("entry"))
    short = materialize(wanted.select("entry").join(enough, "entry", "left_anti"), "short")
    if not short.isEmpty():
        every = short.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1))))
        found = found.join(short, found.query == short.entry, "left_anti").unionByName(search(every))
    named = queries.join(wanted, "vector").select("query_id", "entry")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (named.join(found, F.col("entry") == F.col("query")).where("query_id <> vec_id")
            .withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest landed embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
