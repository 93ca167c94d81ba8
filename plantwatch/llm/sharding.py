"""Sharding by best-fit-decreasing bin packing.

Documents with equal texts form a group that is never divided. Groups go, largest first,
into the shard with the least room that still holds them; shards are found in a balanced
tree. Groups of one size class are interchangeable, so the packing works on a histogram of
bounded length and Spark deals the groups out by their number within the class.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from plantwatch.session import materialize
from plantwatch.sources.tables import read_table

SHARDS = 8
# Sizes are rounded up to this many steps per power of two.
STEPS = 1024
SALTS = 256


class Node:
    __slots__ = ("key", "rank", "left", "right")

    def __init__(self, key, rank):
        self.key, self.rank, self.left, self.right = key, rank, None, None


class RoomTree:
    """Bins ordered by (room, number) in a treap, which random ranks keep balanced."""

    def __init__(self):
        self.root, self._random = None, random.Random(3)

    def _split(self, node, key):
        """Trees of the entries below ``key`` and of the others."""
        if node is None:
            return None, None
        if node.key < key:
            node.right, high = self._split(node.right, key)
            return node, high
        low, node.left = self._split(node.left, key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low.rank > high.rank:
            low.right = self._merge(low.right, high)
            return low
        high.left = self._merge(low, high.left)
        return high

    def add(self, room: int, number: int) -> None:
        low, high = self._split(self.root, (room, number))
        self.root = self._merge(self._merge(low, Node((room, number), self._random.random())), high)

    def take(self, size: int | None) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``; for null the
        bin with the most room."""
        low, high = self._split(self.root, (size, -1)) if size is not None else (None, self.root)
        node = high
        while node and (node.left if size is not None else node.right):
            node = node.left if size is not None else node.right
        if node:
            below, rest = self._split(high, node.key)
            high = self._merge(below, self._split(rest, (node.key[0], node.key[1] + 1))[1])
        self.root = self._merge(low, high)
        return node.key if node else None


def pack(sizes: list[tuple[int, int]], capacity: int | None = None,
         shards: int | None = None) -> list[tuple[int, int, int, int]]:
    """Pack groups, given as (size, number of groups), into bins.

    With ``capacity``, as few bins as best fit needs; a larger group has a bin of its own.
    With ``shards``, that many bins of nearly equal content. Returns runs (size, first
    group, end, bin) that number the groups of each size from 0.
    """
    sizes = sorted(((s, n) for s, n in sizes if n), reverse=True)
    tree, bins = RoomTree(), 0
    if shards:
        total, free = sum(s * n for s, n in sizes), shards
        for size in (s for s, n in sizes for _ in range(min(n, shards))):
            if free == 1 or size * free <= total:
                break
            total, free = total - size, free - 1
        capacity = max(1, -(-total // free))
        for bins in range(shards):
            tree.add(capacity, bins)
    runs = []
    for size, count in sizes:
        at = 0
        while at < count:
            found = tree.take(size)
            if found is None and shards:
                found = tree.take(None)
            elif found is None:
                found, bins = (max(capacity, size), bins), bins + 1
            room, number = found
            n = min(count - at, max(1, room // size))
            tree.add(room - n * size, number)
            runs.append((size, at, at + n, number))
            at += n
    return runs


def numbered(rows: DataFrame, key: str, unique: str, name: str) -> DataFrame:
    """``rows`` with gapless numbers from 0 within each ``key``, in no special order. Each
    key is numbered in salted parts, so none has to fit into one task. ``rows`` must be
    stored, because it is read twice."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(unique), F.lit(SALTS)))
    parts = salted.groupBy(key, "salt").count()
    before = F.sum("count").over(Window.partitionBy(key).orderBy("salt")) - F.col("count")
    own = F.row_number().over(Window.partitionBy(key, "salt").orderBy(unique)) - 1
    return (salted.withColumn("own", own).join(parts.select(key, "salt", before.alias("before")), [key, "salt"])
            .withColumn(name, F.col("own") + F.col("before")).drop("salt", "own", "before"))


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` and
    ``slot`` (gapless from 0 in each shard) of every row of ``docs``.

    Give either the number of ``shards`` or their ``capacity`` in bytes. Null texts count as
    empty. A group that is larger than an equal share stays whole, and the other shards
    share the rest equally. Repeated rows and rows without an id are rows like all others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("same_text"),
        F.monotonically_increasing_id().alias("row")), "sizes")
    groups = rows.groupBy("same_text").agg(F.sum("size").alias("bytes"))
    step = F.greatest(F.lit(1), F.pow(F.lit(2), F.floor(F.log2("bytes")) - F.lit(STEPS.bit_length() - 1))).cast("long")
    groups = materialize(groups.withColumn("class", F.ceil(F.col("bytes") / step).cast("long") * step), "groups")
    histogram = groups.groupBy("class").count().collect()
    runs = pack([(r["class"], r["count"]) for r in histogram], capacity, shards)
    plan = docs.sparkSession.createDataFrame(runs, "class long, first long, end long, shard int")
    placed = (numbered(groups, "class", "same_text", "number").join(plan, "class")
              .where("number >= first and number < end").select("same_text", "shard"))
    sharded = materialize(rows.join(placed, "same_text").drop("same_text"), "sharded")
    return (numbered(sharded, "shard", "row", "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed documents in eight shards of nearly equal bytes (the law ``bytes``)."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
