"""Near-duplicate texts: an n-gram Jaccard self-join with Bayesian candidate pruning.

Texts become sets of five-word shingles and short MinHash signatures. Texts that agree on
a whole band of the signature are candidates; their signatures are compared a few values at
a time, and a pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below a tolerance. Whatever is left is verified on the exact
shingle sets. Texts with equal shingle sets are one node throughout, so copies cost nothing,
and hot buckets and clusters are cut into pairs of bounded blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plantwatch.llm import bloom
from plantwatch.llm.components import components
from plantwatch.llm.textbytes import BASE, mix, shingle_set, slices, utf8_texts
from plantwatch.session import materialize
from plantwatch.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 28, 5
STEP = 35
TOLERANCE = 1e-4
BUCKET_BLOCK = 2048
SHINGLES_PER_BLOCK = 500_000
TEXTS_PER_BLOCK = 1024
SALTS = 32

_RNG = np.random.default_rng(11)
_SLOPE = _RNG.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RNG.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of every permutation over a set of 64-bit shingles."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(_SLOPE), 2**32 - 1, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(best, (low[at:at + 1024, None] * _SLOPE + _SHIFT).min(axis=0), out=best)
    return best


def _signed(h) -> list[int]:
    return np.asarray(h, np.uint64).view(np.int64).tolist()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sums, xors, sizes, sigs, bands = [], [], [], [], []
        for text in utf8_texts(batch["text"], lower=True):
            s = shingle_set(text, SHINGLE_WORDS)
            sums.append(s.sum(dtype=np.uint64))
            xors.append(np.bitwise_xor.reduce(mix(s)) if len(s) else np.uint64(0))
            sizes.append(len(s))
            low = minhash(s)
            sigs.append((low & np.uint32(255)).astype(np.uint8).tobytes() if len(s) else None)
            h = np.arange(BANDS, dtype=np.uint64)
            for row in low.reshape(BANDS, BAND_ROWS).T:
                h = mix(h * np.uint64(BASE) + row)
            bands.append(_signed(h) if len(s) else [])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(_signed(sums)), pa.array(_signed(xors)),
             pa.array(sizes, pa.int64()), pa.array(sigs, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "f1", "f2", "size", "signature", "bands"])


def fewest_matches(seen: int, threshold: float, tolerance: float) -> int:
    """Smallest number of equal values among ``seen`` that keeps a pair alive: with a
    uniform prior, the posterior probability of a similarity of at least ``threshold``
    after m matches is P(Binomial(seen + 1, threshold) <= m)."""
    total = 0.0
    for m in range(seen + 1):
        total += (math.comb(seen + 1, m) * threshold**m * (1 - threshold)**(seen + 1 - m))
        if total >= tolerance:
            return m
    return seen


def _surviving(one: np.ndarray, many: np.ndarray, least: list[tuple[int, int]]) -> np.ndarray:
    """Rows of ``many`` whose signature may still belong to a text similar to ``one``."""
    alive, matches, at = np.arange(len(many)), np.zeros(len(many), np.int64), 0
    for end, fewest in least:
        matches = matches + (many[alive, at:end] == one[at:end]).sum(axis=1)
        keep = matches >= fewest
        alive, matches, at = alive[keep], matches[keep], end
    return alive


def _candidate_edges(threshold: float, tolerance: float):
    """Task function: from each bucket block, a star over every group of texts that are
    joined by surviving pairs. Pairs inside such a group are not listed one by one."""
    n = BANDS * BAND_ROWS
    least = [(end, fewest_matches(end, threshold, tolerance)) for end in range(STEP, n + 1, STEP)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: set[tuple[int, int]] = set()
            for texts in batch["texts"]:
                rows = sorted(texts.as_py(), key=lambda r: r["node"])
                nodes = [r["node"] for r in rows]
                signatures = np.frombuffer(b"".join(r["signature"] for r in rows),
                                           np.uint8).reshape(len(rows), n)
                left = np.arange(len(rows))
                while len(left) > 1:
                    root, queue, left = left[0], [left[0]], left[1:]
                    while queue and len(left):
                        near = _surviving(signatures[queue.pop()], signatures[left], least)
                        queue.extend(left[near])
                        found.update((nodes[root], nodes[x]) for x in left[near])
                        left = np.delete(left, near)
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                             ["a", "b"])
    return run


def _in_blocks(rows: DataFrame, sizes: DataFrame, key: str, weight: Column, limit: int,
               payload: list[str]) -> DataFrame:
    """One row per pair of blocks of each group of ``key``: column ``texts`` lists the rows
    with their block, ``one`` and ``two`` are the block numbers. A group whose total weight
    is within ``limit`` is a single block. ``sizes`` has the ``key`` and the weight of all rows.

    Only the few larger groups are looked up, by group and salt, and every pair of blocks is
    dealt out on its own: no group is bound to one task."""
    large = (sizes.groupBy(key).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
             .where("blocks > 1").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salt = F.pmod(F.xxhash64("node", F.lit("salt")), F.lit(SALTS)).cast("int")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (rows.withColumn("salt", salt).join(materialize(large, "large-groups"), [key, "salt"], "left")
              .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return (placed.groupBy(key, F.least("block", "other").alias("one"),
                           F.greatest("block", "other").alias("two"))
            .agg(F.collect_list(F.struct("node", "block", *payload)).alias("texts"))
            .where(F.size("texts") > 1))


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets, from products of bounded 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = n[column] > 1
    owner, column = owner[keep], np.unique(column[keep], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[lo:hi], column[lo:hi] - at] = 1
        shared += part @ part.T
    return shared


def _verify(threshold: float):
    """Task function: exact similarity of all pairs of a cluster block. Per text: how many
    documents it links to here, and a text that stands for the ones it is connected with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out: list[tuple[int, int, int]] = []
            for one, two, texts in zip(batch["one"].to_pylist(), batch["two"].to_pylist(), batch["texts"]):
                rows = sorted(texts.as_py(), key=lambda r: r["node"])
                nodes = np.array([r["node"] for r in rows])
                block = np.array([r["block"] for r in rows])
                copies = np.array([r["copies"] for r in rows])
                sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
                size = np.array([len(s) for s in sets])
                shared = _shared_counts(sets)
                union = size[:, None] + size - shared
                linked = shared >= threshold * union - 1e-6 * union
                np.fill_diagonal(linked, False)
                if one != two:
                    linked &= block[:, None] != block
                links = linked @ copies
                root, left = np.arange(len(rows)), np.ones(len(rows), bool)
                for start in range(len(rows)):
                    queue = [start] if left[start] else []
                    while queue:
                        at = queue.pop()
                        left[at] = False
                        near = np.flatnonzero(linked[at] & left)
                        left[near], root[near] = False, start
                        queue.extend(near)
                out.extend(zip(nodes.tolist(), links.tolist(), nodes[root].tolist()))
            node, links, root = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (node, links, root)],
                                             ["node", "links", "root"])
    return run


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        kept, sets = [], []
        sums = batch["f1"].to_pylist()
        for i, text in enumerate(utf8_texts(batch["text"], lower=True)):
            s = shingle_set(text, SHINGLE_WORDS)
            if _signed([s.sum(dtype=np.uint64)])[0] == sums[i]:
                kept.append(i)
                sets.append(s.tobytes())
        rows = batch.take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [rows["component"], rows["node"], rows["copies"], rows["size"], pa.array(sets, pa.binary())],
            ["component", "node", "copies", "size", "shingles"])


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD,
                           tolerance: float = TOLERANCE) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    ``class_id`` is the smallest ``doc_id`` of the documents that are connected by links,
    ``n_links`` the number of other documents with a Jaccard similarity of at least
    ``threshold``, copies included; ``text_hash`` tells rows with the same id apart and
    ``is_first`` marks one row of each class. Null and word-less texts link to nothing and
    have their own class, as do all rows of a class without any id: its id is null.
    """
    sketches = materialize(
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
        .mapInArrow(_sketch, "doc_id long, text_hash long, f1 long, f2 long, size long, "
                             "signature binary, bands array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "sketches")
    key = ["f1", "f2", "size"]
    texts = materialize(sketches.where("size > 0").groupBy(*key)
                        .agg(F.min("row").alias("node"), F.count("*").alias("copies")), "texts")
    nodes = sketches.join(texts.select("node", "copies"), F.col("row") == F.col("node"))

    entries = nodes.select("node", F.explode("bands").alias("band"))
    crowded = entries.groupBy("band").count().where("count > 1").select("band")
    shared = materialize(entries.join(crowded, "band"), "buckets")
    buckets = shared.join(nodes.select("node", "signature"), "node")
    edges = (_in_blocks(buckets, shared, "band", F.lit(1), BUCKET_BLOCK, ["signature"]).select("texts")
             .mapInArrow(_candidate_edges(threshold, tolerance), "a long, b long"))
    clusters = components(edges)

    wanted = materialize(clusters.join(nodes, "node").select(
        "component", "node", "copies", "size", "f1", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")),
        "clustered")
    maybe = bloom.build(wanted.select(F.xxhash64("id", "hash")))
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    sets = (known.where(bloom.may_contain(known, maybe, F.xxhash64("doc_id", "text_hash")))
            .join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
            .select("component", "node", "copies", "size", "f1", "text")
            .mapInArrow(_shingles, "component long, node long, copies long, size long, shingles binary"))
    sets = materialize(sets.dropDuplicates(["node"]), "shingles")
    weight = F.greatest("size", F.lit(SHINGLES_PER_BLOCK // TEXTS_PER_BLOCK))
    checked = materialize(
        _in_blocks(sets, sets, "component", weight, SHINGLES_PER_BLOCK, ["copies", "shingles"])
        .select("one", "two", "texts")
        .mapInArrow(_verify(threshold), "node long, links long, root long"), "verified")
    classes = components(checked.where("node <> root").select(F.col("node").alias("a"),
                                                              F.col("root").alias("b")))

    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    known = (texts.join(links, "node", "left").join(classes, "node", "left")
             .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("class_node")))
    rows = (sketches.select("row", "doc_id", "text_hash", *key).join(known, key, "left")
            .withColumn("class_node", F.coalesce("class_node", "row")))
    rows = materialize(rows, "members")
    first = rows.groupBy("class_node").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
                                           .alias("first"))
    return (rows.join(first, "class_node")
            .select("doc_id", F.col("first.doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    (F.col("row") == F.col("first.row")).alias("is_first"), "text_hash"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest
    id. Rows that repeat both id and text count as one document."""
    kept = (near_duplicate_classes(docs).where("is_first")
            .select(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_text")).distinct())
    marked = docs.withColumn("_kept_text", F.xxhash64("text"))
    return (marked.join(kept, marked.doc_id.eqNullSafe(kept._kept_id)
                        & (marked._kept_text == kept._kept_text), "left_semi")
            .dropDuplicates(["doc_id", "_kept_text"]).select(*docs.columns))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every landed document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("text_hash", "is_first")
