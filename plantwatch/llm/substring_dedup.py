"""Exact removal of repeated substrings with two-stage suffix sorting.

Equal strings of the minimum length contain the same smallest hashed anchor, so only text
around anchors that several documents share is gathered, by anchor. There a suffix array is
built in two stages: suffixes smaller than their successors are sorted directly, all others
are induced by scanning the buckets in order. Common prefixes of neighbours in the array
tell which strings repeat, and the smallest document of each keeps it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.llm import bloom
from plantwatch.llm.textbytes import BLOCK, mix, utf8_texts
from plantwatch.session import materialize
from plantwatch.sources.tables import read_table

LENGTH = 50
GRAM = 16
# A context has at most this many strings, also in very repetitive text.
STRINGS = 256
CHUNK_BYTES = 4 << 20
FILTER_BYTES = 64 << 20


def anchors(data: np.ndarray) -> np.ndarray:
    """For each string of the minimum length, the smallest hash of the grams in it."""
    w = data.astype(np.uint64)
    for shift in (1, 2, 4):
        w = w[:-shift] | (w[shift:] << np.uint64(8 * shift))
    w = mix(w[:-8] + mix(w[8:]))
    span, done = LENGTH - GRAM + 1, 1
    while done < span:
        step = min(done, span - done)
        w = np.minimum(w[:-step], w[step:])
        done += step
    return w


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first string and number of strings of each run of strings with one anchor."""
    found = []
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        a = anchors(data[at:at + BLOCK + LENGTH - 1])
        start = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
        size = np.diff(np.append(start, len(a)))
        pieces = -(-size // STRINGS)
        if (pieces > 1).any():
            part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start, size = np.repeat(start, pieces) + part * STRINGS, np.repeat(size, pieces) - part * STRINGS
        found.append((a[start].view(np.int64), start + at, np.minimum(size, STRINGS)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _anchor_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor of a batch with the smallest and, if another one, the largest document."""
    for batch in batches:
        ids, found = batch["doc_id"].to_pylist(), []
        for data in utf8_texts(batch["text"]):
            found.append(np.unique(runs(data)[0]))
        anchor = np.concatenate(found)
        owner = np.repeat(np.array(ids, np.int64), [len(f) for f in found])
        order = np.lexsort((owner, anchor))
        anchor, owner = anchor[order], owner[order]
        edge = np.concatenate([[True], anchor[1:] != anchor[:-1], [True]])
        keep = edge[:-1] | (edge[1:] & np.concatenate([[False], owner[1:] != owner[:-1]]))
        yield pa.RecordBatch.from_arrays([pa.array(anchor[keep]), pa.array(owner[keep])], ["anchor", "doc_id"])


def _contexts(shared):
    """Task function: the text of every run whose anchor may be shared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows, texts = batch.slice(at, 500), [], []
                for i, data in enumerate(utf8_texts(part["text"])):
                    anchor, start, size = runs(data)
                    keep = bloom.contains(shared.value, anchor)
                    anchor, start, size = anchor[keep], start[keep], size[keep]
                    rows.append((np.full(len(anchor), i), anchor, start, size))
                    raw = data.tobytes()
                    texts += [raw[s:e] for s, e in zip(start.tolist(), (start + size + LENGTH - 1).tolist())]
                if not rows:
                    continue
                row, anchor, start, size = (np.concatenate(x) for x in zip(*rows))
                owner = part.select(["doc_id", "text_crc32"]).take(pa.array(row.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), *owner.columns, pa.array(start.astype(np.int64)),
                     pa.array(texts, pa.binary())], ["anchor", "doc_id", "text_crc32", "start", "context"])
    return run


def suffix_order(text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions marked in ``wanted`` in the order of the suffixes that start there, exact to
    the minimum length. ``text`` ends with at least that many zero bytes."""
    n = len(text)
    place = np.arange(n)
    change = np.append(text[:-1] != text[1:], True)
    turn = np.minimum.accumulate(np.where(change, place, n)[::-1])[::-1]
    small = text[turn] < np.append(text, 0)[turn + 1]
    small[-1] = True
    next_small = np.minimum.accumulate(np.where(small, place, n - 1)[::-1])[::-1]
    cover = np.zeros(n + 1, np.int32)
    starts = np.flatnonzero(wanted)
    cover[starts] += 1
    np.subtract.at(cover, next_small[starts] + 1, 1)
    inside = np.cumsum(cover[:-1]) > 0

    direct = np.flatnonzero(inside[:-1] & small[:-1])
    padded = np.append(text, np.zeros(LENGTH + 8, np.uint8))
    prefix = np.lib.stride_tricks.sliding_window_view(padded, LENGTH + 6)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(prefix).view(f"S{LENGTH + 6}").ravel(), kind="stable")]
    bucket = text[direct]
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    if inside[-1]:
        buckets[text[-1]].append(place[-1:])
    order = []

    def induce(suffixes: np.ndarray, own: int) -> np.ndarray:
        """Put each larger predecessor at the end of its bucket; return those of bucket ``own``."""
        before = suffixes[suffixes > 0] - 1
        before = before[inside[before] & ~small[before]]
        first = text[before]
        by = np.argsort(first, kind="stable")
        before, first = before[by], first[by]
        cuts = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else []
        same = before[:0]
        for lo, hi in zip(cuts, [*cuts[1:], len(first)]):
            if first[lo] == own:
                same = before[lo:hi]
            else:
                buckets[first[lo]].append(before[lo:hi])
        return same

    for c in range(256):
        wave = np.concatenate(buckets[c]) if buckets[c] else direct[:0]
        while len(wave):
            order.append(wave)
            wave = induce(wave, c)
        lo, hi = np.searchsorted(bucket, [c, c + 1]) if c < 255 else (np.searchsorted(bucket, 255), len(bucket))
        if hi > lo:
            order.append(direct[lo:hi])
            induce(direct[lo:hi], c)
    order = np.concatenate(order) if order else starts
    return order[wanted[order]]


def first_owners(contexts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string of every context, in order, the smallest owner of an equal string,
    and the context it is in."""
    size = np.array([len(c) for c in contexts])
    text = np.frombuffer(b"".join(contexts) + bytes(LENGTH + 8), np.uint8)
    end = np.cumsum(size)
    count = size - LENGTH + 1
    context = np.repeat(np.arange(len(contexts)), count)
    position = np.arange(count.sum()) + np.repeat(end - size - (np.cumsum(count) - count), count)
    wanted = np.zeros(len(text), bool)
    wanted[position] = True
    order = suffix_order(text, wanted)
    strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 16):
        part = strings[order[at - 1:at + (1 << 16)]]
        new[at:at + (1 << 16)] = (part[1:] != part[:-1]).any(axis=1)
    index = np.zeros(len(text), np.int64)
    index[position] = np.arange(len(position))
    own = index[order]
    least = np.minimum.reduceat(owners[context[own]], np.flatnonzero(new))
    result = np.empty(len(position), np.int64)
    result[own] = least[np.cumsum(new) - 1]
    return result, context


def _repeats(rows: list[tuple]) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges that repeat a smaller document, from rows (anchor, document, checksum,
    first string, context)."""
    number: dict[bytes, int] = {}
    place = [number.setdefault(r[4], len(number)) for r in rows]
    owners = np.full(len(number), 2**63 - 1)
    np.minimum.at(owners, place, np.array([r[1] for r in rows], np.int64))
    least, context = first_owners(list(number), owners)
    repeated = np.concatenate([[False], least < owners[context], [False]])
    edge = np.concatenate([[True], context[1:] != context[:-1], [True]])
    begin = np.flatnonzero(repeated[1:-1] & (edge[:-1] | ~repeated[:-2]))
    stop = np.flatnonzero(repeated[1:-1] & (edge[1:] | ~repeated[2:]))
    first = np.flatnonzero(edge[:-1])
    ranges: dict[int, list[tuple[int, int]]] = {}
    for c, a, b in zip(context[begin].tolist(), begin.tolist(), stop.tolist()):
        ranges.setdefault(c, []).append((a - int(first[c]), b - int(first[c]) + LENGTH))
    owners = owners.tolist()
    for (_, doc, crc, start, text), c in zip(rows, place):
        if doc > owners[c]:
            yield doc, crc, start, start + len(text)
        else:
            for a, b in ranges.get(c, ()):
                yield doc, crc, start + a, start + b


def _repeated_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function over contexts sorted by anchor and document. Rows are taken in chunks
    that end with an anchor. An anchor longer than a chunk goes in parts, each of which also
    gets one row for every distinct context before it."""
    def ranges(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*set(_repeats(rows)))) if rows else []
        columns = columns or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          ["doc_id", "text_crc32", "start", "end"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= CHUNK_BYTES:
                last = rows[-1][0]
                if row[0] != last:
                    yield ranges(rows)
                    rows, size = [], 0
                elif size >= 2 * CHUNK_BYTES:
                    yield ranges(rows)
                    distinct: dict[bytes, tuple] = {}
                    for r in rows:
                        if r[0] == last:
                            distinct.setdefault(r[4], r)
                    rows, size = list(distinct.values()), 0
            rows.append(row)
            size += len(row[4])
    yield ranges(rows)


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for data, starts, ends in zip(utf8_texts(batch["text"]), batch["starts"].to_pylist(), batch["ends"].to_pylist()):
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, np.array(starts or [], np.int64).clip(max=len(data)), 1)
            np.add.at(depth, np.array(ends or [], np.int64).clip(max=len(data)), -1)
            gone = np.cumsum(depth[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out)) if out else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, kinds)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` without every byte covered by a string of 50 bytes that
    also starts in a document with a smaller ``doc_id``.

    ``kept`` has the remaining bytes and ``kept_sha256`` their digest; ``n_removed`` bytes
    went in ``n_spans`` runs. Strings are judged on the input. Null texts have no bytes; rows
    without an id keep all of theirs, and so do repeated rows against each other.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.crc32("text").alias("text_crc32"))
    long = source.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    same = long.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("doc_id").alias("first_id"))
    copies = materialize(long.select("doc_id", "text_crc32", F.sha2("text", 256).alias("digest"))
                         .join(same, "digest").where("doc_id > first_id").select("doc_id", "text_crc32").distinct(),
                         "copies")
    key = ["doc_id", "text_crc32"]
    texts = long.join(copies, key, "left_anti")
    owners = texts.select("doc_id", "text").mapInArrow(_anchor_owners, "anchor long, doc_id long")
    shared = (owners.repartition("anchor").groupBy("anchor")
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"))
    known = bloom.build(materialize(shared.select("anchor"), "anchors"), FILTER_BYTES)

    contexts = texts.mapInArrow(_contexts(docs.sparkSession.sparkContext.broadcast(known)),
                                "anchor long, doc_id long, text_crc32 long, start long, context binary")
    ranges = (contexts.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
              .mapInArrow(_repeated_ranges, "doc_id long, text_crc32 long, start long, end long"))
    whole = copies.select(*key, F.lit(0).cast("long").alias("start"), F.lit(2**62).alias("end"))
    ranges = (ranges.unionByName(whole).groupBy(*key)
              .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    return (source.join(ranges, key, "left").select("doc_id", "text", "starts", "ends")
            .mapInArrow(_without_ranges, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                         "kept_sha256 string, kept binary"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every landed document without strings that an earlier one has."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
