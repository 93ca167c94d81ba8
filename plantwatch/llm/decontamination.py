"""Benchmark decontamination by question templates.

Numbers, names and units become typed placeholders, so a benchmark question that was asked
again with other values still has the same template. Windows of template words are joined
on their hash; a document leaks an item when enough of the item's windows occur in it, with
the item's own values or with others that fill every slot of the template consistently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.llm import bloom
from plantwatch.llm.textbytes import mix, slices, utf8_texts, window_hashes, words
from plantwatch.session import materialize
from plantwatch.sources.tables import read_table

WINDOW = 8
SHORTEST_ITEM = 5
LITERALS = 4
COVERAGE = 0.5
# Shorter items occur in ordinary prose; only a text of nothing else contains them.
FEWEST_WORDS = 2

# Words that name a unit when they follow a number.
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "lb", "oz", "ml", "l", "s", "min", "h", "hours",
         "minutes", "seconds", "days", "weeks", "months", "years", "miles", "feet", "inches",
         "meters", "kilometers", "grams", "kilograms", "liters", "gallons", "dollars", "cents",
         "euros", "percent", "degrees")

NUMBER, NAME, UNIT = 1, 2, 3

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BREAK = np.zeros(256, np.int32)
_BREAK[list(b".!?:;\n\"(")] = 1
# Bytes between words that don't change what a short item says.
_MARKS = b" \t\r\n.,;:!?\"'()[]"
_UNIT_HASHES = words(np.frombuffer(" ".join(UNITS).encode(), np.uint8))[0]


def template(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template of a text: hash, slot type (0 for a plain word), first and end byte of each
    template word. A run of words of one slot type (``3.14``, a full name) is one slot.
    A name is a capitalised word inside a sentence; case is otherwise ignored for A to Z."""
    h, start, end = words(_FOLD[data])
    if not len(h):
        return h, np.zeros(0, np.int8), start, end
    first, last, second = data[start], data[end - 1], data[np.minimum(start + 1, end - 1)]
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
    inside = np.concatenate([[False], breaks[start[1:]] == breaks[end[:-1]]])
    capital = (((first >= 65) & (first <= 90) & ((second < 65) | (second > 90)))
               | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E)))
    kind = np.where(capital & inside, NAME, 0).astype(np.int8)
    number = (first >= 48) & (first <= 57) & (last >= 48) & (last <= 57)
    kind[number] = NUMBER
    kind[1:][number[:-1] & np.isin(h[1:], _UNIT_HASHES)] = UNIT
    h = np.where(kind > 0, mix(kind.astype(np.uint64)), h)
    head = np.concatenate([[True], (kind[1:] == 0) | (kind[1:] != kind[:-1])])
    at = np.flatnonzero(head)
    return h[at], kind[at], start[at], end[np.concatenate([at[1:], [len(h)]]) - 1]


def _template_windows(data: np.ndarray, parts: tuple, size: int, known: np.ndarray | None) -> list[tuple]:
    """Windows of ``size`` template words with enough plain words, and their slot values."""
    h, kind, start, end = parts
    if size < SHORTEST_ITEM or len(h) < size:
        return []
    plain = np.concatenate([[0], np.cumsum(kind == 0)])
    hashes = window_hashes(h, size)
    good = plain[size:] - plain[:len(plain) - size] >= LITERALS
    total = int(good.sum())
    if known is not None:
        good &= bloom.contains(known, hashes.view(np.int64))
    return [(int(hashes[at].view(np.int64)), at, size, False, total,
             [bytes(data[start[k]:end[k]]).decode("utf-8", "replace").lower()
              for k in np.flatnonzero(kind[at:at + size]) + at])
            for at in np.flatnonzero(good).tolist()]


def _verbatim_windows(data: np.ndarray, parts: tuple, size: int, known: np.ndarray | None) -> list[tuple]:
    """Windows of ``size`` words as they are written, each with its text without blanks and
    sentence marks, which tells ``3 + 4`` from ``3.4``."""
    h, start, end = parts
    if not 0 < size <= len(h) or size < FEWEST_WORDS and len(h) > size:
        return []
    hashes = ~window_hashes(h, size)
    good = np.ones(len(hashes), bool) if known is None else bloom.contains(known, hashes.view(np.int64))
    return [(int(hashes[at].view(np.int64)), at, size, True, 1,
             [bytes(_FOLD[data[start[at]:end[at + size - 1]]]).translate(None, _MARKS).decode("utf-8", "replace")])
            for at in np.flatnonzero(good).tolist()]


def _windows(id_column: str, sizes: list[tuple[int, bool]] | None, known: np.ndarray | None):
    """Task function: windows of each text with their slot values. ``sizes`` has the sizes to
    cut and whether they are verbatim. None: template windows of one size, as long as the
    text allows up to the usual one; a text without any is one verbatim window. ``known``:
    windows that are not in this Bloom filter are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows: list[tuple] = []
            for owner, data in zip(batch[id_column].to_pylist(), utf8_texts(batch["text"])):
                parts = template(data)
                if sizes is None:
                    found = _template_windows(data, parts, min(WINDOW, len(parts[0])), known)
                    if not found:
                        written = words(_FOLD[data])
                        found = _verbatim_windows(data, written, len(written[0]), known)
                else:
                    written = words(_FOLD[data]) if any(verbatim for _, verbatim in sizes) else None
                    found = [row for size, verbatim in sizes for row in
                             (_verbatim_windows(data, written, size, known) if verbatim
                              else _template_windows(data, parts, size, known))]
                rows += [(owner, *row) for row in found]
            columns = list(zip(*rows)) if rows else [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32()),
                 pa.array(columns[4], pa.bool_()), pa.array(columns[5], pa.int32()),
                 pa.array(columns[6], pa.list_(pa.string()))],
                [id_column, "window", "at", "size", "verbatim", "windows", "slots"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
               filter_bytes: int = bloom.MAX_BYTES) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` where the document contains the benchmark item.

    ``coverage`` is the share of the item's template windows found in the document, at least
    the parameter of that name; ``reparameterised`` tells that some slot has another value.
    Windows with the item's own values always count; those with other values only where a
    passage fills their slots consistently. An item too short for a template window, or with
    too few plain words, is found where all its words occur as they are written; a single word
    only where the document has no other words. Texts without words and rows
    without an id are never part of a pair. Repeated rows give one pair.
    """
    schema = "{} long, window long, at int, size int, verbatim boolean, windows int, slots array<string>"
    items = materialize(benchmark.where("item_id is not null")
                        .select(F.col("item_id").cast("long"), "text")
                        .mapInArrow(_windows("item_id", None, None), schema.format("item_id")), "items")
    sizes = [(r["size"], r["verbatim"]) for r in items.select("size", "verbatim").distinct().collect()]
    known = bloom.build(items.select("window").distinct(), filter_bytes)
    found = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
             .mapInArrow(_windows("doc_id", sorted(sizes), known), schema.format("doc_id"))
             .select("doc_id", "window", F.col("at").alias("doc_at"), F.col("slots").alias("filled")))
    pairs = (found.join(items, "window")
             .withColumn("shift", F.col("doc_at") - F.col("at"))
             .withColumn("same", F.col("slots") == F.col("filled"))
             .where("same or not verbatim"))
    passages = (pairs.groupBy("doc_id", "item_id", "shift")
                .agg(F.collect_set(F.when(F.col("same"), F.col("at"))).alias("same"),
                     F.collect_set(F.when(~F.col("same"), F.col("at"))).alias("other"),
                     F.array_distinct(F.flatten(F.collect_set(F.when(
                         ~F.col("same"), F.arrays_zip("slots", "filled"))))).alias("filling"),
                     F.max("windows").alias("windows"))
                .withColumn("other", F.when(F.size("filling") == F.size(F.array_distinct("filling.slots")),
                                            F.col("other")).otherwise(F.array().cast("array<int>"))))
    return (passages.groupBy("doc_id", "item_id")
            .agg((F.size(F.array_distinct(F.flatten(F.collect_list(F.concat("same", "other")))))
                  / F.max("windows")).alias("coverage"),
                 F.max(F.size("other") > 0).alias("reparameterised"))
            .where(F.col("coverage") >= coverage))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item of ``benchmark``. Only the text
    counts, so ids may be missing or repeated."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = materialize(find_leaks(texts, benchmark).select(F.col("doc_id").alias("_leaking")).distinct(),
                        "leaks")
    return docs.join(leaks, F.xxhash64(docs.text) == leaks._leaking, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a landed document and a benchmark item that it contains."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
