"""Periodic runs: stretches of a text that repeat the same words over and over.

Every word of a run recurs within the run, so a word that occurs once in a segment belongs to
none and splits it. The parts are split again until nothing changes; ordinary prose falls
apart within a few passes. The segments that survive are scanned lag by lag. A run of period q
matches itself at lag q over at least q words, so each lag is probed at points about half a
period apart, and only where the hashes of a probe agree are the words compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.textbytes import BASE, mix, slices, utf8_texts

MIN_LENGTH = 12


def repeating_segments(words: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int]]:
    """Start and end of the segments that are left when words that occur once in their segment
    split it, again and again. ``words`` are numbers; shorter segments than ``min_length`` go."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    before, after = np.full(n, -1), np.full(n, n)
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    alive, starts, ends = np.arange(n), np.array([0]), np.array([n])
    while len(alive):
        size = ends - starts
        rare = (before[alive] < np.repeat(starts, size)) & (after[alive] >= np.repeat(ends, size))
        if not rare.any():
            break
        # Neighbouring words stay together unless a word between them or a segment's end went.
        broken = np.repeat(np.arange(len(size)), size)[~rare]
        alive = alive[~rare]
        if not len(alive):
            return []
        first = np.flatnonzero(np.r_[True, (np.diff(alive) > 1) | (np.diff(broken) > 0)])
        size = np.diff(np.r_[first, len(alive)])
        long = size >= min_length
        starts, ends = alive[first[long]], alive[first[long]] + size[long]
        alive = alive[np.repeat(long, size)]
    return [(s, e) for s, e in zip(starts.tolist(), ends.tolist()) if e - s >= min_length]


def scan_lags(words: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of a segment, each as long as its period
    holds, with at least ``min_length`` words and two periods."""
    n = len(words)
    power = np.full(n + 1, BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    # For every word, the end and period of the run that reaches furthest from there.
    reach, period = np.zeros(n, np.int64), np.ones(n, np.int64)
    found: dict[tuple[int, int], int] = {}
    low = 1
    # No lag of a batch is a multiple of another one, so known runs explain later multiples.
    while low <= n // 2:
        lags = np.arange(low, min(2 * low, n // 2 + 1))
        matching = np.maximum(min_length - lags, lags)
        probe = (matching + 1) // 2
        step = matching - probe + 1
        count = np.maximum((n - lags - probe) // step + 1, 0)
        lag, size = np.repeat(lags, count), np.repeat(probe, count)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(count) - count, count)) * np.repeat(step, count)
        hit = (total[at + size] - total[at]) * power[lag] == total[at + lag + size] - total[at + lag]
        at, lag, size = at[hit], lag[hit], size[hit]
        new = (reach[at] < at + lag + size) | (lag % period[at] != 0)
        at, lag = at[new], lag[new]
        edges = np.flatnonzero(np.r_[True, np.diff(lag) > 0, True]) if len(lag) else [0]
        for a, b in zip(edges[:-1], edges[1:]):
            q = int(lag[a])
            breaks = np.r_[-1, np.flatnonzero(words[:-q] != words[q:]), n - q]
            stretch = np.unique(np.searchsorted(breaks, at[a:b]))
            for start, end in zip((breaks[stretch - 1] + 1).tolist(), breaks[stretch].tolist()):
                length = end - start + q
                if length >= max(min_length, 2 * q) and (start, length) not in found:
                    found[start, length] = q
                    inside = slice(start, start + length)
                    further = reach[inside] < start + length
                    period[inside][further] = q
                    reach[inside][further] = start + length
        low *= 2
    return [(start, length, q) for (start, length), q in found.items()]


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of numbers, by start and period."""
    runs = [(a + start, length, q) for a, b in repeating_segments(words, min_length)
            for start, length, q in scan_lags(words[a:b], min_length)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Whether each of ``n`` words stays when every run keeps its first period only."""
    open_runs = np.zeros(n + 1, np.int64)
    for start, length, q in runs:
        open_runs[start + q] += 1
        open_runs[start + length] -= 1
    return np.cumsum(open_runs[:n]) == 0


def _runs(min_length: int):
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, found, texts = [], [], []
            for text in utf8_texts(batch["text"]):
                # Splitting bytes breaks at ASCII white space only.
                words = text.tobytes().split()
                numbers: dict[bytes, int] = {}
                ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
                runs = find_runs(ids, min_length)
                if runs:
                    words = [words[i] for i in np.flatnonzero(collapse(len(words), runs))]
                counts.append(len(ids))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(found, pa.list_(item)),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.

    Words are what ASCII white space separates. ``runs`` lists every stretch of at least
    ``min_length`` words that repeats its first ``period`` words at least once in full and
    cannot be extended, by start and period; ``period`` is the smallest one. ``collapsed`` is the
    text with the first period of each run only, words joined by one space. Null texts have no
    words; ids may be null or repeated, and other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(_runs(min_length), "doc_id long, n_words long, runs array<struct<start: long, "
                                           "length: long, period: long>>, collapsed string"))
