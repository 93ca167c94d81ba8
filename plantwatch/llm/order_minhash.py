"""Document fingerprints that follow edit distance: Order MinHash.

The overlapping character k-mers of a text are numbered by occurrence, so repeats count. Each
component of a fingerprint picks the few k-mers with the smallest values of one hash function,
puts them back into text order and hashes that tuple. Two texts agree in a component when they
share those k-mers in the same order: moving passages about lowers the likeness, as it raises
the edit distance, although the set of k-mers stays nearly the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from plantwatch.llm.textbytes import BASE, mix, slices

K = 12
PICKED = 2
COMPONENTS = 64
# Hexadecimal digits of a component in the text form of a fingerprint.
DIGITS = 4
CHUNK = 2048

_RNG = np.random.default_rng(23)
_SLOPE = _RNG.integers(0, 2**31, (COMPONENTS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def kmers(text: str) -> np.ndarray:
    """One hash for the k-mer that ends at each character. The text is taken to start with
    k - 1 blanks of its own kind, so texts shorter than a k-mer have some too."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    total = np.zeros(len(codes) + K - 1, np.uint64)
    total[K - 1:] = mix(codes + np.uint64(1))
    size = 1
    while size < K:
        # Two windows that overlap cover any length up to twice theirs.
        step = min(size, K - size)
        total = total[:-step] * np.uint64(pow(BASE, size, 2**64)) + total[step:]
        size += step
    return mix(total)


def occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value has occurred before."""
    before = np.zeros(len(values), np.uint64)
    ordered = np.sort(values)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(repeated):
        places = np.flatnonzero(repeated[np.minimum(np.searchsorted(repeated, values), len(repeated) - 1)] == values)
        places = places[np.argsort(values[places], kind="stable")]
        number = np.arange(len(places))
        first = np.ones(len(places), bool)
        first[1:] = values[places[1:]] != values[places[:-1]]
        before[places] = number - np.maximum.accumulate(np.where(first, number, 0))
    return before


def _least(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash function the smallest results over up to a chunk of values, and their places."""
    hashed, row = values * _SLOPE, np.arange(COMPONENTS)
    places = np.empty((min(PICKED, len(values)), COMPONENTS), np.int64)
    least = np.empty(places.shape, np.uint32)
    for k in range(len(places)):
        places[k] = hashed.argmin(axis=1)
        least[k] = hashed[row, places[k]]
        hashed[row, places[k]] = 2**32 - 1
    return least, places


def fingerprint(text: str) -> bytes:
    """The components of a text's fingerprint as hexadecimal digits."""
    if not text:
        return b"0" * (DIGITS * COMPONENTS)
    mers = kmers(text)
    values = (mix(mers + occurrences(mers) * np.uint64(BASE)) >> np.uint64(32)).astype(np.uint32)
    best, places = _least(values[:CHUNK])
    for at in range(CHUNK, len(values), CHUNK):
        more, there = _least(values[at:at + CHUNK])
        best, places = np.concatenate([best, more]), np.concatenate([places, there + at])
        order = np.argsort(best, axis=0, kind="stable")[:PICKED]
        best, places = np.take_along_axis(best, order, 0), np.take_along_axis(places, order, 0)
    total = np.zeros(COMPONENTS, np.uint64)
    for chosen in np.sort(places, axis=0):
        total = mix(total * np.uint64(BASE) + mers[chosen])
    return (total >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex().encode()


def _fingerprints(texts: dict[str, str], kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [pa.array([fingerprint(t.as_py() or "").decode() for t in batch[c]], pa.string())
                      for c in texts]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *prints],
                                             [*kept, *texts.values()])
    return run


def fingerprint_texts(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint in place of each text. ``texts`` maps text columns to the
    names of their fingerprints; all other columns stay.

    Equal texts have equal fingerprints. Null texts count as empty; empty texts have a
    fingerprint of zeros.
    """
    kept = [f for f in docs.schema if f.name not in texts]
    schema = StructType(kept + [StructField(name, StringType()) for name in texts.values()])
    return docs.mapInArrow(_fingerprints(texts, [f.name for f in kept]), schema)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, two: pd.Series) -> pd.Series:
    """Share of equal components of two fingerprints, 0 to 1; null if either is null."""
    known = one.notna() & two.notna()
    digits = lambda column: np.frombuffer("".join(column[known]).encode(), f"S{DIGITS}").reshape(-1, COMPONENTS)
    result = pd.Series(np.nan, one.index, "float64")
    result[known] = (digits(one) == digits(two)).mean(axis=1)
    return result.astype(object).where(known, None)
