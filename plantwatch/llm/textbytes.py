"""Array views of text inside a task: UTF-8 bytes, words, and 64-bit word hashes.

A word is a maximal run of ASCII letters, digits, underscores and non-ASCII characters other
than punctuation and spaces. Chinese characters and Japanese kana, written without blanks,
are words of their own.
Texts of any length are handled in blocks, so working memory does not grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
MIX = np.uint64(0xBF58476D1CE4E5B9)
BASE = 0x9E3779B97F4A7C15

IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = True

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds the results of few texts. The
    Python worker outlives the task, so what Arrow has reserved is given back at the end."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def utf8_texts(column: pa.Array, lower: bool = False) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column; null gives no bytes."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if lower:
        column = pc.utf8_lower(column)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield raw[start:end]


@lru_cache(maxsize=1)
def _characters() -> np.ndarray:
    """For each code point: 0 for a break, 1 for a part of a word, 2 for a word of its own."""
    kinds = np.ones(0x200000, np.uint8)
    kinds[:0x20000] = [category(c)[0] not in "PZ" and not c.isspace() for c in map(chr, range(0x20000))]
    for first, last in ((0x3041, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
                        (0xF900, 0xFAFF), (0x20000, 0x3FFFF)):
        kinds[first:last + 1] *= 2
    return kinds


def _split(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each byte is part of a word, and the places inside a run of such bytes where
    another word starts."""
    inside = IS_WORD[data]
    # Two-byte characters from C3 to CC are letters, marks and symbols only.
    lead = np.flatnonzero((data == 0xC2) | (data >= 0xCD))
    width = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    whole = lead + width <= len(data)
    lead, width = lead[whole], width[whole]
    if not len(lead):
        return inside, lead
    code = (data[lead] & (0xFF >> (width + 1))).astype(np.int64)
    for k in (1, 2, 3):
        more = width > k
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    kind = _characters()[code]
    for k in range(4):
        inside[lead[(kind == 0) & (width > k)] + k] = False
    alone = kind == 2
    cuts = np.unique(np.concatenate([lead[alone], lead[alone] + width[alone]]))
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    return inside, cuts[inside[cuts] & inside[cuts - 1]]


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1], cuts = _split(data)
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    up, down = _powers(1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word. A word longer than a block is cut."""
    if len(data) <= BLOCK:
        return _block_words(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            inside, cuts = _split(data[max(at, end - 4096):end])
            gaps = np.concatenate([np.flatnonzero(~inside) + 1, cuts])
            end = max(at, end - 4096) + int(gaps.max()) if len(gaps) else end
        h, s, e = _block_words(data[at:end])
        parts.append((h, s + at, e + at))
        at = end
    return tuple(np.concatenate(x) for x in zip(*parts))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive values; none for shorter input."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(BASE)
        total += hashes[k:n + k]
    return mix(total)


def shingle_set(data: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles of a lower-cased text. A text
    with fewer words has one shingle of all its words; a text without words has none."""
    h = words(data)[0]
    return np.unique(window_hashes(h, min(size, len(h)))) if len(h) else h
