"""Blocked Bloom filter over 64-bit hashes: each sets eight bits inside one 256-bit block.

The filter is built by Spark (one aggregated row per block) and its size is bounded by
``max_bytes``. A full filter only lets more rows through: callers follow it with an exact
join, so results never depend on its size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

WORDS, BLOCK_BYTES = 4, 32
MAX_BYTES = 16 << 20
# The filter reaches Spark's driver in pieces of this many blocks (1 MB), one after the other.
PIECE_BLOCKS = 1 << 15


def _bit(k: int) -> Column:
    """The bit that six bits of the hash, from bit 16 + 6k on, choose in a 64-bit word."""
    place = F.shiftrightunsigned("hash", 16 + 6 * k).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _packed(rows: pa.Table) -> pa.Table:
    """The blocks of one piece of the filter as bytes, in order; blocks without a row are empty."""
    place = rows["block"].to_numpy()
    words = np.zeros((PIECE_BLOCKS, WORDS), np.int64)
    words[place % PIECE_BLOCKS] = np.stack([rows[f"w{w}"].to_numpy() for w in range(WORDS)], axis=1)
    return pa.table({"piece": pa.array([int(place[0]) // PIECE_BLOCKS]), "words": pa.array([words.tobytes()], pa.binary())})


def build(hashes: DataFrame, max_bytes: int = MAX_BYTES) -> np.ndarray:
    """Filter of the single column of ``hashes`` (long, well mixed, no nulls): an array of
    blocks with four 64-bit words each, about 16 bits a hash up to ``max_bytes``."""
    hashes = hashes.toDF("hash")
    n_blocks = int(min(hashes.count() * 2 // BLOCK_BYTES + 1, max_bytes // BLOCK_BYTES))
    rows = (hashes.groupBy(F.pmod("hash", F.lit(n_blocks)).alias("block"))
            .agg(*[F.bit_or(_bit(2 * w).bitwiseOR(_bit(2 * w + 1))).alias(f"w{w}")
                   for w in range(WORDS)]))
    pieces = (rows.groupBy(F.floor(F.col("block") / PIECE_BLOCKS).alias("piece"))
              .applyInArrow(_packed, "piece long, words binary"))
    blocks = np.zeros((n_blocks, WORDS), np.uint64)
    for piece in pieces.coalesce(1 + n_blocks // PIECE_BLOCKS // 8).toLocalIterator():
        part = blocks[piece["piece"] * PIECE_BLOCKS:][:PIECE_BLOCKS]
        part[:] = np.frombuffer(piece["words"], np.uint64).reshape(-1, WORDS)[:len(part)]
    return blocks


def contains(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the signed 64-bit ``hashes`` may be in the filter."""
    own, bits = blocks[hashes % len(blocks)], hashes.view(np.uint64)
    found = np.ones(len(hashes), bool)
    for k in range(2 * WORDS):
        place = (bits >> np.uint64(16 + 6 * k)) & np.uint64(63)
        found &= ((own[:, k // 2] >> place) & np.uint64(1)).astype(bool)
    return found


def may_contain(frame: DataFrame, blocks: np.ndarray, hashed: Column) -> Column:
    """Condition that keeps every row whose hash is in the filter, and few others."""
    shared = frame.sparkSession.sparkContext.broadcast(blocks)

    @F.pandas_udf("boolean")
    def probe(hashes: pd.Series) -> pd.Series:
        return pd.Series(contains(shared.value, hashes.to_numpy()))

    return probe(hashed)
