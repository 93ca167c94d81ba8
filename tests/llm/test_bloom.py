import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from plantwatch.llm import bloom


def test_large_filter_is_complete_and_reaches_the_driver_in_pieces(spark):
    hashes = spark.range(1_500_000).select(F.xxhash64("id").alias("hash"))
    tracemalloc.start()
    try:
        blocks = bloom.build(hashes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(blocks) > 2 * bloom.PIECE_BLOCKS
    assert peak < blocks.nbytes + (8 << 20)
    known = np.array([r.hash for r in hashes.where("hash % 1000 = 0").collect()])
    assert len(known) and bloom.contains(blocks, known).all()
    new = np.array([r.hash for r in spark.range(2_000_000, 2_010_000).select(F.xxhash64("id").alias("hash")).collect()])
    assert bloom.contains(blocks, new).mean() < 0.05
