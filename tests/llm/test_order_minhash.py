import random

import numpy as np
from pyspark.sql import functions as F

from plantwatch.llm.order_minhash import (
    _SLOPE, COMPONENTS, DIGITS, PICKED, fingerprint, fingerprint_texts, kmers, likeness,
)
from plantwatch.llm.textbytes import BASE, mix
from tests.llm.corpus import frame, odd_rows, sentence


def alike(one, two):
    a, b = (np.frombuffer(fingerprint(t), f"S{DIGITS}") for t in (one, two))
    return (a == b).mean()


def picked_by_hand(text):
    """Components by sorting all numbered k-mers of a text once per hash function."""
    mers, seen, values = kmers(text), {}, []
    for m in mers.tolist():
        seen[m] = seen.get(m, -1) + 1
        values.append(int(mix(np.array([m + seen[m] * BASE & 2**64 - 1], np.uint64))[0]) >> 32)
    result = []
    for slope in _SLOPE[:, 0].tolist():
        least = sorted(range(len(mers)), key=lambda i: (values[i] * slope % 2**32, i))[:PICKED]
        total = np.zeros(1, np.uint64)
        for place in sorted(least):
            total = mix(total * np.uint64(BASE) + mers[place])
        result.append(f"{int(total[0]) >> 64 - 4 * DIGITS:0{DIGITS}x}")
    return "".join(result).encode()


def test_matches_sorting_all_numbered_kmers():
    rng = random.Random(1)
    for text in ["a", "ab", "aaaa" * 40, sentence(rng, 30), sentence(rng, 900), "日本語" * 5]:
        assert fingerprint(text) == picked_by_hand(text)


def test_follows_edits_and_order():
    rng = random.Random(2)
    text = " ".join(f"{rng.choice('abcdef')}{rng.randrange(10**6)}" for _ in range(300))
    words = text.split()
    few = " ".join(w if i % 60 else "new" for i, w in enumerate(words))
    many = " ".join(w if i % 6 else "new" for i, w in enumerate(words))
    swapped = " ".join(words[150:] + words[:150])
    assert alike(text, text) == 1 > alike(text, few) > alike(text, many) > alike(text, text[::-1]) == 0
    # Half the pairs of k-mers change their order although hardly any k-mer is new.
    assert 0.3 < alike(text, swapped) < 0.7


def test_columns_odd_rows_and_empty_table(spark):
    docs = frame(spark, odd_rows()).withColumn("other", F.concat("text", F.lit("!")))
    prints = fingerprint_texts(docs, {"text": "one", "other": "two"})
    assert prints.columns == [c for c in docs.columns if c not in ("text", "other")] + ["one", "two"]
    rows = prints.withColumn("near", likeness("one", "two")).withColumn("none", likeness("one", F.lit(None).cast("string"))).collect()
    assert len(rows) == len(odd_rows()) and all(len(r.one) == DIGITS * COMPONENTS for r in rows)
    assert len({r.one for r in rows if r.doc_id == 4}) == 1
    assert all(r.near > 0.9 for r in rows if r.doc_id in (4, 6)) and all(r.none is None for r in rows)
    assert {r.near for r in rows if r.doc_id == 1} == {1.0}
    assert fingerprint_texts(docs.limit(0), {"text": "one"}).count() == 0
