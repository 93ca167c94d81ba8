import hashlib
import random

import numpy as np

from plantwatch.llm.substring_dedup import LENGTH, remove_repeats, suffix_order
from tests.llm.corpus import frame, odd_rows, sentence


def brute_force(rows):
    first, out = {}, []
    rows = [(i, (t or "").encode()) for i, t in rows]
    for i, b in rows:
        for p in range(len(b) - LENGTH + 1 if i is not None else 0):
            s = b[p:p + LENGTH]
            first[s] = min(first.get(s, i), i)
    for i, b in rows:
        gone = bytearray(len(b))
        for p in range(len(b) - LENGTH + 1 if i is not None else 0):
            if first[b[p:p + LENGTH]] < i:
                gone[p:p + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and not h for g, h in zip(gone, b"\0" + gone))
        out.append((i or -1, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_suffix_order_matches_sorting():
    rng = np.random.default_rng(0)
    for _ in range(100):
        n = int(rng.integers(1, 300))
        text = np.concatenate([rng.integers(97, 97 + rng.integers(1, 4), n), np.zeros(60)]).astype(np.uint8)
        wanted = np.append(rng.random(n) < 0.5, np.zeros(60, bool))
        raw, order = text.tobytes(), suffix_order(text, wanted).tolist()
        assert sorted(order) == np.flatnonzero(wanted).tolist()
        strings = [raw[i:i + LENGTH] for i in order]
        assert strings == sorted(strings)


def test_removes_what_brute_force_removes(spark):
    rng = random.Random(2)
    parts = [sentence(rng, n) for n in (8, 12, 30, 9, 15)] + ["é" * 30, "ab" * 60]
    rows = [(i, " ".join(rng.choice(parts) if rng.random() < 0.6 else sentence(rng, 10) for _ in range(6)))
            for i in range(40)] + [r for r in odd_rows() if len(r[1] or "") < 10_000]
    got = sorted((r.doc_id if r.doc_id else -1, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
                 for r in remove_repeats(frame(spark, rows)).collect())
    assert got == brute_force(rows)


def test_empty_table_and_long_texts(spark):
    docs = frame(spark, odd_rows())
    assert remove_repeats(docs.limit(0)).count() == 0
    assert remove_repeats(docs).count() == docs.count()
