"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row long, score string"
WORDS = ("river stone garden window market letter summer bridge silver music paper forest candle "
         "mountain kitchen pocket harbor planet shadow winter engine mirror basket ladder").split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, texts, lang="en"):
    """Documents with the given (id, text) pairs; ``row`` and ``score`` are extra columns."""
    return spark.createDataFrame([(i, t, lang, f"s{k % 3}", len(t or ""), None, "x")
                                  for k, (i, t) in enumerate(texts)], SCHEMA)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Null, empty, word-less, repeated and very long texts, repeated and missing ids."""
    rng = random.Random(4)
    text = sentence(rng, 60)
    return [(1, None), (2, ""), (3, "?! ..."), (4, text), (4, text), (5, text), (5, sentence(rng, 30)),
            (None, text), (None, sentence(rng, 40)), (6, sentence(rng, 30_000)), (7, "a" * 200_000)]
