import random

import numpy as np
import pytest

from plantwatch.llm.periodic_runs import collapse, find_runs, periodic_runs, repeating_segments
from tests.llm.corpus import frame, odd_rows, sentence


def all_runs(words, min_length=12):
    """Runs by trying every lag over the whole sequence; smaller periods come first."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(min_length, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def sequences(rng):
    for _ in range(400):
        words = [rng.randrange(rng.choice([2, 3, 8, 200])) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(4)):
            at, q = rng.randrange(len(words) + 1), rng.randrange(1, 30)
            unit = words[at:at + q] or [1]
            words[at:at + q] = (unit * 9)[:rng.randrange(2, 100)]
        yield words


def test_runs_match_every_lag():
    n = 0
    for words in sequences(random.Random(5)):
        want = all_runs(words)
        assert find_runs(np.array(words, np.int64)) == want
        n += len(want)
    assert n > 300


def test_long_sequences_of_few_words_are_quick():
    constant = np.zeros(200_000, np.int64)
    assert find_runs(constant) == [(0, 200_000, 1)]
    rng = np.random.default_rng(2)
    unit = rng.integers(0, 5000, 30_001)
    assert find_runs(np.r_[unit, unit, unit[:7], 9999, unit[:5]])[0] == (0, 60_009, 30_001)


def test_words_that_occur_once_split_until_nothing_changes():
    # 9 splits first; then 5 occurs once on either side of it.
    words = np.array([1, 2, 5, 1, 2, 1, 2, 9, 3, 4, 3, 4, 5, 3, 4])
    assert repeating_segments(words, 4) == [(3, 7), (8, 12)]


def test_a_run_keeps_its_first_period():
    assert collapse(8, [(1, 6, 2)]).tolist() == [True, True, True, False, False, False, False, True]


def test_documents(spark):
    rng = random.Random(3)
    loop = sentence(rng, 7)
    rows = {r.doc_id: r for r in periodic_runs(frame(spark, [
        (1, f"start\n{loop}  {loop}\t{loop} end"), (2, "word " * 50), (3, sentence(rng, 5) + "\xa0x")])).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(1, 21, 7)]
    assert rows[1].collapsed == f"start {loop} end" and rows[1].n_words == 23
    assert [tuple(r) for r in rows[2].runs] == [(0, 50, 1)] and rows[2].collapsed == "word"
    assert rows[3].runs == [] and rows[3].n_words == 5


@pytest.mark.parametrize("rows", [0, None])
def test_odd_rows_and_empty_table(spark, rows):
    docs = frame(spark, odd_rows())
    docs = docs.limit(0) if rows == 0 else docs
    found = periodic_runs(docs).collect()
    assert len(found) == docs.count()
    assert all(r.n_words == 0 and r.collapsed == "" for r in found if r.doc_id in (1, 2))
