import math
import os

import pytest

from plantwatch.llm.pieces import ADDED, MODEL_FILE, SPACE, PieceLattice, encode_pieces, load_pieces
from tests.llm.corpus import frame, odd_rows


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def toy():
    pieces = [("<unk>", None, False)] + [(f"<0x{b:02X}>", 0.0, True) for b in range(256)]
    scored = {SPACE: -2, "a": -2, "b": -2.5, "ab": -3, SPACE + "a": -3, "ba": -3.2, "aba": -4.1, SPACE * 2: -3.5}
    return PieceLattice(pieces + [(p, float(s), False) for p, s in scored.items()]), scored


def all_paths(word, scored):
    if not word:
        return [(0.0, [])]
    return [(scored[word[:n]] + s, [word[:n], *rest]) for n in range(1, len(word) + 1)
            if word[:n] in scored for s, rest in all_paths(word[n:], scored)]


def test_n_best_matches_all_paths():
    lattice, scored = toy()
    for word in (SPACE + "abab", SPACE + "aba", SPACE * 2 + "baab"):
        want = sorted((s for s, _ in all_paths(word, scored)), reverse=True)[:6]
        got = lattice.n_best(word, 6)
        assert [round(s, 9) for s, _ in got] == [round(s, 9) for s in want]
        lattice.learn([word[1:]])
        ids, score, gap = lattice.cache[word[1:]]
        assert math.isclose(score, want[0]) and math.isclose(gap, want[0] - want[1])
        assert lattice.best(word) == pytest.approx((ids, score, gap)) or lattice.best(word)[0] == ids


def test_next_best_of_a_text_combines_its_words():
    lattice, scored = toy()
    _, total, others = lattice.encode_all(["aba baab"], 4)[0]
    sums = sorted((a + b for a, _ in all_paths(SPACE + "aba", scored) for b, _ in all_paths(SPACE + "baab", scored)),
                  reverse=True)[:4]
    assert [round(s, 9) for s in (total, *(s for s, _ in others))] == [round(s, 9) for s in sums]


def test_round_trip(model_path):
    lattice = PieceLattice(load_pieces(model_path))
    texts = ["Hello  world", f" a{SPACE}b {SPACE * 2} c ", "日本語 \U0001F600é\n\n x", " ", "", SPACE, "x" * 500, "\0 \t"]
    for text, (ids, _, _) in zip(texts, lattice.encode_all(texts, 3)):
        assert lattice.decode(ids.tolist()) == text


def test_odd_rows_and_empty_table(spark, model_path):
    docs = frame(spark, odd_rows())
    rows = encode_pieces(docs, model_path, keep=docs.columns)
    assert rows.columns == [c for c in docs.columns if c not in ADDED] + list(ADDED)
    assert all(r.exact and len(r.piece_ids) == r.n_pieces for r in rows.collect())
    assert encode_pieces(docs.limit(0), model_path).count() == 0
