import random
import re
from itertools import permutations

import pytest

from plantwatch.llm import filter_audit
from plantwatch.llm.filter_audit import audit_filters, document_filter_audit, later_copies
from tests.llm.corpus import SCHEMA, odd_rows, sentence


def failures(rows):
    """Set of failed filters of each (source, id, text), one document at a time."""
    found = []
    for _, doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A"} if len(words) < 200 else set()
        failed |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        failed |= {"D"} if re.search("[#$%&*|]", text) else set()
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for _, i, t in rows):
            failed.add("E")
        found.append(failed)
    return found


def expected(rows, good, toxic):
    """The audit by running every order over every document."""
    failed, result, shapley = failures(rows), {}, {}
    for part in {s or "" for s, _, _ in rows}:
        own = [(i, f) for (s, i, _), f in zip(rows, failed) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = list(own)
            for step, letter in enumerate(order, 1):
                hit = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(hit)
                result[part, "".join(order), step] = [
                    len(left), len(hit), sum(letter in f for _, f in own) - len(hit),
                    sum(f == {letter} for _, f in own), sum(i in good for i, _ in hit), sum(i in toxic for i, _ in hit)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def corpus():
    rng, rows = random.Random(8), []
    for i in range(60):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([20, 199, 200, 260]))]
        text = " \t".join(words) if i % 3 else sentence(rng, 230)
        text = text.upper() if i % 7 == 0 else text + " 5 %" if i % 5 == 0 else text
        rows.append((rng.choice(["a", "b", None]), i, text))
    rows += [("b", 100 - i, rows[i % 4][2]) for i in range(25)]
    return rows + [(None if k % 2 else "a", i, t) for k, (i, t) in enumerate(odd_rows())]


@pytest.mark.parametrize("part_rows", [1000, 3])
def test_matches_running_every_order(spark, monkeypatch, part_rows):
    monkeypatch.setattr(filter_audit, "PART_ROWS", part_rows)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "en", s, 0, None, "x") for s, i, t in rows], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 2 == 0), int(i % 3 == 0)) for i in range(90)] + [(1, 1, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    want = expected(rows, {i for i in range(90) if i % 2 == 0} | {1}, {i for i in range(90) if i % 3 == 0})
    got = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in audit_filters(docs, labels).collect()}
    assert got == want


def test_a_copy_is_later_than_the_smallest_id(spark):
    docs = spark.createDataFrame([(3, "x"), (2, "x"), (2, "x"), (None, "x"), (9, "y"), (9, "y")], "doc_id long, text string")
    assert [tuple(r) for r in later_copies(docs).collect()] == [(3, "x")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).count() == 0


def test_landed_documents(spark, data_root):
    rows = document_filter_audit(spark, f"{data_root}/sf0.001").collect()
    parts = {r.part for r in rows}
    assert len(rows) == len(parts) * 120 * 5
    # Whatever the order, the same documents are left at the end.
    assert all(len({r.kept for r in rows if r.part == p and r.step == 5}) == 1 for p in parts)
