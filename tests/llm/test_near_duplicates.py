import random
import re

import pytest

from plantwatch.llm import near_duplicates
from plantwatch.llm.near_duplicates import drop_near_duplicates, fewest_matches, near_duplicate_classes
from tests.llm.corpus import frame, odd_rows, sentence


def shingles(text):
    w = re.findall(r"\w+", text.lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("bucket_block,shingles_per_block", [(2048, 500_000), (2, 150)])
def test_classes_and_links_match_all_pairs(spark, monkeypatch, bucket_block, shingles_per_block):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", bucket_block)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", shingles_per_block)
    rng, texts = random.Random(1), []
    for _ in range(25):
        words = sentence(rng, rng.choice([4, 40, 120])).split()
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append((100 - len(texts), " ".join(copy)))
    sets = {i: shingles(t) for i, t in texts}
    near = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
            for i in sets}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min(label[j] for j in near[i] | {i}) for i in sets}
    rows = near_duplicate_classes(frame(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (label[i], len(near[i])) for i in sets}


@pytest.mark.parametrize("with_ids", [True, False])
def test_a_crowd_of_short_near_copies(spark, monkeypatch, with_ids):
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_BLOCK", 100)
    base = [f"w{k}" for k in range(60)]
    texts = [" ".join([*base, f"x{i}"]) for i in range(700)]
    rows = near_duplicate_classes(frame(spark, [(i if with_ids else None, t) for i, t in enumerate(texts)])).collect()
    assert len(rows) == 700 and sum(r.is_first for r in rows) == 1
    assert {(r.class_id, r.n_links) for r in rows} == {(0 if with_ids else None, 699)}


def test_odd_rows_and_empty_table(spark):
    docs = frame(spark, odd_rows())
    rows = near_duplicate_classes(docs).collect()
    assert len(rows) == docs.count()
    assert {(r.class_id, r.n_links) for r in rows if r.doc_id == 4} == {(4, 3)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_more_matches_are_asked_for_as_more_values_are_seen():
    least = [fewest_matches(n, 0.8, 1e-4) for n in (35, 70, 105, 140)]
    assert least == sorted(least) and least[-1] / 140 > least[0] / 35
