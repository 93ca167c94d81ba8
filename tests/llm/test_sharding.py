import random
from collections import defaultdict

import pytest

from plantwatch.llm.sharding import RoomTree, pack, shard_documents
from tests.llm.corpus import frame, odd_rows, sentence


def test_tree_finds_the_tightest_bin():
    rng, tree, rooms = random.Random(1), RoomTree(), []
    for number in range(300):
        rooms.append((rng.randint(0, 50), number))
        tree.add(*rooms[-1])
    for _ in range(300):
        size = rng.choice([None, rng.randint(0, 60)])
        fit = max(rooms) if size is None else min((r for r in rooms if r[0] >= size), default=None)
        assert tree.take(size) == fit
        if fit:
            rooms.remove(fit)


def test_best_fit_decreasing_by_hand():
    # 7 and 3 fill one bin, 6 and 4 the next, and the last 3 opens a third.
    assert [(s, b) for s, _, _, b in pack([(3, 2), (7, 1), (6, 1), (4, 1)], capacity=10)] == [
        (7, 0), (6, 1), (4, 1), (3, 0), (3, 2)]


@pytest.mark.parametrize("options", [{"shards": 4}, {"capacity": 3000}])
def test_shards(spark, options):
    rng = random.Random(2)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(150)]
    docs = frame(spark, [(i, rng.choice(texts)) for i in range(300)])
    rows = shard_documents(docs, **options).collect()
    slots, size, groups = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
        groups[r.text_crc32, r.size].add(r.shard)
    assert len(rows) == 300 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(g) == 1 for g in groups.values())
    assert max(size.values()) - min(size.values()) < 200 if "shards" in options else max(size.values()) <= 3000


def test_odd_rows_and_empty_table(spark):
    docs = frame(spark, odd_rows())
    rows = shard_documents(docs, shards=3).collect()
    assert len(rows) == docs.count() and {r.size for r in rows if r.doc_id in (1, 2)} == {1}
    assert shard_documents(docs.limit(0), shards=3).count() == 0
