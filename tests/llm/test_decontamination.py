from plantwatch.llm.decontamination import drop_leaks, find_leaks
from tests.llm.corpus import frame, odd_rows

ITEM = ("A train leaves the station at 40 km and a second train follows Maria after 3 hours, "
        "how far from the station does Maria meet the train that left at 40 km")


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_finds_verbatim_and_reparameterised_items(spark):
    other = ITEM.replace("40", "75").replace("Maria", "Ingrid").replace("3 hours", "5 minutes")
    mixed = ITEM.replace("40", "75", 1)
    docs = frame(spark, [(1, "Some words before it. " + ITEM + ". And after"), (2, "so " + other),
                         (3, "so " + mixed), (4, "Trains leave stations every day and people travel far"),
                         (5, " ".join(ITEM.split()[:9]))])
    found = {r.doc_id: (r.item_id, r.reparameterised) for r in find_leaks(docs, benchmark(spark, [(9, ITEM)])).collect()}
    assert found == {1: (9, False), 2: (9, True), 3: (9, True)}
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark(spark, [(9, ITEM)])).collect()) == [4, 5]


def test_inconsistent_values_leave_the_identical_windows(spark):
    """One of two equal numbers differs, within one window of each other."""
    item = ("Put 40 apples beside 40 pears on the long table and then count how often the "
            "children walk around the table before all of the fruit is eaten")
    docs = frame(spark, [(1, item.replace("40", "75", 1)),
                         (2, "Put 75 apples beside 40 pears on the long bench and go home")])
    found = {r.doc_id: r.reparameterised for r in find_leaks(docs, benchmark(spark, [(9, item)])).collect()}
    assert found == {1: False}


def test_short_items_are_found_verbatim(spark):
    items = benchmark(spark, [(1, "What is 15% of 80?"), (2, "12 + 7 = ?"), (3, "Name a prime"), (4, "Prime?")])
    docs = frame(spark, [(1, "Quiz: what is 15% of 80? It is 12."), (2, "What is 20% of 80?"),
                         (3, "so 12 + 7 = 19"), (4, "version 12.7"), (5, "name a\nprime"), (6, "a prime name"),
                         (7, "Prime!")])
    found = find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.reparameterised) for r in found) == [
        (1, 1, 1.0, False), (3, 2, 1.0, False), (5, 3, 1.0, False), (7, 4, 1.0, False)]


def test_leaks_are_dropped_by_text_not_by_id(spark):
    docs = frame(spark, [(None, ITEM), (1, ITEM), (1, "a clean text"), (None, "another one"), (None, None)])
    kept = drop_leaks(docs, benchmark(spark, [(9, ITEM)])).collect()
    assert sorted(str(r.text) for r in kept) == ["None", "a clean text", "another one"]


def test_odd_rows(spark):
    docs, items = frame(spark, odd_rows()), benchmark(spark, [(1, None), (None, ITEM), (2, ""), (3, "too short")])
    assert find_leaks(docs, items).count() == 0
    assert drop_leaks(docs, items).count() == docs.count()
    assert find_leaks(docs.limit(0), items.limit(0)).count() == 0
    leaking = frame(spark, [(1, ITEM), (1, ITEM)])
    assert find_leaks(leaking, benchmark(spark, [(1, ITEM), (1, ITEM)])).count() == 1
