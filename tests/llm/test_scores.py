"""Language identification and quality scores, measured on texts they were not fitted on."""

import random

from plantwatch.llm.language_id import drop_unknown_languages, fit_profiles, identify_language
from plantwatch.llm.quality import fit_quality, score_quality
from tests.llm.corpus import frame, odd_rows, sentence

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "ucht", "olz"]}


def words_of(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(30))


def test_languages(spark):
    rng = random.Random(3)
    known = [frame(spark, [(i, words_of(rng, lang)) for i in range(20)], lang) for lang in SYLLABLES]
    profiles = fit_profiles(known[0].union(known[1]))
    for lang in SYLLABLES:
        new = frame(spark, [(i, words_of(rng, lang)) for i in range(20)]).select("doc_id", "text")
        assert {r.lang_pred for r in identify_language(new, profiles).collect()} == {lang}
    odd = frame(spark, odd_rows(), None)
    rows = identify_language(odd.select("doc_id", "text"), profiles).collect()
    assert [(r.lang_pred, r.score) for r in rows[:3]] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in rows)
    docs = known[0].union(frame(spark, [(99, "123 ?"), (98, None), (97, "漢字仮名")], None))
    kept = drop_unknown_languages(docs)
    assert kept.columns == docs.columns and kept.count() == 20
    assert drop_unknown_languages(docs.limit(0)).count() == 0


def test_foreign_language_in_the_same_script_is_dropped(spark):
    rng = random.Random(5)
    known = frame(spark, [(i, words_of(rng, "aa")) for i in range(60)], "aa")
    foreign = frame(spark, [(100 + i, words_of(rng, "bb")) for i in range(20)], None)
    unlabelled = frame(spark, [(200 + i, words_of(rng, "aa")) for i in range(20)], None)
    kept = drop_unknown_languages(known.union(foreign).union(unlabelled))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(60), *range(200, 220)]


def test_small_languages_have_a_profile_beside_large_ones(spark):
    rng = random.Random(7)
    large = frame(spark, [(i, words_of(rng, "aa")) for i in range(3000)], "aa")
    small = frame(spark, [(i, words_of(rng, "bb")) for i in range(3)], "bb")
    assert set(fit_profiles(large.union(small), fit_documents=30)) == {"aa", "bb"}


def test_without_any_label_only_texts_without_letters_go(spark):
    docs = frame(spark, [(1, "some words"), (2, "漢字仮名"), (3, "12 ?"), (4, ""), (5, None)], None)
    assert sorted(r.doc_id for r in drop_unknown_languages(docs).collect()) == [1, 2]


def test_quality(spark):
    rng = random.Random(6)
    text = lambda i: sentence(rng, 40) if i % 2 else " ".join(f"{w}&&&" for w in sentence(rng, 40).split())
    docs = frame(spark, [(i, text(i)) for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(150)] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    model = fit_quality(docs, labels)
    new = score_quality(docs.where("doc_id >= 150").select("doc_id", "text"), model).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in new) >= 48
    odd = score_quality(frame(spark, odd_rows()).select("doc_id", "text"), model).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.score <= 1 for r in odd)
    fit_quality(docs.limit(0), labels.limit(0))


def test_profiles_count_every_document(spark):
    rare = "decode(unhex(hex(19968 + id - 24900)), 'utf-16be')"  # a letter of its own for each
    docs = spark.range(25_000).selectExpr("id as doc_id", f"if(id < 24900, 'a', {rare}) as text", "'x' as lang")
    assert {97, *range(19968, 20068)} <= set(fit_profiles(docs)["x"].tolist())
