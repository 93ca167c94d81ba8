"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, words padded with a
blank) of a language by rank. A document's own ranking is compared with each profile: every
n-gram costs as many points as it is out of place, and the closest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from plantwatch.llm.textbytes import slices
from plantwatch.sources.tables import read_table

PROFILE_SIZE = 400
# Documents of a language that a sample has however many languages there are.
LEAST_DOCUMENTS = 200
UNDETERMINED = "und"
PIECE = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the letter n-grams of a text; a code packs up to three letters.
    Long texts are counted piece by piece."""
    total: tuple[np.ndarray, np.ndarray] | None = None
    for at in range(0, len(text), PIECE):
        a = np.frombuffer(text[at:at + PIECE].lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        a = np.where(_letters()[a], a, 0)
        a = np.concatenate([[0], a[(a > 0) | np.concatenate([[True], a[:-1] > 0])], [0]])
        two = a[:-1] << 21 | a[1:]
        three = two[:-1] << 21 | a[2:]
        codes = np.concatenate([a[a > 0], two[two & 0x1FFFFF | two >> 21 > 0], three[a[1:-1] > 0]])
        part = np.unique(codes, return_counts=True)
        if total is not None:
            codes, place = np.unique(np.concatenate([total[0], part[0]]), return_inverse=True)
            part = codes, np.bincount(place, np.concatenate([total[1], part[1]])).astype(np.int64)
        total = part
    return total or (np.zeros(0, np.int64), np.zeros(0, np.int64))


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first; ties by code."""
    if len(codes) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keep = counts >= least
        codes, counts = codes[keep], counts[keep]
    return codes[np.argsort(-counts, kind="stable")][:size]


def fit_sample(docs: DataFrame, fit_documents: int) -> DataFrame:
    """About ``fit_documents`` of the rows with a text and a ``lang``, dealt evenly to the
    languages: small ones are whole, and each has at least about 200 rows if it has them."""
    known = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    left, quota = fit_documents, fit_documents
    for place, n in enumerate(sorted(sizes.values())):
        quota = left / (len(sizes) - place)
        if n > quota:
            break
        left -= n
    quota = max(quota, LEAST_DOCUMENTS)
    large = [F.lit(x) for lang, n in sizes.items() if n > quota for x in (lang, int(quota / n * (1 << 40)))]
    if not large:
        return known
    return known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
                       < F.coalesce(F.create_map(*large)[F.col("lang")], F.lit(1 << 40)))


def fit_profiles(docs: DataFrame, size: int = PROFILE_SIZE,
                 fit_documents: int | None = None) -> dict[str, np.ndarray]:
    """Profile of every non-null ``lang`` of ``docs``, from the whole texts of all its documents,
    or of those of ``fit_sample`` if ``fit_documents`` is given."""
    labelled = (docs.where("lang is not null and text is not null") if fit_documents is None
                else fit_sample(docs, fit_documents))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                parts = [ngram_counts(batch["text"][int(i)].as_py()) for i in np.flatnonzero(langs == lang)]
                codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(place, np.concatenate([p[1] for p in parts]), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()),
                                                  pa.array(codes), pa.array(n)], ["lang", "code", "n"])

    counts = (labelled.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = counts.withColumn("place", place).where(F.col("place") <= size).toPandas()
    return {lang: part.sort_values("place")["code"].to_numpy(np.int64)
            for lang, part in rows.groupby("lang")}


class Profiles:
    """All profiles as one table of ranks."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.langs, self.size = sorted(profiles), size
        self.codes = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
        self.ranks = np.full((len(self.langs), len(self.codes)), size, np.int64)
        for row, lang in zip(self.ranks, self.langs):
            row[np.searchsorted(self.codes, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Closest language and 1 minus its distance as a share of the largest possible one."""
        own = ranked(*ngram_counts(text or ""), self.size)
        if not len(own) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        known = self.codes[at] == own
        place = np.flatnonzero(known)
        distance = (np.abs(self.ranks[:, at[known]] - place).clip(max=self.size).sum(axis=1)
                    + self.size * (len(own) - len(place)))
        best = int(distance.argmin())
        return self.langs[best], 1.0 - float(distance[best]) / (self.size * len(own))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray],
                      size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone. Texts that
    are null or have no letter are ``und`` with the score 0; ties go to the first language
    in alphabetical order."""
    table = docs.sparkSession.sparkContext.broadcast(Profiles(profiles, size))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [table.value.identify(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def in_fold(column: str, folds: int, fold: int):
    """Whether the CRC-32 of an id, as text, falls into a fold; false for null."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds)) == fold, F.lit(False))


def score_limits(labelled: DataFrame) -> dict[str, float]:
    """Lowest score that a text of each language can be expected to have, from the third of the
    labelled documents that is held out of the profiles. The limit is as far below the 1 % quantile
    as that is below the median, and at most three quarters of the median, as few documents
    don't show how far scores spread: hardly any text of the language is under it. A
    language without a rightly recognised document has the lowest limit of the others."""
    held_out = F.pmod(F.xxhash64("text", "doc_id"), F.lit(3)) == 0
    judged = identify_language(labelled.where(held_out).select("text", "lang"), fit_profiles(labelled.where(~held_out)))
    # Four digits are enough for a limit, and keep the scores to be ranked few.
    counts = judged.where("lang = lang_pred").groupBy("lang", F.round("score", 4).alias("score")).count()
    rows = (counts.groupBy("lang")
            .agg(F.percentile("score", F.array(F.lit(0.01), F.lit(0.5)), F.col("count")).alias("at")).collect())
    limits = {r["lang"]: min(2 * r["at"][0] - r["at"][1], 0.75 * r["at"][1]) for r in rows}
    lowest = min(limits.values(), default=0.0)
    return {r["lang"]: limits.get(r["lang"], lowest) for r in labelled.select("lang").distinct().collect()}


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no letters or are in none of the languages that the
    column ``lang`` of ``docs`` names. If it names none, only texts without letters go.
    Chance moves the score of a short text by about one over the root of its length, which
    it is granted. Columns may have any names."""
    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    profiles = fit_profiles(labelled)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    limits = F.create_map(*[F.lit(x) for pair in score_limits(labelled).items() for x in pair])
    plain = docs.toDF(*[c if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)])
    judged = identify_language(plain, profiles)
    chance = 1 / F.sqrt(F.length("text"))
    return (judged.where((F.col("lang_pred") != UNDETERMINED)
                         & (F.col("score") + chance >= limits[F.col("lang_pred")]))
            .select(plain.columns).toDF(*docs.columns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every landed document. A third of the documents, by a hash of
    the id, is held out from the profiles to measure them."""
    docs = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), in_fold("doc_id", 3, 1).alias("held_out"), "text", "lang")
    profiles = fit_profiles(docs.where("not held_out and doc_id is not null"))
    return identify_language(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")
