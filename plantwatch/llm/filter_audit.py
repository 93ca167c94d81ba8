"""Interaction audit of corpus filters: what each filter removes in every order of applying them.

A filter's verdict on a document doesn't depend on the other filters, so one pass finds the
set of filters that each document fails. Counts of those sets say what every order removes,
without running the orders. One filter needs the other documents: a document fails it when an
earlier document has the same text, which an existential self-join finds.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plantwatch.llm import bloom
from plantwatch.session import materialize
from plantwatch.sources.tables import read_table

MIN_WORDS = 200
SPACES = r"[\x20\x09-\x0D]+"
# The join deals out the copies of a text in parts of this many rows, or of this share of all
# rows if that is more. So at most 1 / PART_SHARE texts have several parts.
PART_ROWS = 1000
PART_SHARE = 1 / 20_000


def text_conditions(text: Column) -> dict[str, Column]:
    """Failure conditions on a text alone, by filter letter: A short, B repetitive, C many
    capital letters, D markup symbols."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals * 100 > F.length(text) * 2,
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``, others kept) whose text some document with a
    smaller id has too. Rows with a null id neither are nor have later copies.

    Texts whose hash occurs under one id only never leave their task.
    """
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    repeated = materialize(
        hashed.groupBy("_hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"),
                                    F.max("doc_id").alias("high")).where("low < high"), "repeated-texts")
    limit = max(PART_ROWS, int(docs.count() * PART_SHARE))
    crowded = repeated.where(F.col("n") > limit).select("_hash", F.ceil(F.col("n") / limit).alias("_parts"))
    maybe = bloom.build(repeated.select("_hash"))
    copies = (hashed.where(bloom.may_contain(hashed, maybe, F.col("_hash")))
              .join(F.broadcast(crowded), "_hash", "left").withColumn("_parts", F.coalesce("_parts", F.lit(1))))
    first = (copies.groupBy("_hash", "text").agg(F.min("doc_id").alias("first"), F.max("_parts").alias("parts"))
             .select(F.col("_hash").alias("hash"), F.col("text").alias("same"), "first",
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part_no")))
    dealt = copies.withColumn("_part_no", F.pmod(F.xxhash64("doc_id"), F.col("_parts")))
    return dealt.join(first, (F.col("_hash") == F.col("hash")) & (F.col("text") == F.col("same"))
                      & (F.col("_part_no") == F.col("part_no")) & (F.col("first") < F.col("doc_id")),
                      "left_semi").select(docs.columns)


def filter_orders(letters: str) -> list[tuple]:
    """For every order of the filters, step in it and set of failed filters: whether a
    document with that set is kept after the step, removed by it, already removed when it
    fails there, and fails there only; and in how many orders the step's filter removes it."""
    bit = {letter: 1 << k for k, letter in enumerate(letters)}
    rows = []
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order, 1):
            own = bit[letter]
            for failed in range(1 << len(letters)):
                fails, gone = bool(failed & own), bool(failed & before)
                rows.append(("".join(order), step, failed, int(not fails and not gone), int(fails and not gone),
                             int(fails and gone), int(failed == own),
                             factorial(len(letters)) // failed.bit_count() if fails else 0))
            before |= own
    return rows


def failed_sets(docs: DataFrame, conditions: dict[str, Column], copies: str) -> DataFrame:
    """One row per part, ``doc_id`` and text that fails a filter: the set of ``failed`` filters
    as bits, in the order of ``conditions`` and then ``copies``, and ``n``, how many rows of
    ``docs`` it stands for. ``docs`` has the columns ``part``, ``doc_id`` and ``text``."""
    bits = [F.when(fails, F.lit(1 << k)).otherwise(0) for k, fails in enumerate(conditions.values())]
    copy_bit = 1 << len(bits)
    key = ["part", "doc_id", F.xxhash64("text").alias("text_hash")]
    alone = docs.select(*key, sum(bits[1:], bits[0]).alias("bits")).where("bits > 0")
    copied = later_copies(docs).select(*key, F.lit(copy_bit).alias("bits"))
    is_copy = F.col("bits") == copy_bit
    return (alone.union(copied).groupBy("part", "doc_id", "text_hash")
            .agg(F.bit_or("bits").alias("failed"),
                 F.greatest(F.count_if(is_copy), F.count_if(~is_copy)).alias("n")))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source",
                  conditions: dict[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """For every value of the column ``part``, every order of the filters and every step in it,
    how many documents are ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it,
    but were removed earlier), fail no other filter (``unique_fails``), and are removed by it
    although ``labels`` marks them as good (``good_lost``) or toxic (``toxic_lost``);
    ``shapley`` is what the step's filter removes, summed over all orders.

    ``conditions`` maps filter letters to conditions on the column ``text``; the letter
    ``copies`` stands for texts that a smaller ``doc_id`` has too. Null texts count as empty, a
    null part as the empty string, and repeated rows each count. A document is good or toxic if
    any row of ``labels`` with its id says so. No documents give no rows.
    """
    docs = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    conditions = conditions or text_conditions(F.col("text"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    weight = lambda c: F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c)
    failing = materialize(failed_sets(docs, conditions, copies).join(marks, "doc_id", "left")
                          .groupBy("part", "failed").agg(F.sum("n").alias("n"), weight("good"), weight("toxic")),
                          "failed-sets")
    none = [F.lit(0).alias("failed"), "n", F.lit(0).alias("good"), F.lit(0).alias("toxic")]
    passing = (docs.groupBy("part").agg(F.count("*").alias("n"))
               .union(failing.select("part", -F.col("n"))).groupBy("part").agg(F.sum("n").alias("n")))
    sets = failing.union(passing.select("part", *none))

    outcomes = docs.sparkSession.createDataFrame(
        filter_orders("".join(conditions) + copies),
        "filter_order string, step int, failed int, kept int, removed int, redundant int, alone int, orders int")
    total = lambda count, when, name: F.sum(F.col(count) * F.col(when)).cast("long").alias(name)
    return (sets.join(F.broadcast(outcomes), "failed").groupBy("part", "filter_order", "step")
            .agg(total("n", "kept", "kept"), total("n", "removed", "removed"),
                 total("n", "redundant", "redundant"), total("n", "alone", "unique_fails"),
                 total("good", "removed", "good_lost"), total("toxic", "removed", "toxic_lost"),
                 total("n", "orders", "shapley")))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the five filters over every source of the landed documents."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
