"""URL filter: a blocked Bloom filter of listed addresses in front of an exact hash join.

A listed address is a host with a path prefix and a verdict. Each URL is cut into the
addresses that could list it; those the Bloom filter lets through are joined with the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plantwatch.llm import bloom
from plantwatch.sources.tables import read_table

# The verdict of each listed host and path prefix.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A to Z in lower case) and path of a URL; both are
    empty for null and for text without ``://``. Query and fragment are no part of them."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` has a ``host``, ``path`` and ``verdict`` per listed address. A rule fits its
    host and all subdomains when the path starts with the rule's path; the longest one
    decides (host and path together, then the longer host, then the smaller verdict).
    A URL that no rule fits, also a null one, has a null ``rule`` and the ``default``.
    """
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
             .where("host is not null and path is not null"))
    shape = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    shapes = [(r.labels, r.chars) for r in shape.distinct().collect()]
    listed = (rules.groupBy(F.concat_ws("\n", "host", "path").alias("address"))
              .agg(F.min("verdict").alias("verdict"), F.first(F.concat("host", "path")).alias("rule")))
    known = bloom.build(listed.select(F.xxhash64("address")))

    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    labels = F.size(F.split("host", r"\."))
    addresses = F.array_compact(F.array(*[
        F.when((F.col("host") != "") & (labels >= n) & (F.length("path") >= chars),
               F.concat_ws("\n", F.substring_index("host", ".", -n), F.substring("path", 1, chars)))
        for n, chars in shapes])) if shapes else F.array().cast("array<string>")
    possible = (urls.select("*", F.explode_outer(addresses).alias("address"))
                .withColumn("hit", F.coalesce(bloom.may_contain(
                    pages, known, F.xxhash64("address")), F.lit(False)))
                .withColumn("address", F.when(F.col("hit"), F.col("address"))))
    order = F.struct(F.length("rule").alias("length"), F.length("address").alias("n"),
                     F.length(F.substring_index("address", "\n", 1)).alias("host_length"), "rule", "verdict")
    judged = (possible.join(listed, "address", "left").groupBy("row")
              .agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"),
                   F.first("path").alias("path"),
                   F.max(F.when(F.col("rule").isNotNull(), order)).alias("best")))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the listed rules on the URL of every landed page."""
    return judge_urls(read_table(spark, data_dir, "pages"),
                      spark.createDataFrame(RULES, "host string, path string, verdict string"))
