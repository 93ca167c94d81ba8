"""Preparation of a text corpus for language-model training, from documents to token ids.

Each stage takes the documents that the one before it kept. All stages but the last return
the columns of ``documents``; the last adds the piece ids. The result of every stage is
written to the shared checkpoint folder and read back, so a lost executor costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plantwatch.llm import decontamination, language_id, near_duplicates, pieces, secret_scan
from plantwatch.session import materialize
from plantwatch.sources.tables import read_table

# Documents that a Python worker gets at a time.
BATCH_ROWS = 512


def limit_batches(spark: SparkSession) -> None:
    """Hand documents to Python workers in batches of at most ``BATCH_ROWS``, for the rest of
    the session. Spark's own 10,000 rows are meant for short ones: of whole texts, an executor
    would hold hundreds of megabytes beside its heap. A lower setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the corpus's languages."""
    limit_batches(spark)
    return language_id.drop_unknown_languages(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    limit_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also with other numbers and names."""
    limit_batches(spark)
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials by a placeholder."""
    limit_batches(spark)
    return secret_scan.redact_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text, from the model in the folder TOKENIZER_DIR."""
    limit_batches(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    return pieces.encode_pieces(docs, model, keep=docs.columns)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
