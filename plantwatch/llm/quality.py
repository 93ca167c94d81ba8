"""Text quality classifier on supervised subword embeddings.

Words, character n-grams and word steps are hashed into a table of learned vectors. A text
is the average of its vectors; a softmax over it gives the probability of each label. Both
are trained with numpy by stochastic gradient descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.llm.language_id import in_fold
from plantwatch.llm.textbytes import BASE, BLOCK, mix, utf8_texts, words
from plantwatch.sources.tables import read_table

BUCKETS = 1 << 16
DIMENSIONS = 8
NGRAMS = (2, 4)
FIT_TEXTS = 3_000
EPOCHS, RATE, DECAY = 12, 0.5, 1e-6
GOOD = 0.7


def features(data: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket numbers of all features of a text, in blocks. A word step is the difference of
    two neighbouring word hashes, so every immediate repetition is one and the same feature."""
    h = words(data)[0]
    yield (mix(h) >> np.uint64(48)).astype(np.int32)
    yield (mix(h[1:] - h[:-1] + np.uint64(1)) >> np.uint64(48)).astype(np.int32)
    for at in range(0, len(data), BLOCK):
        part = data[at:at + BLOCK + max(NGRAMS) - 1].astype(np.uint32)
        for n in NGRAMS:
            gram = np.full(max(0, min(len(part) - n + 1, BLOCK)), n, np.uint32)
            for k in range(n):
                gram = gram * np.uint32(257) + part[k:k + len(gram)]
            yield ((gram * np.uint32(2654435769)) >> np.uint32(16)).astype(np.int32)


class SubwordClassifier:
    """Embeddings and output layer of a two-label classifier."""

    def __init__(self, vectors: np.ndarray, output: np.ndarray, bias: float):
        self.gain = (vectors @ output).astype(np.float32)
        self.bias = bias

    def score(self, data: np.ndarray) -> float:
        """Probability of the label 1. A text without features gets the prior."""
        total, n = 0.0, 0
        for part in features(data):
            total += float(self.gain[part].sum(dtype=np.float64))
            n += len(part)
        return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.bias, -30, 30))))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 5) -> SubwordClassifier:
    """Fit on texts given as (distinct buckets, their shares). With two labels the softmax
    needs the difference of the two output vectors only."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, share = np.zeros(DIMENSIONS, np.float32), float(np.mean(labels)) if len(labels) else 0.5
    share = min(max(share, 1e-3), 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    squares, out_squares = np.full(BUCKETS, 1e-8, np.float32), 1e-8
    for _ in range(EPOCHS if len(labels) else 0):
        for i in rng.permutation(len(labels)):
            at, weight = texts[i]
            hidden = weight @ vectors[at]
            error = 1 / (1 + np.exp(-np.clip(hidden @ output + bias, -30, 30))) - labels[i]
            step, out_step = np.outer(weight, error * output), error * hidden
            squares[at] += np.square(step).mean(axis=1)
            out_squares += float(np.square(out_step).mean())
            vectors[at] -= RATE * step / np.sqrt(squares[at])[:, None]
            output -= RATE / 5 * out_step / np.sqrt(out_squares) + DECAY * output
            bias -= 0.01 * error
    return SubwordClassifier(vectors, output, bias)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, shares = [], []
        for data in utf8_texts(batch["text"]):
            n = np.zeros(BUCKETS, np.int64)
            for part in features(data):
                n += np.bincount(part, minlength=BUCKETS)
            at = np.flatnonzero(n)
            buckets.append(at.astype(np.uint16).tobytes())
            shares.append((n[at] / max(1, n.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(buckets, pa.binary()),
                                          pa.array(shares, pa.binary())], ["quality", "buckets", "shares"])


def fit_quality(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> SubwordClassifier:
    """Train on about ``fit_texts`` labelled documents, chosen by a hash of their id."""
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, fit_texts / max(1, labels.count()))
    chosen = (labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
              .dropDuplicates(["doc_id"]))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.col("quality").cast("int"), "text")
            .mapInArrow(_shares, "quality int, buckets binary, shares binary").toPandas())
    rows = rows.sort_values(["buckets", "quality"])
    texts = [(np.frombuffer(b, np.uint16).astype(np.int64), np.frombuffer(s, np.float32))
             for b, s in zip(rows["buckets"], rows["shares"])]
    return train(texts, rows["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: SubwordClassifier, good: float = GOOD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, the probability of good quality) in place of the
    text, and ``predicted``: 1 from ``good`` on. Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.drop_columns(["text"])
            scores = [shared.value.score(data) for data in utf8_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(scores, pa.float64())],
                                             [*kept.schema.names, "score"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return (docs.mapInArrow(run, f"{schema}score double")
            .withColumn("predicted", (F.col("score") >= good).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every landed document. A quarter of the documents, by a hash of the
    id, is held out from training to measure the classifier."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = in_fold("doc_id", 4, 2)
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                     held_out.alias("held_out"), "text"), model)
