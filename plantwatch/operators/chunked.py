"""Ordered folds split into (key, day) chunks, made exact by an entry-state fixpoint.

A fold whose next decision depends on the last accepted element (throttles,
cooldowns, clamped levels) cannot be written as a window or an associative
scan, and folding a whole key in one task fails when one key holds a large
share of the rows. Here every (key, day) chunk is folded in parallel from an
entry state, and the state each chunk ends with becomes the entry of the key's
next chunk. Chunks whose entry changed are folded again, until no entry
changes. The first chunk of a key always starts from the initial state, so by
induction each pass fixes at least one more day; in practice the folds
resynchronise within minutes of a day start and two passes suffice.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plantwatch.session import materialize

LOG = logging.getLogger(__name__)
EXIT_COL = "_exit"
CHUNK_COL = "_chunk"
ENTRY_COL = "_entry"
FIRST_COL = "_first"
NO_TIME = int(np.iinfo(np.int64).min)


@dataclass(frozen=True)
class OrderedFold:
    """A fold over the rows of one key, sorted by ``order``.

    ``walk(rows, state)`` gets tuples of the columns ``reads``, times in microseconds, and the
    state before them (None at first). It returns one result per row and the state after them,
    which has to be JSON-serialisable. The results become the column ``result``; without one
    they tell which rows stay. ``columns`` are those of the output.
    """
    walk: Callable[[Iterable[tuple], dict | None], tuple[list, dict | None]]
    order: list[str]
    reads: list[str]
    columns: list[str]
    result: str | None = None

    def __call__(self, pdf: pd.DataFrame, entry: dict | None) -> tuple[pd.DataFrame, dict | None]:
        """The fold over one frame of rows of a single key, in any order."""
        pdf = pdf.sort_values(self.order, kind="mergesort")
        values = [pdf[c].to_numpy(dtype="datetime64[us]").astype("int64") if pdf[c].dtype.kind == "M" else pdf[c]
                  for c in self.reads]
        results, state = self.walk(zip(*(v.tolist() for v in values)), entry)
        out = pdf.loc[results] if self.result is None else pdf.assign(**{self.result: results})
        return out[self.columns], state


def _values(column: pa.Array) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64()).fill_null(NO_TIME)
    if column.null_count == 0 and (pa.types.is_floating(column.type) or pa.types.is_integer(column.type)):
        return column.to_numpy().tolist()  # the same numbers, several times faster
    return column.to_pylist()


def _chunk_ends(keys: pa.Array, chunks: pa.Array) -> list[int]:
    """Where each stretch of rows with the same key and chunk ends."""
    keys = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    chunks = chunks.fill_null(NO_TIME).to_numpy()
    return [*(np.flatnonzero((keys[1:] != keys[:-1]) | (chunks[1:] != chunks[:-1])) + 1).tolist(), len(keys)]


def _runner(fold: OrderedFold, key: str, schema: pa.Schema):
    """Folds sorted chunks, many in one Arrow batch, so that a key costs no call of its own.
    After a chunk's rows comes one with the state it ends with and the values of its first row."""
    def exits(ended: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{key: k, CHUNK_COL: chunk, FIRST_COL: dict(zip(fold.reads, first)), EXIT_COL: json.dumps(state)}
             for (k, chunk), first, state in ended], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = first = state = None
        for batch in batches:
            columns, results, ended, start = [_values(batch[c]) for c in fold.reads], [], [], 0
            for end in _chunk_ends(batch[key], batch[CHUNK_COL]) if batch.num_rows else []:
                chunk = batch[key][start].as_py(), batch[CHUNK_COL][start].as_py()
                if chunk != current:
                    if current is not None:
                        ended.append((current, first, state))
                    entry = batch[ENTRY_COL][start].as_py()
                    current, first, state = chunk, [c[start] for c in columns], json.loads(entry) if entry else None
                folded, state = fold.walk(zip(*(c[start:end] for c in columns)), state)
                results += folded
                start = end
            made = {fold.result: results} if fold.result else {}
            out = pa.RecordBatch.from_arrays(
                [pa.array(made[f.name], f.type) if f.name in made else
                 pa.nulls(len(results), f.type) if f.name in (EXIT_COL, FIRST_COL) else batch[f.name]
                 for f in schema], schema=schema)
            yield out if fold.result else out.filter(pa.array(results, pa.bool_()))
            if ended:
                yield exits(ended)
        if current is not None:
            yield exits([(current, first, state)])
    return run


def _match(a: DataFrame, b: DataFrame, key: str, how: str) -> DataFrame:
    """Null-safe semi / anti join of ``a`` to ``b`` on (key, chunk)."""
    la, lb = a.alias("_a"), b.select(key, CHUNK_COL).alias("_b")
    cond = (F.col(f"_a.{key}").eqNullSafe(F.col(f"_b.{key}"))
            & F.col(f"_a.{CHUNK_COL}").eqNullSafe(F.col(f"_b.{CHUNK_COL}")))
    return la.join(lb, cond, how).select("_a.*")


DAY_SECONDS = 86_400
MIN_CHUNK_SECONDS = 60
MAX_CHUNK_SECONDS = 366 * DAY_SECONDS


def chunk_seconds(rows: DataFrame, key: str, ts: str, target_rows: int) -> int:
    """Chunk length such that the busiest key's busiest day, cut into chunks, gives
    chunks of about ``target_rows`` rows (between a minute and a year)."""
    busiest = (rows.groupBy(key, F.to_date(ts).alias("_d")).count()
               .agg(F.max("count").alias("m")).first()["m"]) or 0
    if busiest == 0:
        return MAX_CHUNK_SECONDS
    seconds = int(DAY_SECONDS * target_rows / busiest)
    return max(MIN_CHUNK_SECONDS, min(MAX_CHUNK_SECONDS, seconds))


def _epoch_seconds(ts: str) -> F.Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, F.col(ts))


def chunked_fold(rows: DataFrame, key: str, ts: str, fold: OrderedFold,
                 out_schema: StructType,
                 entry_matters: Callable[[F.Column, F.Column], F.Column] | None = None,
                 target_rows: int = 200_000, order: list[str] | None = None) -> DataFrame:
    """Apply ``fold`` per ``key`` in ``ts`` order, chunked by (key, time slice of ``ts``).

    The slice length comes from :func:`chunk_seconds`, so a key holding a large
    share of the rows is cut into many slices while light data uses few.

    A chunk's rows are sorted by ``order``, by default the fold's own.
    ``entry_matters(entry_json, first_row)``, when given, tells whether an entry
    state can change a chunk's result, from the chunk's first row (a struct of the
    columns the fold reads); entries that cannot are treated as the initial state,
    so such chunks are not folded again.
    Each pass is written once under the shared checkpoint folder.
    """
    spark = rows.sparkSession
    rows = materialize(rows, "chunked-fold-input")
    length = chunk_seconds(rows, key, ts, target_rows)
    data = rows.withColumn(CHUNK_COL, F.floor(_epoch_seconds(ts) / length))
    full_schema = StructType(out_schema.fields + [
        StructField(EXIT_COL, StringType()),
        StructField(CHUNK_COL, data.schema[CHUNK_COL].dataType),
        StructField(FIRST_COL, rows.select(F.struct(*fold.reads)).schema[0].dataType)])
    run = _runner(fold, key, spark.createDataFrame([], full_schema).toArrow().schema)
    key_type = data.schema[key].dataType.simpleString()
    used = spark.createDataFrame([], f"{key} {key_type}, {CHUNK_COL} bigint, {ENTRY_COL} string")
    todo, changed, done = data.withColumn(ENTRY_COL, F.lit(None).cast("string")), None, None
    parallelism = max(spark.sparkContext.defaultParallelism,
                      int(spark.conf.get("spark.sql.shuffle.partitions")))
    n_pass = 0
    while True:
        # Terminates: every pass fixes at least the earliest chunk still wrong.
        n_pass += 1
        started = time.perf_counter()
        # The number of partitions is given, so adaptive execution does not merge them into
        # one task when the data is small but the per-row Python work is not.
        part = (todo.repartition(parallelism, key, CHUNK_COL)
                .sortWithinPartitions(key, CHUNK_COL, *(order or fold.order))
                .mapInArrow(run, full_schema))
        done = part if done is None else _match(done, changed, key, "left_anti").unionByName(part)
        done = materialize(done, "chunked-fold")
        folded = time.perf_counter()
        exits = done.filter(F.col(EXIT_COL).isNotNull())
        prev_exit = F.lag(EXIT_COL).over(Window.partitionBy(key).orderBy(CHUNK_COL))
        implied = exits.select(key, CHUNK_COL, FIRST_COL,
                               F.when(prev_exit != "null", prev_exit).alias(ENTRY_COL))
        if entry_matters is not None:
            implied = implied.withColumn(
                ENTRY_COL, F.when(entry_matters(F.col(ENTRY_COL), F.col(FIRST_COL)), F.col(ENTRY_COL)))
        known = used.select(key, CHUNK_COL, F.col(ENTRY_COL).alias("_used"))
        cond = (implied[key].eqNullSafe(known[key])
                & implied[CHUNK_COL].eqNullSafe(known[CHUNK_COL]))
        changed = (implied.join(known, cond, "left")
                   .filter(~implied[ENTRY_COL].eqNullSafe(known["_used"]))
                   .select(implied[key], implied[CHUNK_COL], implied[ENTRY_COL]))
        changed = materialize(changed, "chunked-fold-entries")
        n_changed = changed.count()
        LOG.info("chunked fold over %s: pass %d folded in %.2fs, checked in %.2fs, "
                 "%d chunk entries changed", key, n_pass, folded - started,
                 time.perf_counter() - folded, n_changed)
        if n_changed == 0:
            break
        used = materialize(_match(used, changed, key, "left_anti").unionByName(changed),
                           "chunked-fold-entries")
        d, e = data.alias("_d"), changed.alias("_e")
        todo = d.join(e, F.col(f"_d.{key}").eqNullSafe(F.col(f"_e.{key}"))
                      & F.col(f"_d.{CHUNK_COL}").eqNullSafe(F.col(f"_e.{CHUNK_COL}"))).select("_d.*", f"_e.{ENTRY_COL}")
    return done.filter(F.col(EXIT_COL).isNull()).select(*out_schema.fieldNames())
