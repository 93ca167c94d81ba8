"""Parquet tables that grow by whole appends.

Each append writes its files to a folder of its own and then adds one small commit file, which
names the folders. Readers follow the commits, so they see all rows of an append or none, in
several tables at once, and what a crashed run left behind stays invisible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plantwatch.sources.sinks import join_null_safe, read_if_exists

COMMIT = "run string, table string, folder string"


def _commits(spark: SparkSession, root: str) -> list:
    """One row for each table of each append."""
    path = f"{root}/commits/*"
    if read_if_exists(spark, path, COMMIT) is None:
        return []
    return spark.read.schema(COMMIT).parquet(path).collect()


def committed_runs(spark: SparkSession, root: str) -> set[str]:
    """Names of the runs whose appends are complete."""
    return {row["run"] for row in _commits(spark, root)}


def read_committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All committed rows of a table under ``root``; null before its first append."""
    folders = [f"{root}/{table}/{row['folder']}" for row in _commits(spark, root) if row["table"] == table]
    return spark.read.parquet(*folders) if folders else None


def append_together(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, list[str] | None]],
                    run: str | None = None) -> None:
    """Append rows to tables under ``root`` in one step. ``tables`` maps each name to its rows
    and their key, if they have one: rows whose key is stored already are left out, so that a
    repeated run adds nothing. Runs without keys go by their name, see :func:`committed_runs`."""
    folder = uuid.uuid4().hex
    for name, (rows, key) in tables.items():
        stored = read_committed(spark, root, name) if key else None
        if stored is not None:
            rows = join_null_safe(rows, stored, key, "left_anti")
        rows.write.parquet(f"{root}/{name}/{folder}")
    commit = spark.createDataFrame([(run or folder, name, folder) for name in tables], COMMIT)
    commit.coalesce(1).write.parquet(f"{root}/commits/{folder}")
