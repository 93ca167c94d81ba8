"""Secret scan that weighs every credential by who owns it across the corpus.

Patterns find credentials in whole texts. Their hashes are counted by distinct owner: a
value that many owners carry is a copied example, one that a few owners carry looks live.
Random-looking strings outside the patterns become findings only when they look live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from plantwatch.llm.textbytes import slices
from plantwatch.session import materialize
from plantwatch.sources.tables import read_table

# Kinds of findings in the order in which they are listed at equal starts.
KINDS = ("assign", "access", "hex", "random")
# A value with at least this many distinct owners is an example.
EXAMPLE_OWNERS = 3
PLACEHOLDER = "<SECRET>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIN_ENTROPY = 3.5


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in map(value.count, set(value)))


def credentials(text: str) -> list[tuple[int, int, int, str]]:
    """Findings of a text as (start, index of the kind, end, value), sorted; offsets are code
    points. Random-looking strings have letters and digits, a high entropy, and don't
    overlap another finding."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    base = list(found)
    for m in RANDOM.finditer(text):
        value = m[0]
        if (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
                and not any(s < m.end() and m.start() < e for s, _, e, _ in base)
                and _entropy(value) >= MIN_ENTROPY):
            found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def listed(found: list[tuple[int, int, int]]) -> str:
    """Findings (start, kind, end) as comma-joined ``kind:start:end``."""
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in found)


_SCANNED = ("doc_id long, text_hash long, owner string, n_assign long, n_access long, n_hex long, "
            "base_sha256 string, found array<struct<start: int, kind: int, end: int, value: long>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    item = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])
    for batch in slices(batches):
        counts, digests, spans = [], [], []
        for text in batch["text"]:
            found = credentials(text.as_py() or "")
            base = [f[:3] for f in found if f[1] < 3]
            counts.append([sum(f[1] == k for f in base) for k in range(3)])
            digests.append(hashlib.sha256(listed(base).encode()).hexdigest())
            spans.append([{"start": s, "kind": k, "end": e, "value": int.from_bytes(
                hashlib.sha256(v.encode()).digest()[:8], "big", signed=True)} for s, k, e, v in found])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], batch["owner"],
             *[pa.array([c[k] for c in counts], pa.int64()) for k in range(3)],
             pa.array(digests, pa.string()), pa.array(spans, pa.list_(item))],
            ["doc_id", "text_hash", "owner", "n_assign", "n_access", "n_hex", "base_sha256", "found"])


def scan_secrets(docs: DataFrame, owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per row of ``docs``: how many findings each pattern made, their digest, and
    ``findings``: start, end, kind and ``live`` of all of them, by start and kind.

    ``live`` is false for values with at least ``example_owners`` distinct values of the
    column ``owner``; rows without an owner count as one owner together. Random-looking
    strings that are not live are left out. Null texts count as empty. ``text_hash`` tells
    rows with the same id apart.
    """
    scanned = materialize(
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"),
                    F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"))
        .mapInArrow(_scan, _SCANNED).withColumn("row", F.monotonically_increasing_id()), "scanned")
    each = scanned.select("row", "owner", F.inline("found"))
    owners = (each.select("value", "owner").distinct().groupBy("value").count()
              .select("value", (F.col("count") < example_owners).alias("live")))
    findings = (each.join(owners, "value").where(f"live or kind < {len(KINDS) - 1}")
                .groupBy("row").agg(F.sort_array(F.collect_list(
                    F.struct("start", "kind", "end", "live"))).alias("findings")))
    return (scanned.drop("found", "owner").join(findings, "row", "left").drop("row")
            .withColumn("findings", F.coalesce("findings", F.array())))


def redacted(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with a placeholder for each span; spans that overlap share one."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join(parts) + text[at:]


@F.pandas_udf(StringType())
def _redacted(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([redacted(t, list(zip(s, e))) for t, s, e in zip(texts, starts, ends)])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every live-looking credential replaced by a placeholder; copied
    examples and all other text stay as they are. ``n_chars``, if there is one, follows."""
    live = F.filter("findings", lambda f: f["live"])
    secrets = materialize(scan_secrets(docs).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
        live["start"].alias("_starts"), live["end"].alias("_ends"))
        .where(F.size("_starts") > 0).dropDuplicates(["_id", "_hash"]), "secrets")
    joined = docs.join(secrets, docs.doc_id.eqNullSafe(secrets._id)
                       & (F.xxhash64(docs.text) == secrets._hash), "left")
    clean = joined.where("_hash is null").select(docs.columns)
    changed = (joined.where("_hash is not null")
               .withColumn("text", _redacted("text", "_starts", "_ends")).select(docs.columns))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.unionByName(changed)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every landed document, listed as ``kind:start:end`` in ``spans``."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    name = lambda f: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), f["kind"] + 1),
                                 f["start"].cast("string"), f["end"].cast("string"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
                        F.array_join(F.transform("findings", name), ",").alias("spans"),
                        F.size(F.filter("findings", lambda f: f["live"])).alias("n_live"))
