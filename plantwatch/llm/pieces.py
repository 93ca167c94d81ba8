"""SentencePiece encoding with N-best segmentation, and decoding.

A word's segmentations are paths through its piece lattice. Forward Viterbi scores give the
best path; they are also the exact remaining cost for an A* search that runs backward from
the end of the word and yields the next-best paths in order. No piece crosses from a word
into the next one, so a text's N best segmentations are combinations of its words' ones.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.llm.textbytes import BASE, slices
from plantwatch.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 3
ADDED = ("piece_ids", "n_pieces", "score", "exact", "next_best")
CACHE_WORDS = 100_000
# Words that are segmented in one go.
LEARN_WORDS = 2000
LONG_WORD = 64
# The search compares whole numbers of this part of a score, so that equal paths are equal.
COST_UNIT = 10**9
_SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*")


def _piece_hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h + ord(c) + 1) * BASE % 2**64
    return h


class PieceLattice:
    """Encoder and decoder over a piece vocabulary.

    ``pieces`` lists (text, score, is_byte) by id; a null score keeps a piece out of the
    lattice. Characters without a piece are written as byte pieces.
    """

    def __init__(self, pieces: list[tuple[str, float | None, bool]]):
        usable = {text: (i, score) for i, (text, score, is_byte) in enumerate(pieces)
                  if score is not None and not is_byte and text}
        self.byte_ids = {int(text[3:5], 16): i for i, (text, _, is_byte) in enumerate(pieces) if is_byte}
        self.byte_score = min((s for _, s in usable.values()), default=0.0) - 10.0
        self.prefixes = {text[:n]: None for text in usable for n in range(1, len(text))} | usable
        self.raw = [bytes([int(text[3:5], 16)]) if is_byte else
                    b"" if score is None else text.replace(SPACE, " ").encode()
                    for text, score, is_byte in pieces]
        self.cache: dict[str, tuple[bytes, float, float]] = {}
        self.longest = max(map(len, usable), default=1)
        self.ascii_ids = np.array([self.byte_ids.get(b, 0) for b in range(128)], np.int32)
        hashed = sorted((_piece_hash(text), i, score) for text, (i, score) in usable.items())
        self.hashes = np.array([h for h, _, _ in hashed], np.uint64)
        self.ids = np.array([i for _, i, _ in hashed], np.int32)
        self.values = np.array([score for _, _, score in hashed])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.hashes >> np.uint64(44)).view(np.int64)] = True

    def _arcs(self, word: str, at: int) -> list[tuple[int, tuple[int, ...], float]]:
        """Pieces of ``word`` from ``at``: end, ids and score of each."""
        arcs, get, one = [], self.prefixes.get, False
        for end in range(at + 1, len(word) + 1):
            known = get(word[at:end], 0)
            if known == 0:
                break
            if known:
                one |= end == at + 1
                arcs.append((end, (known[0],), known[1]))
        if not one:
            ids = tuple(self.byte_ids[b] for b in word[at].encode())
            arcs.append((at + 1, ids, self.byte_score * len(ids)))
        return arcs

    def best(self, word: str) -> tuple[bytes, float, float]:
        """Ids (32-bit, as bytes) and score of the best path, and how far the second-best
        path is behind it. It leaves the best path at one node, by that node's second arc."""
        low = -math.inf
        score, second, back = ([x] * (len(word) + 1) for x in (low, low, None))
        score[0] = 0.0
        for at in range(len(word)):
            for end, ids, value in self._arcs(word, at):
                total = score[at] + value
                if total > score[end]:
                    second[end], score[end], back[end] = score[end], total, (at, ids)
                elif total > second[end]:
                    second[end] = total
        parts, gap, at = [], math.inf, len(word)
        while at:
            gap = min(gap, score[at] - second[at])
            at, ids = back[at]
            parts.append(ids)
        ids = [i for part in reversed(parts) for i in part]
        return np.array(ids, np.int32).tobytes(), score[-1], gap

    def learn(self, words: list[str]) -> None:
        """Put the best paths of many new words, each after a space, into the cache. All
        words advance together, one lattice node at a time."""
        for at in range(0, len(words), LEARN_WORDS):
            self._learn(words[at:at + LEARN_WORDS])

    def _learn(self, words: list[str]) -> None:
        words = sorted(words, key=len, reverse=True)
        codes = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le"), np.uint32).astype(np.uint64)
        length = np.array([len(w) + 1 for w in words])
        first = np.cumsum(length) - length
        left = np.repeat(first + length, length) - np.arange(len(codes))
        value = np.full((self.longest + 1, len(codes)), -np.inf)
        piece = np.zeros((self.longest + 1, len(codes)), np.int32)
        h = np.zeros(len(codes), np.uint64)
        for n in range(1, self.longest + 1):
            start = np.flatnonzero(left >= n)
            h[start] = (h[start] + codes[start + n - 1] + np.uint64(1)) * np.uint64(BASE)
            start = start[self.maybe[(h[start] >> np.uint64(44)).view(np.int64)]]
            at = np.minimum(np.searchsorted(self.hashes, h[start]), len(self.hashes) - 1)
            known = self.hashes[at] == h[start]
            start, at = start[known], at[known]
            value[n, start], piece[n, start] = self.values[at], self.ids[at]
        other = np.flatnonzero(np.isinf(value[1]))
        single = codes[other] < 128
        value[1, other[single]] = self.byte_score
        piece[1, other[single]] = self.ascii_ids[codes[other[single]].view(np.int64)]
        rare = np.unique(np.searchsorted(first, other[~single], side="right") - 1)
        for i in rare.tolist():
            self.cache[words[i]] = self.best(SPACE + words[i])

        nodes = first + np.arange(len(words))
        score = np.full(len(codes) + len(words), -np.inf)
        second, back, chosen = score.copy(), np.zeros(len(score), np.int32), np.zeros(len(score), np.int32)
        score[nodes] = 0
        for end in range(1, int(length[0]) + 1):
            active = int(np.searchsorted(-length, -end, side="right"))
            node, char = nodes[:active] + end, first[:active] + end
            top, runner = np.full(active, -np.inf), np.full(active, -np.inf)
            step = np.zeros(active, np.int32)
            for n in range(1, min(end, self.longest) + 1):
                total = score[node - n] + value[n, char - n]
                better = total > top
                runner = np.maximum(runner, np.where(better, top, total))
                top = np.where(better, total, top)
                step[better] = n
            score[node], second[node], back[node] = top, runner, step
            chosen[node] = piece[step, char - step]
        at, gap, paths = length.copy(), np.full(len(words), np.inf), []
        while at.any():
            node, on = nodes + at, at > 0
            gap = np.where(on, np.minimum(gap, score[node] - second[node]), gap)
            paths.append(np.where(on, chosen[node], -1))
            at = at - np.where(on, back[node], 0)
        path = np.ascontiguousarray(np.array(paths[::-1], np.int32).T)
        used = (path >= 0).sum(axis=1) * 4
        raw, width, skip = path.tobytes(), path.shape[1] * 4, set(rare.tolist())
        for i, (word, size, total, behind) in enumerate(zip(
                words, used.tolist(), score[nodes + length].tolist(), gap.tolist())):
            if i not in skip:
                self.cache[word] = raw[(i + 1) * width - size:(i + 1) * width], total, behind

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best paths of a word as (score, ids), best first. Among equal ones the
        search goes on with the path that it extended last."""
        cost = [0] + [None] * len(word)
        into: list[list] = [[] for _ in cost]
        for at in range(len(word)):
            for end, ids, value in self._arcs(word, at):
                step = round(-value * COST_UNIT)
                into[end].append((at, ids, value, step))
                total = cost[at] + step
                cost[end] = total if cost[end] is None else min(cost[end], total)
        heap, found, pushed = [(cost[-1], 0, len(word), 0, 0.0, None)], [], 0
        while heap and len(found) < n:
            _, _, at, spent, score, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((score, ids))
                continue
            for before, ids, value, step in into[at]:
                pushed -= 1
                heapq.heappush(heap, (cost[before] + spent + step, pushed, before, spent + step,
                                      score + value, (ids, path)))
        return found

    def _split(self, text: str) -> list[str] | None:
        """The words of a text without their leading space, or null if it has a literal
        space mark. Further spaces stay at the head of the word after them."""
        if SPACE in text:
            return None
        if "  " not in text and text[:1] != " " and text[-1:] != " ":
            return text.split(" ")
        return [m[1:] for m in _SEGMENT.findall(SPACE + text.replace(" ", SPACE))]

    def _segments(self, text: str) -> list[str]:
        """Lattice words of a text with literal space marks; a literal mark is a null."""
        keys: list = []
        for i, part in enumerate(text.split(SPACE)):
            escaped = part.replace(" ", SPACE)
            head = "" if not i else escaped.split(SPACE, 1)[0]
            keys += [None] * (i > 0) + [head] * bool(head)
            keys += _SEGMENT.findall(escaped[len(head):] if i else SPACE + escaped)
        return keys

    def encode_all(self, texts: list[str], n: int = 1) -> list[tuple[np.ndarray, float, list]]:
        """For each text the ids and score of the best segmentation, and up to ``n - 1``
        next-best ones as (score, changes); a change is (first piece, pieces, new ids)."""
        split = [self._split(t) if t else [] for t in texts]
        words = set().union(*[s for s in split if s])
        new = words.difference(self.cache)
        if len(self.cache) + len(new) > CACHE_WORDS:
            # Frequent words occur here again; most others never do.
            self.cache = {w: self.cache[w] for w in words - new}
        long = {w for w in new if len(w) > LONG_WORD}
        self.learn(list(new - long))
        self.cache.update((w, self.best(SPACE + w)) for w in long)
        out = []
        mark = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
        for text, keys in zip(texts, split):
            if keys is None:
                names = self._segments(text)
                found = [(mark, 3 * self.byte_score, math.inf) if k is None else self.best(k) for k in names]
            else:
                names, found = None, list(map(self.cache.__getitem__, keys))
            if not found:
                out.append((np.zeros(0, np.int32), 0.0, []))
                continue
            ids, scores, gaps = zip(*found)
            total = math.fsum(scores)
            out.append((np.frombuffer(b"".join(ids), np.int32), total, self._next_best(
                ids, scores, gaps, total, n, lambda i: names[i] if names else SPACE + keys[i])))
        return out

    def _next_best(self, ids, scores, gaps, total: float, n: int, word) -> list[tuple[float, list]]:
        """The next-best segmentations of a text. They change only the ``n - 1`` words whose
        second-best paths cost least: each of those alone is already as good."""
        ways = [(0.0, [])]
        near = [g for g in heapq.nsmallest(n - 1, gaps) if g < math.inf] if n > 1 else []
        taken = -1
        for k, gap in enumerate(near):
            i = taken = gaps.index(gap, taken + 1 if k and gap == near[k - 1] else 0)
            start = sum(map(len, ids[:i])) // 4
            options = [(0.0, [])] + [(score - scores[i], [(start, len(ids[i]) // 4, other)])
                                     for score, other in self.n_best(word(i), n)[1:]]
            ways = heapq.nsmallest(n, ((a + b, x + y) for a, x in ways for b, y in options),
                                   key=lambda way: (-way[0], way[1]))
        return [(total + d, sorted(changes)) for d, changes in ways[1:]]

    def decode(self, ids) -> str:
        """The text of ``ids``; exact for every text that was encoded here."""
        raw = self.raw
        return b"".join([raw[i] for i in ids]).decode("utf-8", "replace")[1:]


def load_pieces(model_path: str) -> list[tuple[str, float | None, bool]]:
    """Pieces of a SentencePiece model file. The scores of a model that was made by merging
    are merge ranks; they become log-probabilities that fall as one over the rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.vocab_size())
    normal = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
              for i in ids]
    scores = [model.get_score(i) for i in ids]
    ranked = all(s == int(s) for s, use in zip(scores, normal) if use)
    if ranked:
        scale = math.log(math.log(len(scores) + 2))
        scores = [-math.log(2 + min(-s, len(scores))) - scale for s in scores]
    return [(model.id_to_piece(i), scores[i] if normal[i] else None, model.is_byte(i)) for i in ids]


_WORKER: dict[int, PieceLattice] = {}


def _encoder(shared, n: int):
    """Task function over rows with a text; the lattice lives as long as the Python worker,
    its word cache as long as the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.id_key not in _WORKER:
            _WORKER.clear()
            _WORKER[shared.id_key] = PieceLattice(shared.pieces.value)
        lattice = _WORKER[shared.id_key]
        change = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
        other = pa.struct([("score", pa.float64()), ("changes", pa.list_(change))])
        for part in slices(batches):
            parts, ends, scores, exact, others = [], [0], [], [], []
            texts = [text or "" for text in part["text"].to_pylist()]
            for text, (ids, score, rest) in zip(texts, lattice.encode_all(texts, n)):
                parts.append(ids)
                ends.append(ends[-1] + len(ids))
                scores.append(score)
                exact.append(lattice.decode(ids.tolist()) == text)
                others.append([{"score": s, "changes": [
                    {"start": a, "length": m, "ids": new} for a, m, new in changes]} for s, changes in rest])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))
            columns = {c: part[c] for c in part.schema.names if c != "text"} | {
                "piece_ids": ids, "n_pieces": pa.array(np.diff(ends).astype(np.int32)),
                "score": pa.array(scores, pa.float64()), "exact": pa.array(exact),
                "next_best": pa.array(others, pa.list_(other))}
            yield pa.RecordBatch.from_pydict(columns)
        lattice.cache.clear()
    return run


class _Shared:
    """The broadcast vocabulary and a key that tells it from others in a Python worker."""

    def __init__(self, pieces, id_key):
        self.pieces, self.id_key = pieces, id_key


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = N_BEST, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (``doc_id`` by default) and the segmentation of every text.

    ``piece_ids`` and ``score`` are the best one, ``next_best`` up to ``n_best - 1`` others,
    each as its score and the changes against the best. ``exact`` tells that decoding gives
    the text back. Null and empty texts have no pieces and the score 0. A kept column that
    has the name of an added one gives way to it.
    """
    pieces = load_pieces(model_path)
    spark = docs.sparkSession
    shared = _Shared(spark.sparkContext.broadcast(pieces), hash(tuple(pieces)))
    keep = [c for c in keep or ["doc_id"] if c not in ADDED]
    plain = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(keep)], docs["text"])
    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in plain.schema if f.name != "text")
    return plain.mapInArrow(_encoder(shared, n_best), schema + (
        "piece_ids array<int>, n_pieces int, score double, exact boolean, next_best array<struct<"
        "score: double, changes: array<struct<start: int, length: int, ids: array<int>>>>>")
    ).toDF(*keep, *ADDED)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every landed document. The model is ``model_path``, by default the
    32k-piece file in the folder that the environment variable TOKENIZER_DIR names."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_pieces(read_table(spark, data_dir, "documents"), model_path)
