"""Encode texts into SentencePiece pieces with their n best segmentations, and decode them.

The pieces that fit a text form a lattice. A forward Viterbi pass gives the best
score of every beginning; a search from the end back to the start then uses
these scores as exact estimates of what is left, so it finds complete
segmentations in order of score.

A text is cut first where no piece of the model joins two neighbouring bytes,
such as before the space of a new word. Each distinct part of a block of texts is
segmented once, and the best segmentations of a text follow from those of its parts.
"""

from __future__ import annotations

import gc
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gambit.llm import hashing, texts

SPACE = "▁"
LONG_WORD = 40
_STEP, _SPREAD, _TABLE_BITS = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15), 20
#: Bytes of a character by its first byte; 0 for bytes that begin none.
_WIDTH = np.repeat(np.array([1, 0, 2, 3, 4], np.int64), [128, 64, 32, 16, 16])

Edge = tuple[int, int, float, tuple[int, ...]]


def _code(piece: bytes) -> int:
    """The number by which ``Pieces.segment_equal`` finds a piece."""
    code = 0
    for byte in piece:
        code = (code * int(_STEP) + byte + 1) % (1 << 64)
    return code


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * _SPREAD) >> np.uint64(64 - _TABLE_BITS)


@dataclass
class Pieces:
    """The pieces of a model file."""

    path: str
    n_best: int

    def __post_init__(self) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=self.path)
        size = model.vocab_size()
        self.text = [b""] * size
        self.byte_id: dict[int, int] = {}
        # The pieces as a tree of characters; where a piece ends, "" has its score and id.
        self.steps: dict = {}
        self.joined = np.zeros((256, 256), bool)  # bytes that follow each other in some piece
        scored: list[tuple[int, float, int]] = []
        for k in range(size):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[3:-1], 16)
                self.byte_id[value], self.text[k] = k, bytes([value])
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                self.text[k] = piece.replace(SPACE, " ").encode()
                raw = np.frombuffer(self.text[k], np.uint8)
                self.joined[raw[:-1], raw[1:]] = True
                node = self.steps
                for character in piece:
                    node = node.setdefault(character, {})
                node[""] = (model.get_score(k), (k,))
                scored.append((_code(self.text[k]), model.get_score(k), k))
        if len(self.byte_id) < 256:
            raise ValueError(f"{self.path}: the model has no pieces for single bytes")
        # The same pieces in order of their codes, and which upper bits of codes occur at all.
        codes, scores, ids = zip(*sorted(scored))
        self.codes, self.scores, self.ids = np.array(codes, np.uint64), np.array(scores, np.float64), np.array(ids, np.int32)
        self.occurs = np.zeros(1 << _TABLE_BITS, bool)
        self.occurs[_slots(self.codes)] = True
        self.longest = max(map(len, self.text))
        # Bytes stand in only for characters without a piece of their own.
        self.byte_score = -2.0 * size
        # The tree stays for the life of the process; the collector need not walk it again and again.
        gc.freeze()

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where parts of the texts begin that no piece joins with what is before them."""
        start = np.ones(len(data), bool)
        start[1:] = ~self.joined[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)
        start[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(start)

    def _lattice(self, word: str) -> tuple[list[float], list[Edge], list[Edge | None]]:
        """(best, edges, into): best score of each beginning, all edges in order of start, and the best edge into each end."""
        n = len(word)
        best = [0.0] + [-np.inf] * n
        into: list[Edge | None] = [None] * (n + 1)
        edges = []
        for start in range(n):
            base, node, end = best[start], self.steps, start
            for character in word[start:] if start else word:
                node = node.get(character)
                if node is None:
                    break
                end += 1
                found = node.get("")
                if found:
                    edge = (start, end, found[0], found[1])
                    edges.append(edge)
                    if base + found[0] > best[end]:
                        best[end], into[end] = base + found[0], edge
            if "" not in self.steps.get(word[start], ()):
                ids = tuple([self.byte_id[b] for b in word[start].replace(SPACE, " ").encode()])
                edge = (start, start + 1, self.byte_score * len(ids), ids)
                edges.append(edge)
                if base + edge[2] > best[start + 1]:
                    best[start + 1], into[start + 1] = base + edge[2], edge
        return best, edges, into

    def segment(self, word: str) -> tuple[float, tuple[int, ...], float]:
        """(score, ids, loss): the best segmentation, and how much worse the second best is."""
        best, edges, into = self._lattice(word)
        n = len(word)
        if len(edges) == 1:
            return best[n], edges[0][3], np.inf
        left = [-np.inf] * n + [0.0]  # best score from each position to the end
        path, at = [], n
        while at:
            path.append(into[at])
            at = into[at][0]
        path.reverse()
        # Any other segmentation has an edge that is not on the best path.
        second = -np.inf
        if self.n_best > 1:
            on_path = {(edge[0], edge[1]) for edge in path}
            for start, end, score, _ in reversed(edges):
                rest = score + left[end]
                if rest > left[start]:
                    left[start] = rest
                if best[start] + rest > second and (start, end) not in on_path:
                    second = best[start] + rest
        return best[n], tuple([k for edge in path for k in edge[3]]), best[n] - second

    def n_bests(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The n best (score, ids) of a word, best first."""
        best, edges, _ = self._lattice(word)
        n = len(word)
        ending: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(n + 1)]
        for start, end, score, ids in edges:
            ending[end].append((start, score, ids))
        found: list[tuple[float, tuple[int, ...]]] = []
        # (minus the best possible total, ids from here to the end, position, score from here to the end)
        open_ = [(-best[n], (), n, 0.0)]
        visits = [0] * (n + 1)
        while open_ and len(found) < self.n_best:
            total, tail, at, behind = heapq.heappop(open_)
            visits[at] += 1
            if at == 0:
                found.append((-total, tail))
            elif visits[at] <= self.n_best:  # the n best paths pass a position in at most n ways
                for start, score, ids in ending[at]:
                    heapq.heappush(open_, (-(best[start] + score + behind), ids + tail, start, score + behind))
        return found

    def segment_equal(self, letters: np.ndarray) -> list[tuple[float, tuple[int, ...], float] | None]:
        """``segment`` for many words of n bytes at once, given as an array of n rows with a word in each column.

        None for words with a character that has no piece of its own.
        """
        n, count = letters.shape
        word = np.arange(count)
        score = np.full((n, n + 1, count), -np.inf)  # of the piece from a start to an end
        piece = np.full((n, n + 1, count), -1, np.int32)
        values = letters.astype(np.uint64) + np.uint64(1)
        codes = np.zeros((n + 1, count), np.uint64)
        for size in range(1, min(n, self.longest) + 1):
            codes = codes[: n - size + 1] * _STEP + values[size - 1 :]
            start, of = np.nonzero(self.occurs[_slots(codes)])
            wanted = codes[start, of]
            at = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
            hit = self.codes[at] == wanted
            start, of, at = start[hit], of[hit], at[hit]
            score[start, start + size, of] = self.scores[at]
            piece[start, start + size, of] = self.ids[at]
        width = _WIDTH[letters]
        start, of = np.nonzero(width)
        whole = np.ones(count, bool)
        whole[of[piece[start, start + width[start, of], of] < 0]] = False

        best = np.full((n + 1, count), -np.inf)
        best[0] = 0
        came = np.zeros((n + 1, count), np.int64)
        for end in range(1, n + 1):
            total = best[:end] + score[:end, end]
            came[end] = total.argmax(axis=0)
            best[end] = total[came[end], word]
        if self.n_best > 1:
            left = np.full((n + 1, count), -np.inf)  # best score from each position to the end
            left[n] = 0
            for start in range(n - 1, -1, -1):
                left[start] = (score[start, start + 1 :] + left[start + 1 :]).max(axis=0)
            score += best[:n, None]
            score += left[None]
        at = np.full(count, n)
        path = []
        while at.any():
            before = came[at, word]
            path.append(piece[before, at, word])
            score[before, at, word] = -np.inf  # any other segmentation has an edge that is not on the best path
            at = before
        loss = np.full(count, np.inf)
        if self.n_best > 1:
            np.subtract(best[n], score.max(axis=(0, 1)), out=loss, where=whole)
        ids = np.stack(path[::-1], axis=1)
        ends = np.cumsum((ids >= 0).sum(axis=1)).tolist()
        flat = ids[ids >= 0].tolist()
        return [
            (total, tuple(flat[a:b]), lost) if fits else None
            for total, a, b, lost, fits in zip(best[n].tolist(), [0, *ends], ends, loss.tolist(), whole.tolist())
        ]

    def segment_all(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, opens: np.ndarray, word) -> list[tuple[float, tuple[int, ...], float]]:
        """Segment distinct words, those of equal length together.

        Word k is the ``sizes[k]`` bytes from ``starts[k]`` on, the first of
        which stands for a space where ``opens[k]`` is true; ``word(k)`` is its text.
        """
        out: list = [None] * len(sizes)
        order = np.argsort(sizes, kind="stable")
        size, first = np.unique(sizes[order], return_index=True)
        for n, group in zip(size.tolist(), np.split(order, first[1:])):
            step = max(1, 200_000 // (n * n)) if n <= LONG_WORD else len(group)
            for part in (group[k : k + step] for k in range(0, len(group), step)):
                found = [None] * len(part)
                if n <= LONG_WORD:
                    letters = data[np.maximum(starts[part] + np.arange(n)[:, None], 0)]
                    letters[0, opens[part]] = 32
                    found = self.segment_equal(letters)
                for k, got in zip(part.tolist(), found):
                    out[k] = got or self.segment(word(k))
        return out


@lru_cache(maxsize=2)
def _pieces(name: str, n_best: int) -> Pieces:
    return Pieces(SparkFiles.get(name), n_best)


def _alternatives(words: list[list[tuple[float, tuple[int, ...]]]], at: np.ndarray, score: float, n_best: int) -> list[dict]:
    """The next best segmentations of a text, as the pieces they replace in the best one.

    ``words`` has the n best segmentations of the n - 1 words whose second best
    costs least; the next best ones of the text change no other word.
    """
    choices = []
    for picks in product(*(range(len(w)) for w in words)):
        if any(picks):
            choices.append((sum(w[0][0] - w[p][0] for w, p in zip(words, picks)), picks))
    out = []
    for lost, picks in heapq.nsmallest(n_best - 1, choices):
        changes = [{"at": int(a), "old": len(w[0][1]), "ids": list(w[p][1])} for a, w, p in zip(at, words, picks) if p]
        out.append({"score": score - lost, "changes": changes})
    return out


_ENCODED = pa.schema(
    [
        ("ids", pa.list_(pa.int32())),
        ("score", pa.float64()),
        ("next_best", pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("old", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))),
    ]
)
ENCODED = "ids array<int>, score double, next_best array<struct<score: double, changes: array<struct<at: int, old: int, ids: array<int>>>>>"


def encode_texts(column: pa.Array, pieces: Pieces) -> Iterator[pa.RecordBatch]:
    """(ids, score, next_best) of each text, a block of rows at a time."""
    for first, end, data, offsets in texts.blocks(column, 1 << 19):
        starts = pieces.starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        bounds = np.searchsorted(starts, offsets)
        # The first word of a text takes the space that SentencePiece puts before it.
        opens = np.zeros(len(starts), bool)
        opens[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        keys = hashing.mix(hashing.stretches(hashing.byte_values(data), starts, ends) + opens.astype(np.uint64))
        _, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        raw = data.tobytes()

        def word(k: int) -> str:
            at = sample[k]
            return (SPACE if opens[at] else "") + raw[starts[at] : ends[at]].decode().replace(" ", SPACE)

        begin = starts[sample] - opens[sample]
        known = pieces.segment_all(data, begin, ends[sample] - begin, opens[sample], word)
        gain, best, loss = zip(*known) if known else ((), (), ())
        size = np.array([len(b) for b in best], np.int64)
        flat = np.array([k for b in best for k in b], np.int32)
        at = np.cumsum(size) - size
        gain, loss = np.array(gain, np.float64), np.array(loss, np.float64)
        lengths = size[which]
        begins = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        ids = flat[np.arange(begins[-1]) - np.repeat(begins[:-1] - at[which], lengths)]
        scores, others = [], []
        for a, b in zip(bounds[:-1], bounds[1:]):
            scores.append(float(gain[which[a:b]].sum()))
            lost = loss[which[a:b]]
            few = np.argpartition(lost, pieces.n_best - 2)[: pieces.n_best - 1] if 1 < pieces.n_best <= b - a else np.arange(b - a)
            few = np.sort(few[np.isfinite(lost[few])]) if pieces.n_best > 1 else few[:0]
            again = [pieces.n_bests(word(which[a + k])) for k in few]
            others.append(_alternatives(again, begins[a + few] - begins[a], scores[-1], pieces.n_best))
        lists = pa.ListArray.from_arrays(pa.array(begins[bounds], pa.int32()), pa.array(ids))
        yield pa.RecordBatch.from_arrays([lists, pa.array(scores, pa.float64()), pa.array(others, _ENCODED.field("next_best").type)], schema=_ENCODED)


def _share(docs: DataFrame, model_path: str) -> str:
    """Send the model file to all executors; its name there."""
    docs.sparkSession.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rpartition("/")[2]


def _extend(docs: DataFrame, schema: str, convert) -> DataFrame:
    """Add columns that ``convert`` makes of whole Arrow batches, in place of columns of these names."""
    texts.bound_batches(docs.sparkSession)
    added = docs.sparkSession.createDataFrame([], schema).schema
    docs = docs.drop(*added.names)
    names = [*docs.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for new in convert(batch):
                yield pa.RecordBatch.from_arrays([*batch.slice(at, new.num_rows).columns, *new.columns], names)
                at += new.num_rows
        _pieces.cache_clear()  # the process may live on for other tasks, which need the memory

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added.fields]))


def encode(docs: DataFrame, model_path: str, n_best: int = 3) -> DataFrame:
    """All columns of ``docs``, with ``ids``, ``score`` and ``next_best`` of ``text``.

    ``ids`` is the segmentation with the highest sum of piece scores. Each of
    up to ``n_best`` - 1 entries of ``next_best``, in order of score, says which
    pieces of ``ids`` it replaces: ``old`` pieces from ``at`` on, by its own. A
    null or empty text has no pieces and the score 0. Columns of these names
    are replaced.
    """
    name = _share(docs, model_path)
    return _extend(docs, ENCODED, lambda batch: encode_texts(batch.column("text"), _pieces(name, n_best)))


def decode_ids(column: pa.Array, pieces: Pieces) -> pa.RecordBatch:
    """(decoded) of each list of ids."""
    out = []
    for ids in column:
        joined = b"".join([pieces.text[k] for k in ids.values.to_numpy(zero_copy_only=False).tolist()]) if ids.is_valid else b""
        out.append((joined[1:] if joined[:1] == b" " else joined).decode("utf-8", "replace"))
    return pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["decoded"])


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """All columns of ``encoded``, with the text of its column ``ids`` as ``decoded``; null ids give an empty text."""
    name = _share(encoded, model_path)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first in range(0, batch.num_rows, 500):
            yield decode_ids(batch.column("ids").slice(first, 500), _pieces(name, 1))

    return _extend(encoded, "decoded string", convert)
