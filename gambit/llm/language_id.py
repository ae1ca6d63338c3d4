"""Identify the language of texts: first its family, then the language within it.

Texts are compared by their hashed letter sequences. One linear support vector
machine for each two families picks the family; one for each two languages of
that family picks the language. Closely related languages are so told apart by
machines that were trained on nothing else.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm import texts

FEATURES = 1 << 13
UNKNOWN = "und"
#: Families of languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}

_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language, language)


_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of unit length: root counts of hashed sequences of three and four bytes, over whole texts.

    Letters stay; what lies between them counts as one space.
    """
    for first, end, data, offsets in texts.blocks(column, 1 << 19):
        letter = _IS_LETTER[data]
        keep = letter | np.concatenate([[True], letter[:-1]])
        at = np.concatenate([[0], np.cumsum(keep)])[offsets]
        data = np.where(letter, data, 32)[keep].astype(np.uint32)
        data = np.concatenate([data, np.full(3, 32, np.uint32)])
        three = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16)
        four = three | data[3:] << np.uint32(24)
        slot = [(g * np.uint32(m)) >> np.uint32(19) for g, m in ((three, 0x9E3779B1), (four, 0x85EBCA77))]
        for lo in range(0, end - first, 256):
            counts = np.zeros((min(256, end - first - lo), FEATURES), np.float32)
            for row in range(len(counts)):
                a, b = at[lo + row], at[lo + row + 1]
                for grams, size in zip(slot, (3, 4)):
                    counts[row] += np.bincount(grams[a : max(a + 1, b - size + 1)] if b > a else grams[:0], minlength=FEATURES)
            np.sqrt(counts, out=counts)
            yield counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def train_svm(one: np.ndarray, other: np.ndarray, cost: float = 10.0, steps: int = 300) -> np.ndarray:
    """Weights of a linear machine that scores rows of ``one`` above zero and rows of ``other`` below.

    Squared hinge loss, accelerated gradient descent. All is kept in the rows' own precision, and no row is copied.
    """
    sides = [(rows, sign, np.float32(0.5 * cost / len(rows))) for rows, sign in ((one, 1), (other, -1))]
    v = np.ones(one.shape[1], one.dtype)
    for _ in range(20):
        v = sum(share * ((rows @ v) @ rows) for rows, _, share in sides)
        size = np.linalg.norm(v)
        v /= size
    rate = np.float32(1 / (1e-3 + 2.2 * size))
    w = ahead = np.zeros_like(v)
    for k in range(steps):
        pull = sum(2 * sign * share * (np.maximum(0, 1 - sign * (rows @ ahead)) @ rows) for rows, sign, share in sides)
        new = ahead - rate * (np.float32(1e-3) * ahead - pull)
        ahead = new + np.float32(k / (k + 3)) * (new - w)
        w = new
    return w


def _duels(x: np.ndarray, label: np.ndarray) -> tuple[list[str], list[tuple[int, int]], np.ndarray]:
    """(classes, pairs, weights): one machine for each two classes. Rows of one class lie together."""
    classes, first = np.unique(label.astype(str), return_index=True)
    ends = {int(a): int(b) for a, b in zip(sorted(first), [*sorted(first)[1:], len(x)])}
    rows = [x[a : ends[int(a)]] for a in first]
    pairs = list(combinations(range(len(classes)), 2))
    weights = np.zeros((len(pairs), x.shape[1]), x.dtype)
    for k, (a, b) in enumerate(pairs):
        weights[k] = train_svm(rows[a], rows[b])
    return classes.tolist(), pairs, weights


def _decide(x: np.ndarray, duels: tuple) -> tuple[np.ndarray, np.ndarray]:
    """(class, share): the class that wins its duels most clearly, and its mean share of them."""
    classes, pairs, weights = duels
    if len(classes) == 1:
        return np.zeros(len(x), np.int64), np.ones(len(x))
    chance = 1 / (1 + np.exp(np.clip(-4 * (x @ weights.T), -50, 50)))
    share = np.zeros((len(x), len(classes)))
    for k, (a, b) in enumerate(pairs):
        share[:, a] += chance[:, k]
        share[:, b] += 1 - chance[:, k]
    best = share.argmax(axis=1)
    return best, share[np.arange(len(x)), best] / (len(classes) - 1)


class LanguageModel:
    """A machine for each two families, and for each two languages of a family.

    Rows of features come sorted by family and language.
    """

    def __init__(self, x: np.ndarray, language: list[str]) -> None:
        family, language = np.array([family_of(code) for code in language]), np.array(language)
        self.families = _duels(x, family)
        self.languages = []
        for name in self.families[0]:
            rows = np.flatnonzero(family == name)
            self.languages.append(_duels(x[rows[0] : rows[-1] + 1], language[rows]))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(language, score from 0 to 1) of each row of features."""
        family, sure = _decide(x, self.families)
        language, score = np.empty(len(x), object), np.empty(len(x))
        for k, duels in enumerate(self.languages):
            rows = np.flatnonzero(family == k)
            best, share = _decide(x[rows], duels)
            language[rows], score[rows] = np.array(duels[0], object)[best], sure[rows] * share
        return language, score


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the pickled model that the languages and features of all batches teach; none without rows."""
    found = [row for batch in batches for row in zip(batch.column("lang").to_pylist(), batch.column("features").to_pylist())]
    if found:
        # Equal languages lie together, and equal samples in one order, so that reruns learn the same.
        found.sort(key=lambda row: (family_of(row[0]), *row))
        x = np.empty((len(found), FEATURES), np.float32)
        for place, (_, row) in enumerate(found):
            x[place] = np.frombuffer(row, np.float32)
        model = LanguageModel(x, [language for language, _ in found])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


def fit_languages(docs: DataFrame, per_language: int = 300) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` documents of each language.

    They are those with the smallest hashes of ``doc_id``, so reruns learn the
    same. Documents without text, letters or language teach nothing; None if no
    document is left. One task trains on this sample, and only the model comes
    back to the driver.
    """
    texts.bound_batches(docs.sparkSession)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ranked = known.select("doc_id", F.expr("row_number() over (partition by lang order by xxhash64(doc_id), doc_id)").alias("place"))
    chosen = ranked.where(F.col("place") <= per_language).select("doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for block in features(batch.column("text")) for row in block]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "features"])

    sample = known.join(F.broadcast(chosen), "doc_id").select("lang", F.lower("text").alias("text"))
    measured = sample.mapInArrow(measure, "lang string, features binary")
    found = measured.repartition(1).mapInArrow(_train, "model binary").first()
    return pickle.loads(found["model"]) if found else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs``, with ``lang_pred`` and ``score`` (0 to 1) from ``text`` alone.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if there is no model. Columns of these two names are replaced.
    """
    texts.bound_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> pa.Array:
        if broadcast.value is None or not len(column):
            language, score = [UNKNOWN] * len(column), np.zeros(len(column))
        else:
            found = [broadcast.value.predict(x) for x in features(column)]
            language, score = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    # Declared so that a filter on the language does not make Spark predict a second time.
    once = F.arrow_udf(predict, "lang string, score double").asNondeterministic()
    found = once(F.lower(F.coalesce("text", F.lit(""))))
    letters: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("lang_pred", found)
        .withColumn("score", F.when(letters, F.col("lang_pred.score")).otherwise(0.0))
        .withColumn("lang_pred", F.when(letters, F.col("lang_pred.lang")).otherwise(UNKNOWN))
    )
