"""Remove passages that repeat across a corpus, by seeds and hashed windows of words.

Documents are joined on winnowed seeds. Every window of ``length`` words around
a shared seed is hashed, and windows with equal 64-bit hashes count as repeats.
This takes the place of extending matches word by word: words themselves are
never compared. Repeated windows that overlap merge into longer passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gambit.llm import hashing, repeats, texts

SEED_WORDS = 8
BLOCK = 4096


def _extend(length: int):
    def compare(rows: pd.DataFrame, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Hash all windows around the seed of each group and find the hashes that occur again."""
        group = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
        data, offsets = texts.byte_column(pa.array(rows["piece"], pa.binary()).cast(pa.large_binary()).view(pa.large_string()))
        starts, ends, firsts = texts.word_spans(data, offsets)
        values = texts.word_hashes(data, starts, ends)
        extended = [hashing.windows(values[a:b], length) for a, b in zip(firsts[:-1], firsts[1:])]
        sizes = np.array([len(e) for e in extended])
        keys = np.concatenate(extended) ^ hashing.mix(np.repeat(group, sizes))
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = np.split(count[which] > 1, np.cumsum(sizes)[:-1])
        yield from ((row, flags) for row, flags in enumerate(again) if flags.any())

    return compare


def _keep_words(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, bytes]:
    words = text.split()  # of bytes: at the space and at U+0009 to U+000D only
    n = len(words)
    for start, end in reversed(spans):
        del words[start:end]
    return n, b" ".join(words)


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by a run of ``length`` words that also starts anywhere else.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Returns (doc_id, n_units, spans, kept) for every document: its
    number of words, the removed word ranges [start, end), and the remaining
    words joined by one space, as UTF-8. A null text has no words. Repeats are
    judged on the input, and all copies of a passage go, the first included.
    """
    if length < SEED_WORDS:
        raise ValueError(f"length must be at least {SEED_WORDS}")
    return repeats.without_repeats(docs, repeats.WORDS, length, SEED_WORDS, _extend(length), BLOCK, _keep_words)
