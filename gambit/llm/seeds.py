"""Winnowed seeds: places where a long repeat can be noticed from a short hash.

Every window of ``length`` values has one seed, the winnowed ``gram`` of it.
Equal windows have equal seeds at the same place, so two windows can only be
equal if their seeds are, and only seeds found twice need a closer look.
"""

from __future__ import annotations

import numpy as np

from gambit.llm import hashing


def seed_runs(values: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(seed, stretch, start, count) for each run of windows that share one seed.

    The run's windows start at start ... start + count - 1; ``stretch`` hashes
    all the values that they cover. Empty when there are fewer values than
    ``length``.
    """
    if len(values) < length:
        none = np.zeros(0, np.uint64)
        return none, none, np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = hashing.windows(values, gram)
    chosen = hashing.winnow(grams, length - gram + 1)
    start = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    count = np.diff(np.append(start, len(chosen)))
    return grams[chosen[start]], hashing.stretches(values, start, start + count + length - 1), start, count
