"""Rolling 64-bit hashes and winnowing over numpy arrays.

A hash depends on the hashed content alone, never on its place in the array,
so equal stretches of different documents hash alike on every executor.
"""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)
_KEYS = np.random.Generator(np.random.PCG64(20240501)).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the step and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, _UNSTEP)):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for every byte."""
    return _KEYS[data]


def stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair of positions."""
    power, inverse = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def windows(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values; empty when there are fewer."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * inverse[:n])


_PIECE = 1 << 22


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash in every window of ``width`` hashes, the rightmost of equals.

    Hashes are compared by their upper 40 bits. Windows are taken in pieces, so
    the length of the input is not limited.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = np.uint64(24)
    out = np.empty(n, np.int64)
    for at in range(0, n, _PIECE):
        part = hashes[at : at + _PIECE + width - 1]
        m = len(part)
        place = np.arange(m, dtype=np.uint64)
        keys = ((part >> low) << low) | (np.uint64((1 << 24) - 1) - place)
        padded = np.full(-(-m // width) * width, np.iinfo(np.uint64).max, np.uint64)
        padded[:m] = keys
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        k = m - width + 1
        best = np.minimum(behind[:k], ahead[width - 1 : width - 1 + k])
        out[at : at + k] = at + ((1 << 24) - 1) - (best & np.uint64((1 << 24) - 1)).astype(np.int64)
    return out
