"""Remove long byte strings that repeat across a corpus, with suffix arrays.

Text that may repeat is dealt into shards by its seeds. Each shard's suffix
array is built by Larsson-Sadakane refinement: suffixes are sorted by their
first bytes, then only groups that are still tied are sorted again by the rank
of what follows, at twice the depth each time. Kasai's method gives the common
prefixes of neighbours. Groups too large for one shard are cut into blocks, and
their suffix arrays are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gambit.llm import hashing, repeats

SEED_BYTES = 64
BLOCK = 4096
SHARD_BYTES = 1 << 19


def _packed_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data) + 1, np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(out)]
    return out


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, rank) of all suffixes of a byte array; a suffix sorts before its extensions."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth = 7
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(depth, np.uint64)])
    keys = np.zeros(n, np.uint64)
    for k in range(depth):
        keys = (keys << np.uint64(9)) | padded[k : k + n]
    order = np.argsort(keys)
    keys = keys[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(first[:-1], np.arange(n), 0))
    tied = np.flatnonzero(~(first[:-1] & first[1:]))
    while len(tied):
        suffix = order[tied]
        keys = rank[suffix] * (n + 1) + rank[np.minimum(suffix + depth, n)] + 1
        by = np.argsort(keys)
        keys, suffix = keys[by], suffix[by]
        order[tied] = suffix
        first = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix] = np.maximum.accumulate(np.where(first[:-1], tied, 0))
        tied = tied[~(first[:-1] & first[1:])]
        depth *= 2
    return order, rank[:n]


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix shares with the one before it in order.

    From one position to the next the shared prefix loses one byte at most.
    The pieces that begin at ``starts`` are walked side by side.
    """
    n = len(data)
    packed = _packed_bytes(data)
    shared = np.zeros(n, np.int64)
    sizes = np.diff(np.append(starts, n))
    by_size = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by_size], sizes[by_size]
    have = np.zeros(len(starts), np.int64)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        live = int(np.searchsorted(-sizes, -step, "left"))
        here = starts[:live] + step
        before = order[rank[here] - 1]  # the first suffix in order is set right below
        room = np.minimum(n - np.maximum(here, before), most)
        have = np.minimum(np.maximum(have[:live] - 1, 0), room)
        grow = np.flatnonzero(have < room)
        while len(grow):
            at = have[grow]
            differ = packed[here[grow] + at] ^ packed[before[grow] + at]
            equal = np.full(len(grow), 8)
            some = differ != 0
            equal[some] = 7 - (np.log2(differ[some].astype(np.float64) * (1 + 1e-15)).astype(np.int64) // 8)
            have[grow] = np.minimum(at + equal, room[grow])
            grow = grow[~some & (have[grow] < room[grow])]
        shared[here] = have
    shared[order[:1]] = 0
    return shared


def _shard_repeats(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """Per piece, which of its windows stand in the shard more than once."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes) - sizes
    order, rank = suffix_array(data)
    shared = common_prefixes(data, order, rank, starts, length)
    fits = np.arange(len(data)) + length <= np.repeat(starts + sizes, sizes)
    family = np.cumsum(shared[order] < length)
    members = np.bincount(family, weights=fits[order])
    again = np.zeros(len(data), bool)
    again[order] = members[family] > 1
    return [again[a : a + n - length + 1] for a, n in zip(starts, sizes)]


def _window_hashes(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the hash of every window, piece after piece."""
    hashes = [hashing.windows(hashing.byte_values(np.frombuffer(p, np.uint8)), length) for p in pieces]
    return np.concatenate(hashes), np.cumsum([0, *(len(h) for h in hashes)])


def _merge_repeats(left: list[bytes], right: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(piece, flags): windows that two blocks share, found by binary search of each in the other.

    The windows stand for the suffixes that begin with them; they are kept in
    order of a 64-bit hash, so that one step compares one number, not a string.
    """
    sides = [_window_hashes(pieces, length) for pieces in (left, right)]
    for k, (hashes, bounds) in enumerate(sides):
        other = np.sort(sides[1 - k][0])
        at = np.searchsorted(other, hashes)
        hit = other[np.minimum(at, len(other) - 1)] == hashes
        for p in np.unique(np.searchsorted(bounds, np.flatnonzero(hit), "right") - 1):
            yield k * len(left) + int(p), hit[bounds[p] : bounds[p + 1]]


def _group_repeats(pieces: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(piece, flags) for one group: shards of bounded size are sorted on their own, then merged in pairs."""
    ends = np.cumsum([len(p) for p in pieces])
    cuts = np.flatnonzero(np.diff(ends // SHARD_BYTES)) + 1
    bounds = [0, *cuts.tolist(), len(pieces)]
    shards = [(a, pieces[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    for k, (first, shard) in enumerate(shards):
        for row, flags in enumerate(_shard_repeats(shard, length)):
            yield first + row, flags
        for after, other in shards[k + 1 :]:
            for row, flags in _merge_repeats(shard, other, length):
                yield (first + row if row < len(shard) else after + row - len(shard)), flags


def _suffix_arrays(length: int):
    def compare(rows: pd.DataFrame, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Sort whole groups together in shards, and merge the blocks of large groups."""
        pieces = rows["piece"].tolist()
        block, one = rows["block"].to_numpy(), (rows["block_a"] == rows["block_b"]).to_numpy()
        shard: list[int] = []
        size = 0

        def sort(shard: list[int]) -> Iterator[tuple[int, np.ndarray]]:
            return ((k, f) for k, f in zip(shard, _shard_repeats([pieces[k] for k in shard], length)) if f.any())

        for first, end in zip(bounds[:-1], bounds[1:]):
            if one[first]:
                more = sum(len(p) for p in pieces[first:end])
                if more > SHARD_BYTES:
                    yield from ((first + k, f) for k, f in _group_repeats(pieces[first:end], length) if f.any())
                    continue
                if shard and size + more > SHARD_BYTES:
                    yield from sort(shard)
                    shard, size = [], 0
                shard.extend(range(first, end))
                size += more
            else:
                sides = [[k for k in range(first, end) if (block[k] == block[first]) == same] for same in (True, False)]
                if sides[1]:
                    both = sides[0] + sides[1]
                    for k, flags in _merge_repeats([pieces[k] for k in sides[0]], [pieces[k] for k in sides[1]], length):
                        yield both[k], flags
        if shard:
            yield from sort(shard)

    return compare


def _keep_bytes(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, bytes]:
    view, at, left = memoryview(text), 0, []
    for start, end in spans:
        left.append(view[at:start])
        at = end
    return len(text), b"".join([*left, view[at:]])


def _keep_characters(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, bytes]:
    whole = []
    for start, end in spans:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        whole.append((start, end))
    return _keep_bytes(text, whole)


def remove_repeated_bytes(docs: DataFrame, length: int = 400, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``, taken as UTF-8;
    other columns are ignored. Returns (doc_id, n_units, spans, kept) for every
    document: its number of bytes, the removed ranges [start, end), and the
    remaining bytes. A null text is empty. Matches never cross documents, are
    judged on the input, and all copies go, the first included. With
    ``whole_characters`` the ends of a range leave split characters in ``kept``
    whole.
    """
    if length < SEED_BYTES:
        raise ValueError(f"length must be at least {SEED_BYTES}")
    keep = _keep_characters if whole_characters else _keep_bytes
    return repeats.without_repeats(docs, repeats.BYTES, length, SEED_BYTES, _suffix_arrays(length), BLOCK, keep)
