"""Compare the members of groups of any size in tasks of bounded size.

A group larger than ``size`` is cut into blocks, and each pair of its blocks is
compared on its own, so a group that holds a third of all rows is spread over
many tasks and no pair of rows ever becomes a row of a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_KEYS = ["group", "block_a", "block_b"]


def block_pairs(members: DataFrame, size: int) -> DataFrame:
    """One row for each pair of blocks that a member takes part in, with the columns of PAIR_KEYS and ``block``.

    ``members`` has ``group`` and ``member``, each pair of them once, and may
    have more columns. Groups of one member are left out: nothing can be
    compared in them.
    """
    counts = members.groupBy("group").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return spread(members.join(counts, "group"), size)


def spread(members: DataFrame, size: int) -> DataFrame:
    """As ``block_pairs``, for members that come with the ``group_size`` of their group."""
    blocks = F.ceil(F.col("group_size") / size)
    rest = [c for c in members.columns if c not in ("group", "group_size")]
    return (
        members.withColumn("block", F.pmod(F.xxhash64("member"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("group", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"), "block", *rest)
    )


def together(rows: DataFrame) -> DataFrame:
    """Bring the rows of each pair of blocks into one partition, next to each other."""
    return rows.repartition(*PAIR_KEYS).sortWithinPartitions(*PAIR_KEYS)


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches so that no pair of blocks is cut: (rows, bounds of its groups)."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = pd.concat([*rest, batch], ignore_index=True) if rest else batch
        bounds = _bounds(rows)
        cut = bounds[-2]
        if cut:
            yield rows.iloc[:cut], bounds[:-1]
        rest = [rows.iloc[cut:]]
    if rest:
        rows = rest[0].reset_index(drop=True)
        yield rows, _bounds(rows)


def _bounds(rows: pd.DataFrame) -> np.ndarray:
    new = np.ones(len(rows) + 1, bool)
    keys = [rows[k].to_numpy() for k in PAIR_KEYS]
    new[1:-1] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def index_pairs(rows: pd.DataFrame, bounds: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs to compare, about ``limit`` at a time; a group is never cut between two yields."""
    across = (rows["block_a"].to_numpy() != rows["block_b"].to_numpy())
    block = rows["block"].to_numpy()
    ends = np.repeat(bounds[1:], np.diff(bounds))
    after = ends - np.arange(len(rows)) - 1
    total = np.concatenate([[0], np.cumsum(after)])
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(total[bounds], total[bounds[first]] + limit, "right")) - 1)
        lo, hi = bounds[first], bounds[last]
        count = after[lo:hi]
        a = np.repeat(np.arange(lo, hi), count)
        b = a + 1 + np.arange(len(a)) - np.repeat(total[lo:hi] - total[lo], count)
        keep = ~across[a] | (block[a] != block[b])
        yield a[keep], b[keep]
        first = last


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of n positions over the links (a, b)."""
    label = np.arange(n)
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (above := label[label])).any():
            label = above
    return label
