"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Normalised vectors are projected on random directions and the projections cut
into cells. Vectors in the same cell for all directions of a table are
candidates; every pair of candidates is checked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm import blocks, hashing
from gambit.operators.graph import component_stars
from gambit.session import cut_lineage

BLOCK = 1024


@lru_cache(maxsize=8)
def _projections(size: int, tables: int, directions: int, width: float) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.Generator(np.random.PCG64(size))
    return rng.standard_normal((size, tables * directions)), rng.uniform(0, width, tables * directions)


def _cells(vectors: np.ndarray, label: np.ndarray, tables: int, directions: int, width: float) -> np.ndarray:
    """One 64-bit key per vector and table; vectors of other labels or lengths get other keys."""
    size = vectors.shape[1]
    along, shift = _projections(size, tables, directions, width)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = np.floor((unit @ along + shift) / width).astype(np.int64).view(np.uint64)
    parts = hashing.mix(cells + hashing.mix(np.arange(tables * directions, dtype=np.uint64)))
    keys = parts.reshape(len(vectors), tables, directions).sum(axis=2, dtype=np.uint64)
    return hashing.mix(keys + hashing.mix(label.astype(np.int64).view(np.uint64) + np.uint64(size << 40))[:, None]).view(np.int64)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, tables: int = 40, directions: int = 10, width: float = 1.2
) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``cosine``, directly or over others.

    ``vectors`` has ``vec_id`` (unique, not null), ``embedding`` and ``label``;
    other columns are ignored. Returns per vector (vec_id, n_links,
    component_id, kept): the number of other vectors linked directly, the
    smallest vec_id reachable over links, and whether it is this one. Vectors
    that are null, zero or hold a null or non-finite component, and those
    without a label, are linked with nothing; so are vectors of different
    lengths. With the defaults a pair at cosine 0.98 is missed with a
    probability below 1 in 10,000; found pairs are exact.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"))
    good = vectors.where(usable)
    distinct = cut_lineage(
        good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )

    def hash_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["embedding"].map(len)):
                keys = _cells(_matrix(part["embedding"]), part["label"].to_numpy(), tables, directions, width)
                yield pd.DataFrame(
                    {
                        "group": keys.ravel(),
                        "member": np.repeat(part["first_id"].to_numpy(), tables),
                        "table": np.tile(np.arange(tables), len(part)),
                    }
                )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in blocks.whole_groups(batches):
            member, copies, label = (rows[c].to_numpy() for c in ("member", "copies", "label"))
            table, block, across = rows["table"].to_numpy(), rows["block"].to_numpy(), (rows["block_a"] != rows["block_b"]).to_numpy()
            for first, end in zip(bounds[:-1], bounds[1:]):
                if end - first < 2:
                    continue
                x = _matrix(rows["embedding"].iloc[first:end])
                norm = np.sqrt((x * x).sum(axis=1))
                a, b = np.nonzero(np.triu(x @ x.T >= (cosine - 1e-9) * np.outer(norm, norm), 1))
                exact = (x[a] * x[b]).sum(axis=1) / (norm[a] * norm[b]) >= cosine
                if across[first]:
                    exact &= block[first + a] != block[first + b]
                a, b = a[exact], b[exact]
                if not len(a):
                    continue
                keys = _cells(x, label[first:end], tables, directions, width)
                # A pair counts in the first table that brings it together.
                earlier = slice(0, table[first])
                new = ~(keys[a, earlier] == keys[b, earlier]).any(axis=1)
                a, b = a[new], b[new]
                links = np.bincount(a, copies[first + b], end - first) + np.bincount(b, copies[first + a], end - first)
                root = blocks.components(end - first, a, b)
                some = np.flatnonzero(links)
                yield pd.DataFrame(
                    {"member": member[first + some], "links": links[some].astype(np.int64), "root": member[first + root[some]]}
                )

    buckets = distinct.mapInPandas(hash_all, "group long, member long, table long")
    rows = blocks.block_pairs(buckets, BLOCK).join(distinct.withColumnRenamed("first_id", "member"), "member")
    found = cut_lineage(blocks.together(rows).mapInPandas(compare, "member long, links long, root long"), "vector-links")
    counts = found.groupBy("member").agg(F.sum("links").alias("links"))
    stars = component_stars(found.select(F.col("root").alias("src"), F.col("member").alias("dst")))
    linked = (
        distinct.withColumnRenamed("first_id", "member")
        .join(counts, "member", "left")
        .join(stars, "member", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "member").alias("component_id"),
        )
    )
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        good.join(linked, ["label", "embedding"]).select("vec_id", "n_links", "component_id").union(alone)
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
