"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. One scan turns each text into its set of word shingles, and the set into a
   key (equal sets have equal keys), band hashes and a sketch of 128 bytes.
   Documents with equal sets are represented by the one with the smallest id.
2. Documents that share a band hash are candidates. Their sketches are compared
   a batch at a time; a pair is dropped as soon as the posterior probability
   that it is similar enough falls below the chosen miss probability.
3. What is left connects documents into candidate clusters. Inside each cluster
   the remaining pairs are verified on the full shingle sets, best first, and
   pairs that are connected already need no check.
4. Verified links join documents into components.

Groups of any size are compared in pairs of blocks, so no task holds more than
two blocks of a group, and only spanning links leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm import blocks, hashing, texts
from gambit.operators.graph import component_stars
from gambit.session import cut_lineage

HASHES = 128
BATCH = 32
_RNG = np.random.Generator(np.random.PCG64(7))
_FACTOR = _RNG.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _RNG.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``words`` lower-cased words.

    A text with fewer words has one shingle, the whole sequence; a null text or
    one without words has none.
    """
    for _, _, data, offsets in texts.blocks(column):
        starts, ends, firsts = texts.word_spans(data, offsets)
        values = texts.word_hashes(data, starts, ends, lower=True)
        runs = hashing.windows(values, words)
        for first, end in zip(firsts[:-1], firsts[1:]):
            if end - first >= words:
                yield np.unique(runs[first : end - words + 1])
            elif end > first:
                yield hashing.stretches(values[first:end], np.array([0]), np.array([end - first]))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each hash function over a set."""
    out = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for at in range(0, len(values), 512):
        np.minimum(out, (values[at : at + 512] * _FACTOR + _SHIFT).min(axis=0), out=out)
    return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` consecutive minima of each signature."""
    bands = HASHES // rows
    parts = hashing.mix(signatures[:, : bands * rows].astype(np.uint64) + (np.arange(bands * rows, dtype=np.uint64) << np.uint64(32)))
    return hashing.mix(parts.reshape(len(signatures), bands, rows).sum(axis=2, dtype=np.uint64)).view(np.int64)


def document_sketches(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, sketch); documents without words have no bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, minima = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                minima.append(signature(shingles))
            if not sizes:
                continue
            minima = np.stack(minima)
            bands = band_keys(minima, rows)
            sketches = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
            filled = np.array(sizes) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array([b if f else [] for b, f in zip(bands, filled)], pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"],
            )

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def fewest_matches(similarity: float, miss: float) -> list[int]:
    """Fewest equal sketch bytes after each batch that keep a pair in the running.

    With a flat prior over similarities, the posterior after m matches in n
    bytes gives the probability that the pair reaches ``similarity``; below
    ``miss`` the pair is dropped.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    match = grid + (1 - grid) / 256  # different minima share a byte once in 256
    fewest = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            weight = m * np.log(match) + (n - m) * np.log1p(-match)
            weight = np.exp(weight - weight.max())
            if weight[grid >= similarity].sum() >= miss * weight.sum():
                break
        fewest.append(m)
    return fewest


def surviving_pairs(sketch: np.ndarray, a: np.ndarray, b: np.ndarray, fewest: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that no batch of comparisons rules out, with their number of equal bytes."""
    same = np.zeros(len(a), np.int64)
    for k, least in enumerate(fewest):
        part = slice(k * BATCH, (k + 1) * BATCH)
        same = same + np.count_nonzero(sketch[a, part] == sketch[b, part], axis=1)
        keep = same >= least
        a, b, same = a[keep], b[keep], same[keep]
    return a, b, same


def _sketch_matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, HASHES)


def candidate_links(sketches: DataFrame, fewest: list[int], block: int) -> DataFrame:
    """(src, dst): links that span every set of documents connected by surviving candidate pairs."""
    buckets = sketches.select(F.explode("bands").alias("group"), F.col("doc_id").alias("member"))
    rows = blocks.block_pairs(buckets, block).join(sketches.select(F.col("doc_id").alias("member"), "sketch"), "member")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in blocks.whole_groups(batches):
            sketch, member = _sketch_matrix(rows["sketch"]), rows["member"].to_numpy()
            for a, b in blocks.index_pairs(rows, bounds):
                a, b, _ = surviving_pairs(sketch, a, b, fewest)
                label = blocks.components(len(member), a, b)
                leaf = np.flatnonzero(label != np.arange(len(label)))
                yield pd.DataFrame({"src": member[label[leaf]], "dst": member[leaf]})

    return blocks.together(rows).mapInPandas(link, "src long, dst long")


def verified_links(docs: DataFrame, sketches: DataFrame, clusters: DataFrame, words: int, percent: int, fewest: list[int], block: int) -> DataFrame:
    """(src, dst): links confirmed on full shingle sets that span each component of a cluster."""
    rows = (
        blocks.block_pairs(clusters, block)
        .join(sketches.select(F.col("doc_id").alias("member"), "sketch"), "member")
        .join(docs.select(F.col("doc_id").cast("long").alias("member"), "text"), "member")
    )

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in blocks.whole_groups(batches):
            sketch, member = _sketch_matrix(rows["sketch"]), rows["member"].to_numpy()
            for first, end in zip(bounds[:-1], bounds[1:]):
                part = rows.iloc[first:end]
                sets = list(shingle_sets(pa.array(part["text"], pa.large_string()), words))
                sizes = np.array([len(s) for s in sets])
                root = list(range(end - first))

                def find(x: int) -> int:
                    while root[x] != x:
                        root[x] = root[root[x]]
                        x = root[x]
                    return x

                found = []
                for a, b in blocks.index_pairs(part, np.array([0, end - first])):
                    near = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
                    a, b, same = surviving_pairs(sketch[first:end], a[near], b[near], fewest)
                    for k in np.argsort(-same, kind="stable"):
                        x, y = int(a[k]), int(b[k])
                        if find(x) == find(y):
                            continue
                        shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                        if 100 * shared >= percent * (sizes[x] + sizes[y] - shared):
                            root[find(x)] = find(y)
                            found.append((member[first + x], member[first + y]))
                if found:
                    yield pd.DataFrame(found, columns=["src", "dst"])

    return blocks.together(rows).mapInPandas(verify, "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, rows: int = 5, miss: float = 1e-6, block: int = 256) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union, directly or over others.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Returns per document (doc_id, n_shingles, component_id, kept):
    component_id is the smallest doc_id reachable over links, and that document
    is kept. Documents without words, null texts included, are linked with
    nothing. With the defaults a pair at the threshold is missed with a
    probability below 1 in 10,000; no found pair is below the threshold.
    """
    sketches = cut_lineage(document_sketches(docs, words, rows), "sketches")
    first = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    firsts = cut_lineage(sketches.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), "distinct-sets")
    fewest = fewest_matches(percent / 100, miss)
    stars = component_stars(candidate_links(firsts, fewest, block))
    centres = stars.select("component", F.col("component").alias("member")).distinct()
    clusters = stars.select("component", "member").union(centres).withColumnRenamed("component", "group")
    joined = component_stars(verified_links(docs, firsts, clusters, words, percent, fewest, block))
    linked = first.join(joined.withColumnRenamed("member", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(linked, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )
