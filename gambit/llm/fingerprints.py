"""Winnowed fingerprints of documents, and how alike two of them are.

A text is cut into all runs of GRAM characters. Of every WINDOW neighbouring
runs, the one with the smallest hash is kept, the rightmost of equals, with its
position. Two texts that share GRAM + WINDOW - 1 characters in a row therefore
share at least one fingerprint, wherever the passage stands.

BLANKS stand before each text, and its first run is always kept. Two texts that
begin with the same GRAM - BLANKS characters therefore share a fingerprint too,
so even the shortest texts are still like themselves after a change at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm import hashing, texts

GRAM = 5
WINDOW = 4
BLANKS = 2


def fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) kept of a text; an empty text keeps none."""
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(characters):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    values = np.concatenate([np.zeros(BLANKS, np.uint64), hashing.mix(characters + np.uint64(1))])
    grams = hashing.windows(values, min(GRAM, len(values)))
    # The first windows begin before the first run, where no hash is smaller.
    before = np.full(WINDOW - 1, np.iinfo(np.uint64).max, np.uint64)
    chosen = hashing.winnow(np.concatenate([before, grams]), WINDOW) - len(before)
    chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]
    return (grams[chosen] >> np.uint64(32)).astype(np.uint32), np.maximum(chosen - BLANKS, 0)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the distinct hashes that two fingerprints share, over the distinct hashes of both; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def _splits(docs: DataFrame, parts: int) -> list[int]:
    """Ids that cut the documents into about equal parts, in order."""
    at = [k / parts for k in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", at, 10 * parts)).first()[0] if at else None
    return sorted(set(found or []))


def fingerprint_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint each document, and a version whose last quarter comes from the next document.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored, and a null text is empty. The next document is the one with the
    next larger doc_id; after the last comes the first. Its first characters,
    as many as there are, replace the last quarter. Returns (doc_id, n_chars,
    edited_sha256, hashes, positions, edited_hashes, edited_positions,
    near_edited, near_next), with four bytes for each hash, the highest first.

    Documents are dealt into ``parts`` ranges of ids (by default the session's
    shuffle partitions) and read in order there. The first document of a range
    also goes to the end of the range before it.
    """
    spark = docs.sparkSession
    texts.bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = np.array(_splits(docs.select("doc_id"), parts), np.int64)

    def lowest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids in batches:
            part = np.searchsorted(splits, ids["doc_id"].to_numpy(), "right")
            yield ids["doc_id"].groupby(part).min().rename_axis("part").reset_index()

    firsts = docs.select("doc_id").mapInPandas(lowest, "part long, doc_id long").groupBy("part").agg(F.min("doc_id").alias("first")).orderBy("part").collect()
    before = {r["first"]: firsts[k - 1]["part"] for k, r in enumerate(firsts)}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(part=np.searchsorted(splits, batch["doc_id"].to_numpy(), "right"), ahead=False)
            yield batch
            ahead = batch[batch["doc_id"].isin(before)]
            if len(ahead):
                yield ahead.assign(part=ahead["doc_id"].map(before), ahead=True)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for part, ahead, doc_id, text in zip(batch["part"], batch["ahead"], batch["doc_id"], batch["text"]):
                marks = fingerprint(text)
                if last and last[0] == part:
                    _, old_id, old, old_marks = last
                    tail = len(old) // 4
                    edited = old[: len(old) - tail] + text[:tail]
                    new = fingerprint(edited)
                    rows.append(
                        (
                            old_id,
                            len(old),
                            hashlib.sha256(edited.encode()).hexdigest(),
                            old_marks[0].astype(">u4").tobytes(),
                            old_marks[1],
                            new[0].astype(">u4").tobytes(),
                            new[1],
                            likeness(old_marks[0], new[0]),
                            likeness(old_marks[0], marks[0]),
                        )
                    )
                last = None if ahead else (part, doc_id, text, marks)
            if rows:
                yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "n_chars", "edited_sha256", "hashes", "positions", "edited_hashes", "edited_positions", "near_edited", "near_next"]
    dealt = docs.mapInPandas(deal, "doc_id long, text string, part long, ahead boolean")
    ordered = dealt.repartitionById(len(splits) + 1, F.col("part").cast("int")).sortWithinPartitions("part", "ahead", "doc_id")
    return ordered.mapInPandas(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, hashes binary, positions array<long>, "
        "edited_hashes binary, edited_positions array<long>, near_edited double, near_next double",
    )
