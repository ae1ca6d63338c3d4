"""Stretches of text that occur more than once, for the two substring operators.

A repeat of at least ``length`` units (words or bytes) is found in four steps:

1. every window of ``length`` units is tied to its winnowed seed;
2. seeds that occur once are dropped; equal stretches around the other seeds
   are counted, so that copies travel and are compared once;
3. different stretches around one seed are compared by the operator's method,
   large groups of them in pairs of blocks;
4. the repeated windows of each stretch go back to all places where it stands.

Whole texts are moved twice, compressed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm import blocks, hashing, seeds, texts
from gambit.session import cut_lineage


@dataclass(frozen=True)
class Unit:
    """What a text is made of: the hash of each unit, and the byte span of each."""

    values: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    spans: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = texts.word_spans(data, offsets)
    return texts.word_hashes(data, starts, ends), firsts


def _word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return texts.word_spans(data, np.array([0, len(data)]))[:2]


def _byte_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.arange(len(data) + 1)
    return at[:-1], at[1:]


WORDS = Unit(_word_values, _word_spans)
BYTES = Unit(lambda data, offsets: (hashing.byte_values(data), offsets), _byte_spans)


def _places(docs: DataFrame, unit: Unit, length: int, gram: int) -> DataFrame:
    """(doc_id, seed, stretch, start, count) for each run of windows with one seed."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, end, data, offsets in texts.blocks(batch.column("text")):
                values, bounds = unit.values(data, offsets)
                runs = [seeds.seed_runs(values[a:b], length, gram) for a, b in zip(bounds[:-1], bounds[1:])]
                found = [np.concatenate(column) for column in zip(*runs)]
                doc = np.repeat(ids[first:end], [len(r[0]) for r in runs])
                columns = [doc, found[0].view(np.int64), found[1].view(np.int64), found[2], found[3]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "seed", "stretch", "start", "count"])

    return docs.mapInArrow(find, "doc_id long, seed long, stretch long, start long, count long")


def _packed(docs: DataFrame) -> DataFrame:
    """(doc_id, packed): texts compressed for the way through a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packer = zstandard.ZstdCompressor(level=1)
            data, offsets = texts.byte_column(batch.column("text"))
            packed = [packer.compress(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return docs.mapInArrow(pack, "doc_id long, packed binary")


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)


def _cut_pieces(wanted: DataFrame, packed: DataFrame, unit: Unit, length: int) -> DataFrame:
    """(group, member, group_size, copies, piece): the text of each wanted stretch."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["group", "member", "group_size", "copies", "piece"]
        for batch in batches:
            rows, size = [], 0
            for text, places in zip(batch["packed"], batch["places"]):
                data = _unpack(text)
                starts, ends = unit.spans(data)
                for p in places:
                    piece = data[starts[p["start"]] : ends[p["start"] + p["count"] + length - 2]].tobytes()
                    rows.append((p["seed"], p["stretch"], p["group_size"], p["copies"], piece))
                    size += len(piece)
                    if size > texts.BLOCK_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "stretch", "group_size", "copies", "start", "count")).alias("places"))
    return by_doc.join(packed, "doc_id").select("packed", "places").mapInPandas(
        cut, "group long, member long, group_size long, copies long, piece binary"
    )


def runs_of(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


Compare = Callable[[pd.DataFrame, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def repeated_spans(docs: DataFrame, packed: DataFrame, unit: Unit, length: int, gram: int, compare: Compare, block: int) -> DataFrame:
    """(doc_id, spans): unit ranges [first, last] covered by windows that occur elsewhere too.

    ``compare`` gets rows with ``piece`` and the bounds of their groups, and
    yields (row, flags): which windows of a piece another piece has as well.
    """
    places = cut_lineage(_places(docs, unit, length, gram), "places")
    # Written first, so that Spark can split a seed that stands in very many places when it joins.
    often = cut_lineage(places.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed"), "shared-seeds")
    shared = cut_lineage(places.join(often, "seed"), "shared-places")
    distinct = shared.groupBy("seed", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "count")).alias("at")
    )
    distinct = cut_lineage(distinct.select("seed", "stretch", "copies", "at.*"), "stretches")
    sizes = distinct.groupBy("seed").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    pieces = _cut_pieces(distinct.join(sizes, "seed"), packed, unit, length)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in blocks.whole_groups(batches):
            member = rows["member"].to_numpy()
            found = [(member[row], first, last) for row, flags in compare(rows, bounds) for first, last in runs_of(flags)]
            yield pd.DataFrame(found, columns=["stretch", "first", "last"]).astype("int64")

    # A stretch with copies is repeated as a whole, whatever the comparison with others says.
    some = blocks.together(blocks.spread(pieces, block)).mapInPandas(find, "stretch long, first long, last long")
    whole = distinct.where("copies > 1").select("stretch", F.lit(0).cast("long").alias("first"), (F.col("count") - 1).alias("last"))
    spans = (
        shared.select("doc_id", "stretch", "start")
        .join(some.union(whole), "stretch")
        .select("doc_id", F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + length - 1).alias("last")).alias("span"))
    )
    return spans.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))


def merged(spans: list | np.ndarray | None) -> list[tuple[int, int]]:
    """Overlapping and touching [first, last] ranges joined, as [start, end) in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in (spans if spans is not None else [])):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last + 1))
        else:
            out.append((first, last + 1))
    return out


def without_repeats(docs: DataFrame, unit: Unit, length: int, gram: int, compare: Compare, block: int, keep: Callable[[bytes, list[tuple[int, int]]], tuple[int, bytes]]) -> DataFrame:
    """(doc_id, n_units, spans, kept) for every document; ``keep`` cuts the spans out of a text."""
    texts.bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    packed = _packed(docs)
    spans = repeated_spans(docs, packed, unit, length, gram, compare, block)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first : first + 1000]
                cut = [merged(s) for s in part["spans"]]
                left = [keep(_unpack(text).tobytes(), c) for text, c in zip(part["packed"], cut)]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_units": [n for n, _ in left],
                        "spans": [[{"start": a, "end": b} for a, b in c] for c in cut],
                        "kept": [k for _, k in left],
                    }
                )

    return packed.join(spans, "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_units long, spans array<struct<start: long, end: long>>, kept binary"
    )
