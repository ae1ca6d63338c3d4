"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot k takes the point frac(k * golden ratio), and
the source whose share of [0, 1) holds that point. Such points fall evenly at
every scale, so any long enough part of the mix has the wanted weights. The
slots of a source are ranked, and the r-th takes the r-th block of the
source's shuffled text. All blocks hold ``SLOT_WORDS`` words, but for the last of
a source, which ends at its target.

Only built-in functions run here. Ranks and running sums go over chunks: each
chunk is summed in its own task and begins where the ones before it end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.session import cut_lineage

SLOT_WORDS = 128
WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = 0.6180339887498949
_GOLDEN_OF_2_20 = (_GOLDEN * 2**20) % 1.0
_CHUNK = 1 << 14
_CELLS = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """(source, source_size, target): words that the mix takes of each source.

    ``sizes`` has one row per source. Sources in code point order, null last,
    take ``weights`` in turn. They share ``total`` times all words; a target
    stops at ``most`` times the source's size, and the excess is shared out by
    weight among the others until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = cut_lineage(
        sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")).alias("weight")),
        "source-weights",
    )
    words = weighted.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * float(most)
    level = 0.0
    while words:
        full = F.col("weight") * level >= cap
        taken, free = weighted.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        higher = (total * words - taken) / free if free else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return weighted.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def _running(rows: DataFrame, keys: list[str], chunk: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same keys before this one."""
    sums = rows.groupBy(*keys, chunk).agg(F.sum(value).alias("chunk_sum"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select(*keys, chunk, F.coalesce(F.sum("chunk_sum").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(base, [*keys, chunk])
        .withColumn(name, F.col("base") + F.col("inside"))
        .drop("base", "inside")
    )


def _schedule(targets: DataFrame) -> DataFrame:
    """(slot, source_no, block): which source each slot of the mix takes, and which of its blocks."""
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = int(words // SLOT_WORDS) + 1
    share = F.col("target") / F.lit(words or 1.0)
    upto = F.sum(share).over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    shares = targets.where("target > 0").select("source_no", (upto - share).alias("low"), upto.alias("high"))
    cells = shares.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1))))
    )
    high, low = F.floor(F.col("slot") / 2**20), F.col("slot") % 2**20
    point = (high * _GOLDEN_OF_2_20) % 1.0 + (low * _GOLDEN) % 1.0
    points = targets.sparkSession.range(slots).withColumnRenamed("id", "slot").withColumn("point", point % 1.0)
    hit = (
        points.withColumn("cell", F.floor(F.col("point") * _CELLS))
        .join(cells, "cell")
        .where("point >= low and point < high")
        .select("slot", "source_no")
    )
    hit = hit.withColumn("chunk", F.floor(F.col("slot") / _CHUNK))
    ranked = cut_lineage(_running(hit, ["source_no"], "chunk", ["slot"], F.lit(1), "block").select("slot", "source_no", "block"), "slots")
    # Points come a few slots short of a share or beyond it. Missing slots follow after all others.
    needed = F.ceil(F.round("target") / SLOT_WORDS)
    have = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("have"))
    wanted = targets.select("source_no", needed.alias("needed")).join(have, "source_no", "left").withColumn("have", F.coalesce("have", F.lit(0)))
    late = wanted.where("have < needed").select("source_no", F.explode(F.sequence("have", F.col("needed") - 1)).alias("block"))
    late = late.select((F.lit(slots) + F.col("block") * 2**20 + F.col("source_no")).alias("slot"), "source_no", "block")
    return ranked.join(wanted, "source_no").where("block < needed").select("slot", "source_no", "block").unionByName(late)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents: (documents, parts).

    ``docs`` has ``doc_id`` (unique, not null), ``text`` and ``source``; other
    columns are ignored. ``documents`` has (doc_id, size, source_size, target)
    for every document. ``parts`` has (slot, doc_id, first, words): in slot
    order, which words of which document the mix takes. A source that is taken
    more than once starts again with its first block, and no word is taken more
    than ``most`` times, rounded up. Reruns give the same mix.
    """
    sized = cut_lineage(docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, most)
    targets = cut_lineage(
        targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long")), "targets"
    )
    schedule = cut_lineage(_schedule(targets), "schedule")
    documents = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select("doc_id", "size", "source_size", "target", "source_no")
    shuffled = documents.where("size > 0 and target > 0").withColumn("place", F.xxhash64("doc_id"))
    shuffled = shuffled.withColumn("chunk", F.shiftrightunsigned("place", 64 - 12))
    placed = _running(shuffled, ["source_no"], "chunk", ["place", "doc_id"], F.col("size"), "start")
    # Each turn through the source lays its documents end to end once more.
    turns = placed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1)))
    turns = turns.withColumn("start", F.col("start") + F.col("turn") * F.col("source_size"))
    end = F.least(F.col("start") + F.col("size"), F.round("target").cast("long"))
    turns = turns.withColumn("end", end).where("start < end")
    cut = turns.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / SLOT_WORDS), F.floor((F.col("end") - 1) / SLOT_WORDS))))
    first = F.greatest("start", F.col("block") * SLOT_WORDS)
    last = F.least("end", (F.col("block") + 1) * SLOT_WORDS)
    cut = cut.select("source_no", "block", "doc_id", (first - F.col("start")).alias("first"), (last - first).alias("words")).where("words > 0")
    parts = cut.join(schedule, ["source_no", "block"]).select("slot", "doc_id", "first", "words")
    return documents.select("doc_id", "size", "source_size", "target"), parts
