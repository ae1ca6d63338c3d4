"""Opening book preparation and longest-prefix opening classification.

Games find their opening with one search of a prefix index. In sorted order, the
move texts that begin with a book line lie side by side, from the line itself up
to the first text beyond it. The index lists these points, each with the opening
that holds from there on, so the last point at or before a game's moves names
its longest book line. The search is a chain of comparisons, half as far each
time; games are neither joined nor shuffled, whatever the size of the book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.functions import book_line_moves
from gambit.session import cut_lineage
from gambit.schemas import IntegerType

LABELS = ["eco", "family", "opening", "ply"]


def book_lines(book: DataFrame) -> DataFrame:
    """Book rows with a non-empty token list; labels as stored."""
    return (
        book.where(F.col("pgn").isNotNull())
        .select("book_ord", "eco", "family", "name", book_line_moves("pgn").alias("moves"))
        .where(F.size("moves") > 0)
    )


def opening_lookup(book: DataFrame) -> DataFrame:
    """One label set per distinct token list; the highest ``book_ord`` wins, NULL labels included."""
    lines = book_lines(book).withColumn("line", F.array_join("moves", " "))
    best = lines.groupBy("line").agg(F.max(F.struct("book_ord", "eco", "family", "name", "moves")).alias("b"))
    return best.select(
        "line",
        F.col("b.moves").alias("moves"),
        F.size("b.moves").cast(IntegerType()).alias("ply"),
        F.col("b.book_ord").alias("book_ord"),
        F.col("b.eco").alias("eco"),
        F.col("b.family").alias("family"),
        F.col("b.name").alias("name"),
    )


def book_depth(book: DataFrame) -> DataFrame:
    """1 + the most tokens in any book line; 1 for an empty book."""
    return book_lines(book).agg(
        (F.coalesce(F.max(F.size("moves")), F.lit(0)) + 1).cast(IntegerType()).alias("depth")
    )


def truncate_moves(games: DataFrame, depth: int, moves: str = "moves") -> DataFrame:
    """Keep the first ``depth`` tokens; shorter lists, NULL and [] stay as they are."""
    return games.withColumn(moves, F.slice(F.col(moves), 1, depth))


def prefix_index(lookup: DataFrame) -> DataFrame:
    """One row: ``points``, two for each book line, by ``start``; and ``depth``, the most tokens in a line."""
    lines = lookup.select("line", "moves", "ply", F.struct("eco", "family", F.col("name").alias("opening"), "ply").alias("label"))
    # Beyond a line, the longest line that it begins with itself holds again.
    heads = prefix_lines(lines, "moves", F.col("ply") - 1, ["line"], "head")
    outer = heads.join(lines.select(F.col("line").alias("head"), F.col("label").alias("outer")), "head")
    outer = outer.groupBy("line").agg(F.max_by("outer", F.col("outer.ply")).alias("outer"))
    begins = F.struct(F.concat("line", F.lit(" ")).alias("start"), "label")
    ends = F.struct(F.concat("line", F.lit("!")).alias("start"), F.col("outer").alias("label"))  # "!" follows the space
    points = lines.join(outer, "line", "left").select("ply", F.explode(F.array(begins, ends)).alias("point"))
    return points.agg(F.array_sort(F.collect_list("point")).alias("points"), F.coalesce(F.max("ply"), F.lit(0)).alias("depth"))


def classify_opening(games: DataFrame, lookup: DataFrame, moves: str = "moves") -> DataFrame:
    """Add ``eco``, ``family``, ``opening`` and ``ply`` of the longest book line the moves begin with.

    ``moves`` is dropped. No match, NULL or [] moves give four NULLs. Row count
    is preserved.
    """
    index = cut_lineage(prefix_index(lookup), "opening-index")
    size, depth = index.select(F.size("points"), "depth").first()
    points = index.select("points").scalar()
    out = games.withColumn("_line", F.concat(F.array_join(F.slice(F.col(moves), 1, depth), " "), F.lit(" "))).withColumn("_at", F.lit(0))
    for step in [1 << k for k in range(size.bit_length() - 1, -1, -1)]:
        ahead = F.col("_at") + step
        out = out.withColumn("_at", F.when(F.get(points, ahead - 1)["start"] <= F.col("_line"), ahead).otherwise(F.col("_at")))
    # A filter on labels would be copied into every comparison; it stays above a generated column.
    out = out.select("*", F.explode_outer(F.array(F.get(points, F.col("_at") - 1)["label"])).alias("_label"))
    return out.select(*[c for c in games.columns if c != moves], *[F.col(f"_label.{c}").alias(c) for c in LABELS])


def prefix_lines(games: DataFrame, moves: str, most: int | Column, keep: list[str], name: str = "line") -> DataFrame:
    """One row per prefix of 1 to ``most`` tokens of each row's moves, as a space-joined line."""
    m = F.slice(F.col(moves), F.lit(1), F.greatest(F.lit(0), F.lit(most)))
    seq = F.when(F.size(m) >= 1, F.sequence(F.lit(1), F.size(m)))
    return games.select(*keep, F.explode(F.transform(seq, lambda i: F.array_join(F.slice(m, 1, i), " "))).alias(name))


def opening_tree_counts(games: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per book line, games whose moves begin with it and the distinct players among them."""
    lines = cut_lineage(lookup.select("line", "ply", "eco", "name"), "opening-lines")
    depth = lines.agg(F.coalesce(F.max("ply"), F.lit(0))).first()[0]
    passed = prefix_lines(games, "moves", depth, ["player"]).join(lines.select("line"), "line", "left_semi")
    counts = passed.groupBy("line").agg(F.count(F.lit(1)).alias("games"), F.countDistinct("player").alias("players"))
    return lines.join(counts, "line", "left").select(
        "line", "ply", "eco", "name", F.coalesce("games", F.lit(0)).alias("games"), F.coalesce("players", F.lit(0)).alias("players")
    )
