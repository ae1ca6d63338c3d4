"""Load a warehouse from landed games: one fact row per real game, with player, opening and date dimensions.

A load replaces the tables as a whole, so that loading again adds no game twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions import pgn_moves, pgn_start
from gambit.functions.outcome import DRAW_CODES
from gambit.operators.openings import classify_opening, opening_lookup
from gambit.plans.curation import CLASSIFY_OPENING_SQL, CURRENT_BRONZE_SQL, START_SQL
from gambit.plans.silver import book_from_tables
from gambit.session import scratch_dir
from gambit.sources.bronze import ROW_KEY, derive_current
from gambit.sources.sinks import write_parquet
from gambit.sources.tables import read_table

OPENING = ["eco", "family", "opening"]


def _winner():
    white, black = F.col("white.result"), F.col("black.result")
    white_won, black_won = F.coalesce(white == "win", F.lit(False)), F.coalesce(black == "win", F.lit(False))
    drawn = white.isin(*DRAW_CODES) & black.isin(*DRAW_CODES)
    return F.when(white_won & ~black_won, "white").when(black_won & ~white_won, "black").when(drawn, "draw").otherwise("other")


def game_facts(raw: DataFrame, book: DataFrame) -> DataFrame:
    """One row per game: the first of the archive rows that share its id. Rows without an id are games of their own."""

    def columns(rows: DataFrame, key: list[str]) -> DataFrame:
        games = rows.select(
            *key,
            F.col("uuid").alias("game_id"),
            F.col("white.username").alias("white"),
            F.col("black.username").alias("black"),
            F.col("white.rating").alias("white_rating"),
            F.col("black.rating").alias("black_rating"),
            _winner().alias("winner"),
            pgn_start("pgn").alias("start"),
            "time_class",
            "rules",
            pgn_moves("pgn").alias("moves"),
        )
        return classify_opening(games, opening_lookup(book)).drop("ply")

    filed = derive_current(raw, columns)
    own_key = [F.when(F.col("game_id").isNull(), F.col(c)).alias(f"_{c}") for c in ROW_KEY]
    first = F.min_by(F.struct(*filed.columns), F.struct(*ROW_KEY)).alias("game")
    return filed.groupBy("game_id", *own_key).agg(first).select("game.*")


def dimensions(facts: DataFrame, book: DataFrame) -> dict[str, DataFrame]:
    """Players and dates of the facts, and all openings of the book, each member once."""
    handles = facts.select(F.explode(F.array("player", "white", "black")).alias("player"), F.col("player").alias("owner"))
    days = facts.select(F.to_date("start").alias("day")).where(F.col("day").isNotNull()).distinct()
    openings = opening_lookup(book).select("eco", "family", F.col("name").alias("opening")).distinct()
    return {
        "players": handles.where(F.col("player").isNotNull()).groupBy("player").agg(F.bool_or(F.col("player") == F.col("owner")).alias("has_archive")),
        "openings": openings.where(F.coalesce(*OPENING).isNotNull()),
        "dates": days.select("day", F.year("day").alias("year"), F.month("day").alias("month"), F.weekday("day").alias("weekday")),
    }


def check_references(facts: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Raise ValueError if a fact names a player, opening or date that its dimension lacks."""
    labels = facts.select(*OPENING).where(F.coalesce(*OPENING).isNotNull()).distinct().alias("f")
    known = dims["openings"].alias("d")
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"d.{c}")) for c in OPENING]
    named = facts.select(F.explode(F.array("player", "white", "black")).alias("player")).where(F.col("player").isNotNull())
    dated = facts.select(F.to_date("start").alias("day")).where(F.col("day").isNotNull())
    missing = {
        "players": named.join(dims["players"], "player", "left_anti"),
        "openings": labels.join(known, same, "left_anti"),
        "dates": dated.join(dims["dates"], "day", "left_anti"),
    }
    for name, rows in missing.items():
        if not rows.isEmpty():
            raise ValueError(f"facts refer to {name} that the dimension lacks, such as {rows.first()}")


def load_warehouse(spark: SparkSession, raw: DataFrame, book: DataFrame, out_dir: str) -> DataFrame:
    """Write ``games``, ``players``, ``openings`` and ``dates`` to ``out_dir``; returns the games as written."""

    def written(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    facts = written(game_facts(raw, book), "games")
    check_references(facts, {name: written(df, name) for name, df in dimensions(facts, book).items()})
    return facts


def warehouse_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the warehouse from all landed games and the opening book."""
    return load_warehouse(spark, read_table(spark, tables_dir, "raw_games"), book_from_tables(spark, tables_dir), out_dir or scratch_dir(spark, "warehouse"))


# Reference SQL (DuckDB dialect) for the table of games; tests compare the load with it.
WAREHOUSE_GAMES_SQL = f"""
WITH b AS ({CURRENT_BRONZE_SQL}), lab AS ({CLASSIFY_OPENING_SQL}),
d AS (SELECT ['agreed', 'repetition', 'stalemate', 'insufficient', '50move'] AS codes)
SELECT b.player, b.archive_year, b.archive_month, b.file_pos, b.uuid AS game_id, white.username AS white, black.username AS black,
  white.rating AS white_rating, black.rating AS black_rating,
  CASE WHEN white.result = 'win' AND black.result IS DISTINCT FROM 'win' THEN 'white'
    WHEN black.result = 'win' AND white.result IS DISTINCT FROM 'win' THEN 'black'
    WHEN list_contains(codes, white.result) AND list_contains(codes, black.result) THEN 'draw' ELSE 'other' END AS winner,
  {START_SQL} AS start, time_class, rules, eco, family, opening
FROM b JOIN lab USING (player, archive_year, archive_month, file_pos), d
QUALIFY b.uuid IS NULL OR row_number() OVER (PARTITION BY b.uuid ORDER BY b.player, b.archive_year, b.archive_month, b.file_pos) = 1
"""
