"""Per-game columns from the archive owner's side, beside the columns that identify a Bronze row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.functions import (
    classify_outcome,
    duration_seconds,
    eco_tag,
    epoch_to_timestamp,
    pgn_end,
    pgn_moves,
    pgn_start,
)
from gambit.functions.outcome import KNOWN_CODES
from gambit.sources.bronze import ROW_KEY


def owner_is_white(owner="player") -> Column:
    """White when white's name equals the owner exactly; anything else is Black."""
    owner_col = F.col(owner) if isinstance(owner, str) else owner
    return F.coalesce(F.col("white.username") == owner_col, F.lit(False))


def own_side(owner="player") -> Column:
    return F.when(owner_is_white(owner), F.col("white")).otherwise(F.col("black"))


def other_side(owner="player") -> Column:
    return F.when(owner_is_white(owner), F.col("black")).otherwise(F.col("white"))


def player_perspective(bronze: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """Owner's colour, own rating, opponent rating and own result code per Bronze row."""
    return bronze.select(
        *key,
        F.when(owner_is_white(), "white").otherwise("black").alias("color_played"),
        own_side().getField("rating").alias("user_rating"),
        other_side().getField("rating").alias("opponent_rating"),
        own_side().getField("result").alias("victory_method"),
    )


def owner_names(bronze: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """How the owner's name is spelt in each game, NULL if neither side has it, and whether a different spelling of White's hides the owner."""
    white, black, owner = F.col("white.username"), F.col("black.username"), F.col("player")

    def alike(name: Column) -> Column:
        return F.lower(name) == F.lower(owner)

    exact = F.coalesce(white == owner, F.lit(False)) | F.coalesce(black == owner, F.lit(False))
    shown = F.when(exact, owner).when(alike(white), white).when(alike(black), black)
    return bronze.select(*key, shown.alias("shown_name"), F.coalesce(~exact & alike(white), F.lit(False)).alias("hidden"))


def owner_spellings(names: DataFrame) -> DataFrame:
    """Games per owner and spelling, and those that ``player_perspective`` reads from the wrong side, from ``owner_names``."""
    return names.groupBy("player", "shown_name").agg(F.count(F.lit(1)).alias("games"), F.count_if("hidden").alias("_hidden")).select(
        "player", "shown_name", "games", F.when(F.col("shown_name").isNotNull(), F.col("_hidden")).alias("wrong_side")
    )


def with_outcome(bronze: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """Row id, own result code and its outcome."""
    code = own_side().getField("result")
    return bronze.select(*key, code.alias("victory_method"), classify_outcome(code).alias("win_loss"))


def normalize_games(bronze: DataFrame, key: list[str] = ROW_KEY, most_moves: int | None = None) -> DataFrame:
    """Owner's-view game record with outcome, times and moves (all or the first ``most_moves``), before opening labels.

    One row per Bronze row; nothing is filtered or de-duplicated.
    """
    code = own_side().getField("result")
    with_times = bronze.select(
        *key,
        F.col("uuid").alias("game_id"),
        F.when(owner_is_white(), "white").otherwise("black").alias("color_played"),
        own_side().getField("rating").alias("user_rating"),
        other_side().getField("rating").alias("opponent_rating"),
        classify_outcome(code).alias("win_loss"),
        code.alias("victory_method"),
        pgn_start("pgn").alias("date"),
        pgn_end("pgn").alias("_end"),
        "time_class",
        "rules",
        pgn_moves("pgn", most_moves).alias("moves"),
    )
    return with_times.select(
        *key,
        "game_id",
        "color_played",
        "user_rating",
        "opponent_rating",
        "win_loss",
        "victory_method",
        "date",
        F.year("date").alias("year"),
        duration_seconds("date", "_end").alias("duration"),
        "time_class",
        "rules",
        "moves",
    )


def pgn_times(bronze: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    return bronze.select(*key, pgn_start("pgn").alias("start"), pgn_end("pgn").alias("end"))


def game_duration_year(bronze: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    t = pgn_times(bronze, key)
    return t.select(*key, duration_seconds("start", "end").alias("duration"), F.year("start").alias("year"))


def moves_of(bronze: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    return bronze.select(*key, pgn_moves("pgn").alias("moves"))


def eco_tags(bronze: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    return bronze.select(*key, eco_tag("pgn").alias("eco_tag"))


def end_time_utc(bronze: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    return bronze.select(*key, epoch_to_timestamp("end_time").alias("end_ts"))


def quality_flags(bronze: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """Eight never-NULL data-problem flags per Bronze row; no row is dropped."""
    code = own_side().getField("result")
    moves = pgn_moves("pgn")
    start = pgn_start("pgn")
    dur = duration_seconds(start, pgn_end("pgn"))

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    present = (F.col("white.username") == F.col("player")) | (F.col("black.username") == F.col("player"))
    return bronze.select(
        *key,
        "uuid",
        flag(F.col("pgn").isNull() | (F.col("pgn") == "")).alias("pgn_missing"),
        flag(F.size(moves) == 0).alias("no_moves"),
        flag(start.isNull()).alias("start_missing"),
        flag(dur < 0).alias("negative_duration"),
        (~flag(present)).alias("player_absent"),
        (~flag(code.isin(*KNOWN_CODES))).alias("unknown_result"),
        (~flag(F.col("rules") == "chess")).alias("variant"),
        epoch_to_timestamp("end_time").isNull().alias("bad_end_time"),
    )
