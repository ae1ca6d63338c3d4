"""Clock comments of game texts: time left and time used per move, and trouble with the clock.

A game's clocks stay one array in its row until they are asked for one by one,
so no shuffle or sort is needed to compare a move with the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.functions import classify_outcome
from gambit.operators.games import own_side, owner_is_white
from gambit.sources.bronze import ROW_KEY

CLOCK = r"\[%clk (\d{1,4}:\d{2}:\d{2}(?:\.\d{1,3})?)\]"
TIME_CONTROL = r"\A(\d{1,9})(?:\+(\d{1,9}))?\z"  # seconds: base, or base and increment


def clock_times(pgn: str = "pgn") -> Column:
    """Milliseconds of every clock comment in text order. Line breaks are ignored, as wrapped text may split a clock."""
    shown = F.regexp_extract_all(F.regexp_replace(pgn, r"[\r\n]", ""), F.lit(CLOCK), 1)

    def milliseconds(clock: Column) -> Column:
        part = F.split(clock, ":")
        return part[0].cast("long") * 3_600_000 + part[1].cast("long") * 60_000 + (part[2].cast("decimal(5,3)") * 1000).cast("long")

    return F.transform(shown, milliseconds)


def _control_ms(group: int) -> Column:
    seconds = F.nullif(F.regexp_extract("time_control", TIME_CONTROL, group), F.lit(""))
    return seconds.cast("long") * 1000


def clock_columns(bronze: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """Clocks of a game with its base time and increment (NULL for an unusual time control), and the owner's colour and result."""
    base = _control_ms(1)
    return bronze.select(
        *key,
        "time_class",
        F.when(owner_is_white(), "white").otherwise("black").alias("color_played"),
        classify_outcome(own_side().getField("result")).alias("win_loss"),
        base.alias("base_ms"),
        F.when(base.isNotNull(), F.coalesce(_control_ms(2), F.lit(0))).alias("increment_ms"),
        clock_times().alias("clocks"),
    )


def _moves() -> Column:
    """(ply, color, clock_ms, spent_ms) of every clock. The clock two places before is that of the same side."""

    def move(clock: Column, i: Column) -> Column:
        before = F.coalesce(F.get("clocks", i - 2), F.col("base_ms"))
        return F.struct(
            (i + 1).alias("ply"),
            F.when(i % 2 == 0, "white").otherwise("black").alias("color"),
            clock.alias("clock_ms"),
            (before - clock + F.col("increment_ms")).alias("spent_ms"),
        )

    return F.transform("clocks", move)


def move_clocks(games: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """One row per clock of ``clock_columns``; games without clocks give none."""
    return games.select(*key, F.inline(_moves()))


def time_trouble(games: DataFrame) -> DataFrame:
    """Pace, games short of time and their results per (player, time_class), from ``clock_columns``.

    Short of time means that the owner's clock fell below a tenth of the base
    time. Games without a clock of the owner or with an unusual time control
    do not count.
    """
    own = F.filter(_moves(), lambda m: (m["color"] == F.col("color_played")) & m["spent_ms"].isNotNull())
    timed = games.select("player", "time_class", "win_loss", "base_ms", own.alias("own")).where(F.size("own") > 0)
    per_game = timed.select(
        "player",
        "time_class",
        "win_loss",
        F.size("own").alias("moves"),
        F.aggregate("own", F.lit(0).cast("long"), lambda total, m: total + m["spent_ms"]).alias("spent_ms"),
        (F.array_min(F.col("own.clock_ms")) * 10 < F.col("base_ms")).alias("trouble"),
    )
    won, lost, trouble = F.col("win_loss") == "win", F.col("win_loss") == "loss", F.col("trouble")
    return per_game.groupBy("player", "time_class").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(won).alias("wins"),
        F.count_if(lost).alias("losses"),
        F.count_if(trouble).alias("trouble_games"),
        F.count_if(trouble & won).alias("trouble_wins"),
        F.count_if(trouble & lost).alias("trouble_losses"),
        (F.sum("spent_ms") / F.sum("moves")).alias("avg_spent_ms"),
    )
