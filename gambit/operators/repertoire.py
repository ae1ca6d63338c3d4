"""How players' openings pay off, and how their choice of openings changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.operators.sequences import UNBOUNDED, _chunk_order, _prepare, month_chunk


def rating_change_by_opening(silver: DataFrame) -> DataFrame:
    """Games and rating gained per (username, time_class, opening).

    A game's change is its rating minus that of the game before it in the same
    time class, whatever its opening. Games are ordered month by month; a small
    table of months and openings then links each month to the one before.
    """
    rated = silver.where(F.col("date").isNotNull() & F.col("user_rating").isNotNull())
    df, gkeys, keys = _prepare(rated.select("username", "time_class", "date", "game_id", "user_rating", "opening"), ["username", "time_class"], month_chunk())
    order = Window.partitionBy(*keys).orderBy("date", F.asc_nulls_first("game_id"), "user_rating", F.asc_nulls_first("opening"))
    rating = F.col("user_rating").cast("long")
    ordered = df.withColumn("_place", F.row_number().over(order)).withColumn("_change", rating - F.lag(rating).over(order))
    months = ordered.groupBy("username", "time_class", *keys, "opening").agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("_change"), F.lit(0)).alias("_inside"),
        F.min("_place").alias("_first"),
        F.min_by(rating, "_place").alias("_first_rating"),
        F.max("_place").alias("_last"),
        F.max_by(rating, "_place").alias("_last_rating"),
    )
    closing = F.max_by("_last_rating", "_last").over(Window.partitionBy(*keys))
    before = F.lag("_closing").over(Window.partitionBy(*gkeys).orderBy(*_chunk_order(True), "_first"))
    linked = months.withColumn("_closing", closing).withColumn("_before", before)
    change = F.col("_inside") + F.when(F.col("_first") == 1, F.coalesce(F.col("_first_rating") - F.col("_before"), F.lit(0))).otherwise(0)
    return linked.groupBy("username", "time_class", "opening").agg(F.sum("games").alias("games"), F.sum(change).alias("rating_change"))


def opening_repertoire_drift(silver: DataFrame, k: int = 5) -> DataFrame:
    """Shares of a player's ``k`` most played openings of a year and of their year before it, and how they changed.

    Every opening's count goes to its own year and to the player's next one,
    where the two meet in one aggregation.
    """
    counts = silver.where(F.col("year").isNotNull()).groupBy("username", "year", "opening").agg(F.count(F.lit(1)).alias("games"))
    in_year = Window.partitionBy("username", "year")
    years = Window.partitionBy("username").orderBy("year")
    shares = counts.select(
        "*",
        (F.col("games") / F.sum("games").over(in_year) * 100).alias("share"),
        (F.row_number().over(in_year.orderBy(F.desc("games"), F.asc_nulls_first("opening"))) <= k).alias("top"),
        F.max("year").over(years.rangeBetween(UNBOUNDED, -1)).alias("prev_year"),
        F.min("year").over(years.rangeBetween(1, Window.unboundedFollowing)).alias("next_year"),
    )
    none = F.lit(None).cast("double")
    now = shares.select("username", "year", "opening", "games", "share", none.alias("prev_share"), "top", "prev_year")
    later = shares.where(F.col("next_year").isNotNull()).select(
        "username", F.col("next_year").alias("year"), "opening", F.lit(0).cast("long").alias("games"), none.alias("share"), F.col("share").alias("prev_share"), "top", F.col("year").alias("prev_year")
    )
    met = now.unionByName(later).groupBy("username", "year", "opening").agg(
        F.sum("games").alias("games"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("share_pct"),
        F.max("prev_year").alias("prev_year"),
        F.max("prev_share").alias("prev_share"),
        F.bool_or("top").alias("top"),
    )
    prev = F.when(F.col("prev_year").isNotNull(), F.coalesce("prev_share", F.lit(0.0)))
    return met.where("top").select(
        "username", "year", "opening", "games", "share_pct", "prev_year", prev.alias("prev_share_pct"), (F.col("share_pct") - prev).alias("share_change")
    )
