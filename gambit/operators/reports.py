"""Gold reports and other per-group aggregates over Silver.

All of them are hash aggregates with map-side partial aggregation, so a
player holding a large share of the games adds work to many tasks, not one.
Per-group top-k uses ``row_number() <= k``, which Spark plans as a partial
group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions import score_pct, win_pct
from gambit.functions.outcome import DRAW_CODES
from gambit.schemas import IntegerType

SUMMARY_KEYS = ["username", "win_loss", "eco", "family", "opening", "time_class"]
def newest_first() -> list:
    return [F.col("date").desc_nulls_last(), F.col("game_id").desc_nulls_last()]


def count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def outcome_counts(prefix: str = "") -> list:
    wl = F.col("win_loss")
    return [
        count_if(wl == "win").alias(f"{prefix}wins"),
        count_if(wl == "loss").alias(f"{prefix}losses"),
        count_if(wl == "draw").alias(f"{prefix}draws"),
    ]


def games_summary(silver: DataFrame) -> DataFrame:
    """Games per player, outcome, opening labels and time class; NULLs form groups."""
    return silver.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("game_count"))


def summary_order() -> list:
    """Report order: time_class, win_loss, game_count descending, then the labels ascending."""
    return [
        F.col("time_class").desc(),
        F.col("win_loss").desc(),
        F.col("game_count").desc(),
        F.col("eco").asc(),
        F.col("family").asc(),
        F.col("opening").asc(),
    ]


def filter_time_classes(silver: DataFrame, time_classes=None) -> DataFrame:
    """Keep rows whose time class equals a listed value exactly; None or [] keeps all."""
    if not time_classes:
        return silver
    return silver.where(F.col("time_class").isin(*time_classes))


def player_kpis(silver: DataFrame, last_n: int = 20) -> DataFrame:
    """Per (username, time_class): current rating, change over the last N games, results overall and recent.

    Overall counts are one partial aggregate. The recent set is the top ``last_n``
    rows per group newest first, which Spark keeps with a partial group limit
    before shuffling, so the largest group never travels whole.
    """
    wl = F.col("win_loss")
    overall = silver.groupBy("username", "time_class").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(wl == "win").alias("win_count"),
        count_if(wl == "loss").alias("loss_count"),
        count_if(wl == "draw").alias("draw_count"),
    )
    return kpis_from(overall, silver, last_n)


def kpis_from(overall: DataFrame, games: DataFrame, last_n: int) -> DataFrame:
    """KPIs from counts over all games, and from games among which are each group's ``last_n`` newest."""
    if last_n < 1:
        raise ValueError("last_n must be at least 1")
    g = ["username", "time_class"]
    wl = F.col("win_loss")
    rn = F.row_number().over(Window.partitionBy(*g).orderBy(*newest_first()))
    recent = (
        games.select(*g, "user_rating", "win_loss", "date", "game_id", rn.alias("rn"))
        .where(F.col("rn") <= last_n)
        .groupBy(*g)
        .agg(
            F.min_by("user_rating", "rn").alias("current_rating"),
            F.max_by("user_rating", "rn").alias("_baseline"),
            F.count(F.lit(1)).alias("_n_recent"),
            count_if(wl == "win").alias("win_count_last_n"),
            count_if(wl == "loss").alias("loss_count_last_n"),
            count_if(wl == "draw").alias("draw_count_last_n"),
        )
        .withColumnRenamed("username", "_u")
        .withColumnRenamed("time_class", "_tc")
    )
    joined = overall.join(
        recent,
        (overall["username"] == recent["_u"]) & overall["time_class"].eqNullSafe(recent["_tc"]),
        "inner",
    )
    return joined.select(
        "username",
        "time_class",
        F.col("current_rating").cast(IntegerType()),
        (F.col("current_rating") - F.col("_baseline")).cast(IntegerType()).alias("rating_change_last_n"),
        "win_count",
        "loss_count",
        "draw_count",
        win_pct("win_count", "n").alias("win_pct"),
        "win_count_last_n",
        "loss_count_last_n",
        "draw_count_last_n",
        win_pct("win_count_last_n", "_n_recent").alias("win_pct_last_n"),
    )


def opening_win_loss_pivot(silver: DataFrame) -> DataFrame:
    """Wins and losses as columns per player, time class, colour and opening over decisive games."""
    wl = F.col("win_loss")
    return (
        silver.where(wl.isin("win", "loss"))
        .groupBy("username", "time_class", "color_played", "opening")
        .agg(count_if(wl == "win").alias("win_count"), count_if(wl == "loss").alias("loss_count"))
        .withColumn("total_games", F.col("win_count") + F.col("loss_count"))
    )


def top_openings(pivot: DataFrame, k: int = 5) -> DataFrame:
    """The k openings with most decisive games per (username, time_class, color_played).

    Ties go to the opening first in code-point order, NULL first.
    """
    w = Window.partitionBy("username", "time_class", "color_played").orderBy(
        F.col("total_games").desc(), F.col("opening").asc_nulls_first()
    )
    return pivot.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def color_results(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("username", "time_class", "color_played")
        .agg(F.count(F.lit(1)).alias("games"), *outcome_counts())
        .withColumn("win_pct", win_pct("wins", "games"))
    )


def opponent_strength(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("opponent_rating").isNotNull())
        .groupBy("username", "time_class")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.avg("opponent_rating").alias("avg_opponent_rating"),
            *outcome_counts("_"),
        )
        .select("username", "time_class", "games", "avg_opponent_rating", score_pct("_wins", "_draws", "games").alias("score_pct"))
    )


def upset_wins(silver: DataFrame, gap: int = 200) -> DataFrame:
    diff = F.col("opponent_rating") - F.col("user_rating")
    return silver.where((F.col("win_loss") == "win") & (diff >= gap)).select(
        "username", "game_id", "date", "time_class", "user_rating", "opponent_rating", diff.cast(IntegerType()).alias("rating_gap")
    )


def activity_by_hour(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("date").isNotNull())
        .groupBy("username", F.hour("date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("games"), count_if(F.col("win_loss") == "win").alias("wins"))
        .withColumn("win_pct", win_pct("wins", "games"))
    )


def rating_history_monthly(silver: DataFrame) -> DataFrame:
    """Monthly games, results, rating range and the month's last rating per player and time class."""
    dated = silver.where(F.col("date").isNotNull()).withColumn("month", F.to_date(F.date_trunc("month", "date")))
    newest = F.struct(F.col("date"), F.col("game_id").isNotNull(), F.col("game_id"))
    return dated.groupBy("username", "time_class", "month").agg(
        F.count(F.lit(1)).alias("games"),
        *outcome_counts(),
        F.min("user_rating").alias("min_rating"),
        F.max("user_rating").alias("max_rating"),
        F.max_by("user_rating", newest).alias("last_rating"),
    )


def opening_popularity(silver: DataFrame) -> DataFrame:
    dated = silver.where(F.col("date").isNotNull()).withColumn("month", F.to_date(F.date_trunc("month", "date")))
    return dated.groupBy("month", "time_class", "eco", "opening").agg(
        F.count(F.lit(1)).alias("games"), F.countDistinct("username").alias("players")
    )


def opening_win_rates(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("time_class", "color_played", "eco", "opening")
        .agg(F.count(F.lit(1)).alias("games"), *outcome_counts())
        .withColumn("score_pct", score_pct("wins", "draws", "games"))
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Record per pair of handles over distinct games; a = the smaller handle in code-point order."""
    w, b = F.col("white.username"), F.col("black.username")
    wr, br = F.col("white.result"), F.col("black.result")
    met = games.where(w.isNotNull() & b.isNotNull() & (w != b))
    a_is_white = w < b
    a_res = F.when(a_is_white, wr).otherwise(br)
    b_res = F.when(a_is_white, br).otherwise(wr)
    a_win = (a_res == "win") & ~F.coalesce(b_res == "win", F.lit(False))
    b_win = (b_res == "win") & ~F.coalesce(a_res == "win", F.lit(False))
    draw = F.coalesce(a_res.isin(*DRAW_CODES), F.lit(False)) & F.coalesce(b_res.isin(*DRAW_CODES), F.lit(False))
    return (
        met.select(F.least(w, b).alias("player_a"), F.greatest(w, b).alias("player_b"), a_win.alias("aw"), b_win.alias("bw"), draw.alias("d"))
        .groupBy("player_a", "player_b")
        .agg(F.count(F.lit(1)).alias("games"), count_if(F.col("aw")).alias("a_wins"), count_if(F.col("bw")).alias("b_wins"), count_if(F.col("d")).alias("draws"))
    )


def distinct_games(bronze: DataFrame, row_key: list[str]) -> DataFrame:
    """One row per distinct uuid (the smallest row id wins); rows without uuid stay as they are.

    Every column travels through the shuffle, so callers select the columns they need first.
    """
    keyed = bronze.where(F.col("uuid").isNotNull())
    cols = [c for c in bronze.columns]
    first = keyed.groupBy("uuid").agg(F.min(F.struct(*row_key, *[c for c in cols if c not in row_key])).alias("r"))
    unique = first.select(*[F.col(f"r.{c}").alias(c) for c in row_key + [c for c in cols if c not in row_key]]).select(*cols)
    return unique.unionByName(bronze.where(F.col("uuid").isNull()))


def repeated_games(bronze: DataFrame) -> DataFrame:
    return (
        bronze.where(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("player").alias("players"))
        .where(F.col("rows") >= 2)
    )


def eco_tag_vs_book(labelled: DataFrame) -> DataFrame:
    """Games per (book eco, declared eco) pair and whether the two agree."""
    return (
        labelled.groupBy(F.col("eco").alias("book_eco"), F.col("eco_tag").alias("tag_eco"))
        .agg(F.count(F.lit(1)).alias("games"))
        .withColumn("agree", F.coalesce(F.col("book_eco") == F.col("tag_eco"), F.lit(False)))
    )


def unmatched_move_prefixes(labelled: DataFrame, length: int = 4) -> DataFrame:
    """Most common beginnings (first ``length`` tokens) of games no book line labels."""
    return (
        labelled.where(F.col("ply").isNull() & (F.size("moves") > 0))
        .select("player", F.array_join(F.slice("moves", 1, length), " ").alias("prefix"))
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("games"), F.countDistinct("player").alias("players"))
    )


def time_pressure_losses(silver: DataFrame) -> DataFrame:
    """Losses on time per player and time class, and their share of all losses."""
    losses = F.col("win_loss") == "loss"
    on_time = losses & (F.col("victory_method") == "timeout")
    return (
        silver.groupBy("username", "time_class")
        .agg(F.count(F.lit(1)).alias("games"), count_if(losses).alias("losses"), count_if(on_time).alias("timeout_losses"))
        .withColumn("timeout_share_pct", win_pct("timeout_losses", "losses"))
    )
