"""Gold reports and other Silver-level analytics over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit.operators import repertoire
from gambit.operators import reports as R
from gambit.operators import sequences as S
from gambit.plans.curation import CURRENT_BRONZE_SQL, SILVER_GAMES_SQL
from gambit.plans.silver import silver_from_tables, silver_keyed_from_tables, unlabelled_from_tables
from gambit.session import scratch_dir
from gambit.sources.sinks import read_per_player, write_per_player
from gambit.schemas import SILVER_COLUMNS

LAST_N = 20
TOP_K = 5
REPORT_TIME_CLASSES = ["blitz", "rapid"]


def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, order=None) -> DataFrame:
    """Write a Gold table as Parquet, one file per player, and return the table as written."""
    path = out_dir or scratch_dir(spark, f"gold-{name}")
    write_per_player(df, path, order=order)
    return read_per_player(spark, path, df.schema)


def games_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold summary, written per player in report order."""
    summary = R.games_summary(silver_from_tables(spark, tables_dir))
    return _written(spark, summary, "summary", out_dir, R.summary_order())


def player_kpis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold KPIs (last 20 games), written per player."""
    return _written(spark, R.player_kpis(unlabelled_from_tables(spark, tables_dir), LAST_N), "kpis", out_dir)


def filtered_kpis(spark: SparkSession, tables_dir: str, time_classes=tuple(REPORT_TIME_CLASSES)) -> DataFrame:
    silver = R.filter_time_classes(unlabelled_from_tables(spark, tables_dir), list(time_classes))
    return R.player_kpis(silver, LAST_N)


def opening_win_loss_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.opening_win_loss_pivot(silver_from_tables(spark, tables_dir))


def top_openings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold top openings (five per player, time class and colour), written per player."""
    top = R.top_openings(R.opening_win_loss_pivot(silver_from_tables(spark, tables_dir)), TOP_K)
    return _written(spark, top, "top_openings", out_dir)


def rating_change_by_opening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating gained or lost per player, time class and opening."""
    return repertoire.rating_change_by_opening(silver_from_tables(spark, tables_dir))


def opening_repertoire_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the shares of players' five most played openings change from year to year."""
    return repertoire.opening_repertoire_drift(silver_from_tables(spark, tables_dir), TOP_K)


def recency_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.recency_ranks(unlabelled_from_tables(spark, tables_dir))


def color_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.color_results(unlabelled_from_tables(spark, tables_dir))


def opponent_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.opponent_strength(unlabelled_from_tables(spark, tables_dir))


def upset_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.upset_wins(unlabelled_from_tables(spark, tables_dir))


def activity_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.activity_by_hour(unlabelled_from_tables(spark, tables_dir))


def rating_history_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_history_monthly(unlabelled_from_tables(spark, tables_dir))


def opening_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.opening_popularity(silver_from_tables(spark, tables_dir))


def opening_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.opening_win_rates(silver_from_tables(spark, tables_dir))


def win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.win_streaks(unlabelled_from_tables(spark, tables_dir))


def result_after_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.result_after_result(unlabelled_from_tables(spark, tables_dir))


def play_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.play_sessions(unlabelled_from_tables(spark, tables_dir))


def games_with_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with their 0-based load-order rank per player."""
    keyed = silver_keyed_from_tables(spark, tables_dir)
    ranked = S.load_order_rank(keyed, player="username")
    return ranked.select("game_rank", *SILVER_COLUMNS)


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gambit.plans.silver import current_bronze_from_tables
    from gambit.sources.bronze import ROW_KEY

    bronze = current_bronze_from_tables(spark, tables_dir).select(*ROW_KEY, "uuid", "white", "black")
    return R.head_to_head(R.distinct_games(bronze, ROW_KEY))


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their names; tests compare the jobs above with it.


_PCT = "round(({num})::DOUBLE / ({den})::DOUBLE * 100, 2)"


def _kpis_sql(silver: str, last_n: int = LAST_N) -> str:
    return f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY username, time_class ORDER BY date DESC NULLS LAST, game_id DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY username, time_class) AS n
  FROM ({silver}))
SELECT username, time_class,
  max(CASE WHEN rn = 1 THEN user_rating END)::INT AS current_rating,
  (max(CASE WHEN rn = 1 THEN user_rating END) - max(CASE WHEN rn = least(n, {last_n}) THEN user_rating END))::INT AS rating_change_last_n,
  count_if(win_loss = 'win')::BIGINT AS win_count,
  count_if(win_loss = 'loss')::BIGINT AS loss_count,
  count_if(win_loss = 'draw')::BIGINT AS draw_count,
  {_PCT.format(num="count_if(win_loss = 'win')", den="count(*)")} AS win_pct,
  count_if(win_loss = 'win' AND rn <= {last_n})::BIGINT AS win_count_last_n,
  count_if(win_loss = 'loss' AND rn <= {last_n})::BIGINT AS loss_count_last_n,
  count_if(win_loss = 'draw' AND rn <= {last_n})::BIGINT AS draw_count_last_n,
  {_PCT.format(num=f"count_if(win_loss = 'win' AND rn <= {last_n})", den=f"count_if(rn <= {last_n})")} AS win_pct_last_n
FROM r GROUP BY username, time_class
"""


PLAYER_KPIS_SQL = _kpis_sql(SILVER_GAMES_SQL)
FILTERED_KPIS_SQL = _kpis_sql(f"SELECT * FROM ({SILVER_GAMES_SQL}) WHERE time_class IN ('blitz', 'rapid')")

GAMES_SUMMARY_SQL = f"""
SELECT username, win_loss, eco, family, opening, time_class, count(*)::BIGINT AS game_count
FROM ({SILVER_GAMES_SQL}) GROUP BY ALL
"""

OPENING_WIN_LOSS_PIVOT_SQL = f"""
SELECT username, time_class, color_played, opening,
  count_if(win_loss = 'win')::BIGINT AS win_count, count_if(win_loss = 'loss')::BIGINT AS loss_count,
  count(*)::BIGINT AS total_games
FROM ({SILVER_GAMES_SQL}) WHERE win_loss IN ('win', 'loss') GROUP BY ALL
"""

TOP_OPENINGS_SQL = f"""
SELECT * FROM ({OPENING_WIN_LOSS_PIVOT_SQL})
QUALIFY row_number() OVER (PARTITION BY username, time_class, color_played ORDER BY total_games DESC, opening ASC NULLS FIRST) <= {TOP_K}
"""

COLOR_RESULTS_SQL = f"""
SELECT username, time_class, color_played, count(*)::BIGINT AS games,
  count_if(win_loss = 'win')::BIGINT AS wins, count_if(win_loss = 'loss')::BIGINT AS losses,
  count_if(win_loss = 'draw')::BIGINT AS draws, {_PCT.format(num="count_if(win_loss = 'win')", den="count(*)")} AS win_pct
FROM ({SILVER_GAMES_SQL}) GROUP BY ALL
"""

OPPONENT_STRENGTH_SQL = f"""
SELECT username, time_class, count(*)::BIGINT AS games, avg(opponent_rating)::DOUBLE AS avg_opponent_rating,
  {_PCT.format(num="count_if(win_loss = 'win') + 0.5 * count_if(win_loss = 'draw')", den="count(*)")} AS score_pct
FROM ({SILVER_GAMES_SQL}) WHERE opponent_rating IS NOT NULL GROUP BY ALL
"""

UPSET_WINS_SQL = f"""
SELECT username, game_id, date, time_class, user_rating, opponent_rating, (opponent_rating - user_rating)::INT AS rating_gap
FROM ({SILVER_GAMES_SQL}) WHERE win_loss = 'win' AND opponent_rating - user_rating >= 200
"""

ACTIVITY_BY_HOUR_SQL = f"""
SELECT username, hour(date)::INT AS hour, count(*)::BIGINT AS games, count_if(win_loss = 'win')::BIGINT AS wins,
  {_PCT.format(num="count_if(win_loss = 'win')", den="count(*)")} AS win_pct
FROM ({SILVER_GAMES_SQL}) WHERE date IS NOT NULL GROUP BY ALL
"""

RATING_HISTORY_MONTHLY_SQL = f"""
SELECT username, time_class, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS games,
  count_if(win_loss = 'win')::BIGINT AS wins, count_if(win_loss = 'loss')::BIGINT AS losses,
  count_if(win_loss = 'draw')::BIGINT AS draws, min(user_rating)::INT AS min_rating, max(user_rating)::INT AS max_rating,
  arg_max_null(user_rating, (date, game_id IS NOT NULL, game_id))::INT AS last_rating
FROM ({SILVER_GAMES_SQL}) WHERE date IS NOT NULL GROUP BY ALL
"""

OPENING_POPULARITY_SQL = f"""
SELECT date_trunc('month', date)::DATE AS month, time_class, eco, opening, count(*)::BIGINT AS games,
  count(DISTINCT username)::BIGINT AS players
FROM ({SILVER_GAMES_SQL}) WHERE date IS NOT NULL GROUP BY ALL
"""

OPENING_WIN_RATES_SQL = f"""
SELECT time_class, color_played, eco, opening, count(*)::BIGINT AS games,
  count_if(win_loss = 'win')::BIGINT AS wins, count_if(win_loss = 'loss')::BIGINT AS losses,
  count_if(win_loss = 'draw')::BIGINT AS draws,
  {_PCT.format(num="count_if(win_loss = 'win') + 0.5 * count_if(win_loss = 'draw')", den="count(*)")} AS score_pct
FROM ({SILVER_GAMES_SQL}) GROUP BY ALL
"""

HEAD_TO_HEAD_SQL = f"""
WITH b AS ({CURRENT_BRONZE_SQL}),
g AS (
  SELECT * FROM b WHERE uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY player, archive_year, archive_month, file_pos) = 1
  UNION ALL SELECT * FROM b WHERE uuid IS NULL),
p AS (
  SELECT least(white.username, black.username) AS player_a, greatest(white.username, black.username) AS player_b,
    CASE WHEN white.username < black.username THEN white.result ELSE black.result END AS ar,
    CASE WHEN white.username < black.username THEN black.result ELSE white.result END AS br
  FROM g WHERE white.username IS NOT NULL AND black.username IS NOT NULL AND white.username <> black.username)
SELECT player_a, player_b, count(*)::BIGINT AS games,
  count_if(ar = 'win' AND coalesce(br <> 'win', true))::BIGINT AS a_wins,
  count_if(br = 'win' AND coalesce(ar <> 'win', true))::BIGINT AS b_wins,
  count_if(ar IN ('agreed', 'repetition', 'stalemate', 'insufficient', '50move')
           AND br IN ('agreed', 'repetition', 'stalemate', 'insufficient', '50move'))::BIGINT AS draws
FROM p GROUP BY ALL
"""

_ORDERED_ASC = f"""
SELECT *, row_number() OVER (PARTITION BY username, time_class ORDER BY date ASC NULLS FIRST, game_id ASC NULLS FIRST) AS rn
FROM ({SILVER_GAMES_SQL})
"""

WIN_STREAKS_SQL = f"""
WITH o AS ({_ORDERED_ASC}),
i AS (SELECT *, rn - row_number() OVER (PARTITION BY username, time_class, win_loss ORDER BY rn) AS isl FROM o),
runs AS (SELECT username, time_class, win_loss, count(*) AS len FROM i GROUP BY username, time_class, win_loss, isl)
SELECT g.username, g.time_class, g.games,
  coalesce((SELECT max(len) FROM runs r WHERE r.username = g.username AND r.time_class IS NOT DISTINCT FROM g.time_class AND r.win_loss = 'win'), 0)::INT AS longest_win_streak,
  coalesce((SELECT max(len) FROM runs r WHERE r.username = g.username AND r.time_class IS NOT DISTINCT FROM g.time_class AND r.win_loss = 'loss'), 0)::INT AS longest_loss_streak
FROM (SELECT username, time_class, count(*)::BIGINT AS games FROM o GROUP BY ALL) g
"""

RESULT_AFTER_RESULT_SQL = f"""
WITH o AS ({_ORDERED_ASC}),
p AS (SELECT *, lag(win_loss) OVER (PARTITION BY username, time_class ORDER BY rn) AS prev_result FROM o)
SELECT username, time_class, prev_result, count(*)::BIGINT AS games,
  count_if(win_loss = 'win')::BIGINT AS wins, count_if(win_loss = 'loss')::BIGINT AS losses,
  count_if(win_loss = 'draw')::BIGINT AS draws, {_PCT.format(num="count_if(win_loss = 'win')", den="count(*)")} AS win_pct
FROM p WHERE prev_result IS NOT NULL GROUP BY ALL
"""

PLAY_SESSIONS_SQL = f"""
WITH s AS (
  SELECT username, date, win_loss,
    CASE WHEN duration IS NOT NULL AND duration >= 0 THEN date + to_seconds(duration::BIGINT) ELSE date END AS e
  FROM ({SILVER_GAMES_SQL}) WHERE date IS NOT NULL AND coalesce(time_class <> 'daily', true)),
f AS (
  SELECT *, CASE WHEN max(e) OVER w IS NULL OR date > max(e) OVER w + INTERVAL 1800 SECOND THEN 1 ELSE 0 END AS new
  FROM s WINDOW w AS (PARTITION BY username ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT *, max(CASE WHEN new = 1 THEN date END) OVER (PARTITION BY username ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM f)
SELECT username, session_start, max(e) AS session_end, count(*)::BIGINT AS games,
  count_if(win_loss = 'win')::BIGINT AS wins, count_if(win_loss = 'loss')::BIGINT AS losses,
  count_if(win_loss = 'draw')::BIGINT AS draws
FROM k GROUP BY ALL
"""


def rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gambit.operators.sketches import rating_quantiles as quantiles

    return quantiles(unlabelled_from_tables(spark, tables_dir))


def duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gambit.operators.sketches import duration_quantiles as quantiles

    return quantiles(unlabelled_from_tables(spark, tables_dir))


def outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gambit.operators.model import fit_and_score

    return fit_and_score(unlabelled_from_tables(spark, tables_dir))


RECENCY_RANKS_SQL = f"""
SELECT username, time_class,
  row_number() OVER (PARTITION BY username, time_class ORDER BY date DESC NULLS LAST, game_id DESC NULLS LAST)::INT AS rn_desc,
  game_id, date,
  row_number() OVER (PARTITION BY username, time_class ORDER BY date ASC NULLS FIRST, game_id ASC NULLS FIRST)::INT AS rn_asc,
  count(*) OVER (PARTITION BY username, time_class)::BIGINT AS n_rows
FROM ({SILVER_GAMES_SQL})
"""


def time_pressure_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Losses on time per player and time class, and their share of all losses."""
    return R.time_pressure_losses(unlabelled_from_tables(spark, tables_dir))


TIME_PRESSURE_LOSSES_SQL = f"""
SELECT username, time_class, count(*)::BIGINT AS games, count_if(win_loss = 'loss')::BIGINT AS losses,
  count_if(win_loss = 'loss' AND victory_method = 'timeout')::BIGINT AS timeout_losses,
  CASE WHEN count_if(win_loss = 'loss') > 0 THEN
    {_PCT.format(num="count_if(win_loss = 'loss' AND victory_method = 'timeout')", den="count_if(win_loss = 'loss')")} END
    AS timeout_share_pct
FROM ({SILVER_GAMES_SQL}) GROUP BY ALL
"""

RATING_CHANGE_BY_OPENING_SQL = f"""
SELECT username, time_class, opening, count(*) AS games, sum(change)::BIGINT AS rating_change
FROM (SELECT *, coalesce(user_rating - lag(user_rating) OVER (PARTITION BY username, time_class
    ORDER BY date, game_id NULLS FIRST, user_rating, opening NULLS FIRST), 0) AS change
  FROM ({SILVER_GAMES_SQL}) WHERE date IS NOT NULL AND user_rating IS NOT NULL)
GROUP BY username, time_class, opening
"""

OPENING_REPERTOIRE_DRIFT_SQL = f"""
WITH c AS (SELECT username, year, opening, count(*) AS games FROM ({SILVER_GAMES_SQL}) WHERE year IS NOT NULL GROUP BY ALL),
s AS (SELECT *, games / sum(games) OVER (PARTITION BY username, year) * 100 AS share,
    row_number() OVER (PARTITION BY username, year ORDER BY games DESC, opening NULLS FIRST) <= 5 AS top FROM c),
y AS (SELECT username, year, lag(year) OVER (PARTITION BY username ORDER BY year) AS prev_year FROM (SELECT DISTINCT username, year FROM c)),
o AS (SELECT y.*, s.opening FROM y JOIN s ON s.username = y.username AND s.top AND s.year IN (y.year, y.prev_year) GROUP BY ALL)
SELECT o.username, o.year, o.opening, coalesce(a.games, 0) AS games, coalesce(a.share, 0) AS share_pct, o.prev_year,
  CASE WHEN o.prev_year IS NOT NULL THEN coalesce(b.share, 0) END AS prev_share_pct, share_pct - prev_share_pct AS share_change
FROM o LEFT JOIN s a ON a.username = o.username AND a.year = o.year AND a.opening IS NOT DISTINCT FROM o.opening
  LEFT JOIN s b ON b.username = o.username AND b.year = o.prev_year AND b.opening IS NOT DISTINCT FROM o.opening
"""
