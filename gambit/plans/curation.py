"""Bronze and Silver level jobs over a folder of input tables.

Each function takes the session and the folder holding ``raw_games.parquet``,
``opening_book.parquet`` and the other inputs, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions import eco_tag as eco_tag_col
from gambit.functions import pgn_moves as pgn_moves_col
from gambit.operators import clocks as K
from gambit.operators import games as G
from gambit.operators import openings as O
from gambit.operators import reports as R
from gambit.plans.silver import (
    book_from_tables,
    current_bronze_from_tables,
    read_silver,
    silver_keyed_from_tables,
    write_silver,
)
from gambit.session import scratch_dir
from gambit.sources.bronze import ROW_KEY, RAW_COLUMNS, derive_current
from gambit.sources.sinks import write_parquet
from gambit.sources.tables import read_table


def scan_current_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current Bronze: each month's latest landing, exact repeats once, every column unchanged."""
    return current_bronze_from_tables(spark, tables_dir).select(*RAW_COLUMNS)


def _derived(spark: SparkSession, tables_dir: str, derive) -> DataFrame:
    return derive_current(read_table(spark, tables_dir, "raw_games"), derive)


def player_perspective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derived(spark, tables_dir, G.player_perspective)


def classify_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derived(spark, tables_dir, G.with_outcome)


def normalize_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derived(spark, tables_dir, G.normalize_games)


def pgn_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derived(spark, tables_dir, G.moves_of)


def truncated_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves cut to the book's depth (a one-row aggregate of the book, read as a scalar)."""
    depth = O.book_depth(book_from_tables(spark, tables_dir)).first()["depth"]
    return O.truncate_moves(_derived(spark, tables_dir, G.moves_of), int(depth))


def pgn_eco_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derived(spark, tables_dir, G.eco_tags)


def pgn_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derived(spark, tables_dir, G.pgn_times)


def game_duration_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derived(spark, tables_dir, G.game_duration_year)


def end_time_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derived(spark, tables_dir, G.end_time_utc)


def game_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derived(spark, tables_dir, G.quality_flags)


def owner_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How owners' names are spelt in their games, and how many games are credited to the wrong side for it."""
    return G.owner_spellings(_derived(spark, tables_dir, G.owner_names))


def move_clocks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of all clock comments, one row per move; return it as written."""
    out_dir = out_dir or scratch_dir(spark, "move-clocks")
    clocks = K.move_clocks(_derived(spark, tables_dir, K.clock_columns))
    write_parquet(clocks, out_dir)
    return spark.read.schema(clocks.schema).parquet(out_dir)


def time_trouble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast players move, how often they run short of time, and how those games end."""
    return K.time_trouble(_derived(spark, tables_dir, K.clock_columns))


def repeated_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.repeated_games(current_bronze_from_tables(spark, tables_dir))


def opening_book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.book_lines(book_from_tables(spark, tables_dir))


def opening_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.opening_lookup(book_from_tables(spark, tables_dir))


def opening_book_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.book_depth(book_from_tables(spark, tables_dir))


def _labelled(spark: SparkSession, tables_dir: str, keep_moves: bool = False) -> DataFrame:
    games = _derived(spark, tables_dir, G.moves_of)
    if keep_moves:
        games = games.withColumn("_moves_kept", F.col("moves"))
    lookup = O.opening_lookup(book_from_tables(spark, tables_dir))
    out = O.classify_opening(games, lookup)
    if keep_moves:
        out = out.withColumnRenamed("_moves_kept", "moves")
    return out


def classify_opening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled(spark, tables_dir)


def opening_tree_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _derived(spark, tables_dir, G.moves_of)
    return O.opening_tree_counts(games, O.opening_lookup(book_from_tables(spark, tables_dir)))


def unmatched_move_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unmatched_move_prefixes(_labelled(spark, tables_dir, keep_moves=True))


def eco_tag_vs_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _derived(
        spark, tables_dir, lambda rows, key: rows.select(*key, pgn_moves_col("pgn").alias("moves"), eco_tag_col("pgn").alias("eco_tag"))
    )
    lookup = O.opening_lookup(book_from_tables(spark, tables_dir))
    return R.eco_tag_vs_book(O.classify_opening(games, lookup))


def silver_games(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole curation job: build Silver, write it partitioned by time_class, return the written table."""
    out_dir = out_dir or scratch_dir(spark, "silver")
    write_silver(silver_keyed_from_tables(spark, tables_dir), out_dir)
    return read_silver(spark, out_dir)


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their names. Tests compare the jobs above with these statements; they share
# no code with the Spark plans.

CURRENT_BRONZE_SQL = r"""
SELECT DISTINCT * FROM raw_games
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY player, archive_year, archive_month)
"""

GAME_MOVES_SQL = r"""
CASE WHEN pgn IS NULL OR pgn = '' THEN NULL ELSE regexp_extract_all(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(pgn,
    '\[[^\]]*\]', '', 'g'), '\{[^}\n]*\}', '', 'g'), '(1-0|0-1|1/2-1/2|\*)\s*$', ''), '\d+\.(\.\.)?', '', 'g'),
  '\S+') END
"""

OWN_SIDE_SQL = "CASE WHEN coalesce(white.username = player, false) THEN white ELSE black END"
OTHER_SIDE_SQL = "CASE WHEN coalesce(white.username = player, false) THEN black ELSE white END"
OUTCOME_SQL = f"""
CASE WHEN ({OWN_SIDE_SQL}).result = 'win' THEN 'win'
     WHEN ({OWN_SIDE_SQL}).result IN ('checkmated', 'timeout', 'resigned') THEN 'loss'
     WHEN ({OWN_SIDE_SQL}).result IN ('agreed', 'repetition', 'stalemate', 'insufficient', '50move') THEN 'draw'
     ELSE 'other' END
"""


def _tag_time_sql(date_tag: str, time_tag: str) -> str:
    d = rf"""regexp_extract(pgn, '\[{date_tag} "(\d{{4}})\.(\d{{2}})\.(\d{{2}})"\]', ['y', 'm', 'd'])"""
    t = rf"""regexp_extract(pgn, '\[{time_tag} "(\d{{2}}):(\d{{2}}):(\d{{2}})"\]', ['h', 'i', 's'])"""
    return f"""(SELECT CASE WHEN d.y <> '' AND t.h <> '' AND try_cast(d.y AS INT) >= 1 AND try_cast(d.m AS INT) BETWEEN 1 AND 12
         AND try_cast(d.d AS INT) BETWEEN 1 AND day(last_day(make_date(greatest(try_cast(d.y AS INT), 1), least(greatest(try_cast(d.m AS INT), 1), 12), 1)))
         AND try_cast(t.h AS INT) <= 23 AND try_cast(t.i AS INT) <= 59 AND try_cast(t.s AS INT) <= 59
       THEN try_cast(make_timestamp(try_cast(d.y AS BIGINT), try_cast(d.m AS BIGINT), try_cast(d.d AS BIGINT),
                            try_cast(t.h AS BIGINT), try_cast(t.i AS BIGINT), try_cast(t.s AS DOUBLE)) AS TIMESTAMP) END
     FROM (SELECT {d} AS d, {t} AS t))"""


START_SQL = _tag_time_sql("Date", "StartTime")
END_SQL = _tag_time_sql("EndDate", "EndTime")

BOOK_LINES_SQL = r"""
SELECT * FROM (
  SELECT book_ord, eco, family, name, regexp_extract_all(regexp_replace(pgn, '\d+\.', '', 'g'), '\S+') AS moves
  FROM opening_book WHERE pgn IS NOT NULL)
WHERE len(moves) > 0
"""

OPENING_LOOKUP_SQL = f"""
SELECT array_to_string(moves, ' ') AS line, moves, len(moves)::INT AS ply, book_ord, eco, family, name
FROM ({BOOK_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY moves ORDER BY book_ord DESC) = 1
"""

OPENING_BOOK_DEPTH_SQL = f"SELECT (coalesce(max(len(moves)), 0) + 1)::INT AS depth FROM ({BOOK_LINES_SQL})"

PGN_MOVES_SQL = f"SELECT player, archive_year, archive_month, file_pos, {GAME_MOVES_SQL} AS moves FROM ({CURRENT_BRONZE_SQL})"

CLASSIFY_OPENING_SQL = f"""
WITH g AS ({PGN_MOVES_SQL}), lk AS ({OPENING_LOOKUP_SQL}),
m AS (
  SELECT g.player, g.archive_year, g.archive_month, g.file_pos, lk.eco, lk.family, lk.name AS opening, lk.ply
  FROM g JOIN lk ON len(g.moves) >= lk.ply AND g.moves[1:lk.ply] = lk.moves
  QUALIFY row_number() OVER (PARTITION BY g.player, g.archive_year, g.archive_month, g.file_pos ORDER BY lk.ply DESC) = 1)
SELECT g.player, g.archive_year, g.archive_month, g.file_pos, m.eco, m.family, m.opening, m.ply
FROM g LEFT JOIN m USING (player, archive_year, archive_month, file_pos)
"""

PLAYER_PERSPECTIVE_SQL = f"""
SELECT player, archive_year, archive_month, file_pos,
  CASE WHEN coalesce(white.username = player, false) THEN 'white' ELSE 'black' END AS color_played,
  ({OWN_SIDE_SQL}).rating AS user_rating, ({OTHER_SIDE_SQL}).rating AS opponent_rating,
  ({OWN_SIDE_SQL}).result AS victory_method
FROM ({CURRENT_BRONZE_SQL})
"""

CLASSIFY_OUTCOME_SQL = f"""
SELECT player, archive_year, archive_month, file_pos, ({OWN_SIDE_SQL}).result AS victory_method, {OUTCOME_SQL} AS win_loss
FROM ({CURRENT_BRONZE_SQL})
"""

PGN_ECO_TAG_SQL = rf"""
SELECT player, archive_year, archive_month, file_pos, nullif(regexp_extract(pgn, '\[ECO\s+"([A-E]\d{{2}})"\]', 1), '') AS eco_tag
FROM ({CURRENT_BRONZE_SQL})
"""

PGN_TIMES_SQL = f"""
SELECT player, archive_year, archive_month, file_pos, {START_SQL} AS start, {END_SQL} AS "end"
FROM ({CURRENT_BRONZE_SQL})
"""

GAME_DURATION_YEAR_SQL = f"""
SELECT player, archive_year, archive_month, file_pos, date_diff('second', start, "end")::DOUBLE AS duration, year(start)::INT AS year
FROM ({PGN_TIMES_SQL})
"""

END_TIME_UTC_SQL = f"""
SELECT player, archive_year, archive_month, file_pos,
  CASE WHEN end_time BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(end_time) END AS end_ts
FROM ({CURRENT_BRONZE_SQL})
"""

SILVER_KEYED_SQL = f"""
WITH b AS ({CURRENT_BRONZE_SQL}), lab AS ({CLASSIFY_OPENING_SQL})
SELECT b.player, b.archive_year, b.archive_month, b.file_pos, b.player AS username, b.uuid AS game_id,
  CASE WHEN coalesce(white.username = b.player, false) THEN 'white' ELSE 'black' END AS color_played,
  ({OWN_SIDE_SQL.replace('player', 'b.player')}).rating AS user_rating,
  ({OTHER_SIDE_SQL.replace('player', 'b.player')}).rating AS opponent_rating,
  {OUTCOME_SQL.replace('player', 'b.player')} AS win_loss,
  ({OWN_SIDE_SQL.replace('player', 'b.player')}).result AS victory_method,
  {START_SQL} AS date, year({START_SQL})::INT AS year,
  date_diff('second', {START_SQL}, {END_SQL})::DOUBLE AS duration,
  b.time_class, b.rules, lab.eco, lab.family, lab.opening
FROM b JOIN lab USING (player, archive_year, archive_month, file_pos)
"""

SILVER_GAMES_SQL = f"""
SELECT username, game_id, color_played, user_rating, opponent_rating, win_loss, victory_method, date, year,
  duration, time_class, rules, eco, family, opening
FROM ({SILVER_KEYED_SQL})
"""

REPEATED_GAMES_SQL = f"""
SELECT uuid, count(*) AS rows, count(DISTINCT player) AS players FROM ({CURRENT_BRONZE_SQL})
WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) >= 2
"""


def approx_distinct_opponents(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gambit.operators.sketches import approx_distinct_opponents as estimate

    return estimate(current_bronze_from_tables(spark, tables_dir))


def opponent_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gambit.operators.graph import opponent_components as components

    return components(current_bronze_from_tables(spark, tables_dir))


def silver_sql_over(bronze_sql: str) -> str:
    """Reference Silver over another Bronze-shaped source (player, archive_year, archive_month, file_pos, game fields)."""
    return SILVER_GAMES_SQL.replace(CURRENT_BRONZE_SQL, bronze_sql)


def strength_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gambit.operators.strength import fit_strengths, scored_games

    return fit_strengths(scored_games(current_bronze_from_tables(spark, tables_dir), ROW_KEY))


NORMALIZE_GAMES_SQL = f"""
SELECT player, archive_year, archive_month, file_pos, game_id, color_played, user_rating, opponent_rating, win_loss,
  victory_method, date, year, duration, time_class, rules, m.moves
FROM ({SILVER_KEYED_SQL}) s JOIN ({PGN_MOVES_SQL}) m USING (player, archive_year, archive_month, file_pos)
"""

TRUNCATED_MOVES_SQL = f"""
SELECT player, archive_year, archive_month, file_pos, moves[1:(SELECT depth FROM ({OPENING_BOOK_DEPTH_SQL}))] AS moves
FROM ({PGN_MOVES_SQL})
"""

GAME_QUALITY_FLAGS_SQL = f"""
SELECT player, archive_year, archive_month, file_pos, uuid,
  coalesce(pgn IS NULL OR pgn = '', false) AS pgn_missing,
  coalesce(len({GAME_MOVES_SQL}) = 0, false) AS no_moves,
  {START_SQL} IS NULL AS start_missing,
  coalesce(date_diff('second', {START_SQL}, {END_SQL}) < 0, false) AS negative_duration,
  NOT coalesce(white.username = player OR black.username = player, false) AS player_absent,
  NOT coalesce(({OWN_SIDE_SQL}).result IN ('win', 'checkmated', 'timeout', 'resigned', 'agreed', 'repetition',
    'stalemate', 'insufficient', '50move'), false) AS unknown_result,
  NOT coalesce(rules = 'chess', false) AS variant,
  NOT coalesce(end_time BETWEEN -62135596800 AND 253402300799, false) AS bad_end_time
FROM ({CURRENT_BRONZE_SQL})
"""

OPENING_TREE_COUNTS_SQL = f"""
WITH g AS ({PGN_MOVES_SQL}), lk AS ({OPENING_LOOKUP_SQL}),
hits AS (
  SELECT lk.line, count(*) AS games, count(DISTINCT g.player) AS players
  FROM g JOIN lk ON len(g.moves) >= lk.ply AND g.moves[1:lk.ply] = lk.moves GROUP BY lk.line)
SELECT lk.line, lk.ply, lk.eco, lk.name, coalesce(hits.games, 0)::BIGINT AS games, coalesce(hits.players, 0)::BIGINT AS players
FROM lk LEFT JOIN hits USING (line)
"""

UNMATCHED_MOVE_PREFIXES_SQL = f"""
SELECT array_to_string(g.moves[1:4], ' ') AS prefix, count(*)::BIGINT AS games, count(DISTINCT g.player)::BIGINT AS players
FROM ({PGN_MOVES_SQL}) g JOIN ({CLASSIFY_OPENING_SQL}) c USING (player, archive_year, archive_month, file_pos)
WHERE c.ply IS NULL AND len(g.moves) > 0 GROUP BY ALL
"""

ECO_TAG_VS_BOOK_SQL = f"""
SELECT c.eco AS book_eco, t.eco_tag AS tag_eco, count(*)::BIGINT AS games, coalesce(c.eco = t.eco_tag, false) AS agree
FROM ({CLASSIFY_OPENING_SQL}) c JOIN ({PGN_ECO_TAG_SQL}) t USING (player, archive_year, archive_month, file_pos)
GROUP BY ALL
"""

OWNER_SPELLINGS_SQL = f"""
SELECT player, shown_name, count(*) AS games,
  CASE WHEN shown_name IS NOT NULL THEN count(*) FILTER (WHERE shown_name = w AND w <> player) END AS wrong_side
FROM (SELECT player, white.username AS w, CASE WHEN white.username = player OR black.username = player THEN player
    WHEN lower(white.username) = lower(player) THEN white.username
    WHEN lower(black.username) = lower(player) THEN black.username END AS shown_name
  FROM ({CURRENT_BRONZE_SQL}))
GROUP BY player, shown_name
"""

MOVE_CLOCKS_SQL = rf"""
WITH g AS (SELECT player, archive_year, archive_month, file_pos,
    regexp_extract_all(replace(replace(pgn, chr(13), ''), chr(10), ''), '\[%clk (\d{{1,4}}:\d\d:\d\d(\.\d{{1,3}})?)\]', 1) AS shown,
    CASE WHEN regexp_full_match(time_control, '\d{{1,9}}(\+\d{{1,9}})?') THEN split(time_control, '+') END AS control
  FROM ({CURRENT_BRONZE_SQL})),
c AS (SELECT *, unnest(shown) AS clock, unnest(range(1, len(shown) + 1)) AS ply FROM g),
t AS (SELECT *, CASE WHEN ply % 2 = 1 THEN 'white' ELSE 'black' END AS color, split(clock, ':')[1]::BIGINT * 3600000
    + split(clock, ':')[2]::BIGINT * 60000 + (split(clock, ':')[3]::DECIMAL(6, 3) * 1000)::BIGINT AS clock_ms FROM c)
SELECT player, archive_year, archive_month, file_pos, ply, color, clock_ms,
  coalesce(lag(clock_ms) OVER (PARTITION BY player, archive_year, archive_month, file_pos, color ORDER BY ply), control[1]::BIGINT * 1000)
    - clock_ms + CASE WHEN control IS NOT NULL THEN coalesce(control[2]::BIGINT, 0) * 1000 END AS spent_ms
FROM t
"""

TIME_TROUBLE_SQL = f"""
WITH m AS ({MOVE_CLOCKS_SQL}), n AS ({SILVER_KEYED_SQL}), b AS ({CURRENT_BRONZE_SQL}),
g AS (SELECT player, archive_year, archive_month, file_pos, n.time_class, win_loss, sum(spent_ms) AS spent, count(*) AS moves,
    min(clock_ms) * 10 < any_value(split(time_control, '+')[1]::BIGINT * 1000) AS trouble
  FROM m JOIN n USING (player, archive_year, archive_month, file_pos) JOIN b USING (player, archive_year, archive_month, file_pos)
  WHERE color = color_played AND spent_ms IS NOT NULL GROUP BY ALL)
SELECT player, time_class, count(*) AS games, count(*) FILTER (WHERE win_loss = 'win') AS wins,
  count(*) FILTER (WHERE win_loss = 'loss') AS losses, count(*) FILTER (WHERE trouble) AS trouble_games,
  count(*) FILTER (WHERE trouble AND win_loss = 'win') AS trouble_wins,
  count(*) FILTER (WHERE trouble AND win_loss = 'loss') AS trouble_losses, sum(spent) / sum(moves) AS avg_spent_ms
FROM g GROUP BY player, time_class
"""
