"""Declared schemas of every input and output table.

Readers always pass these schemas, so a scan never infers types: a player
called ``007`` stays a string and a missing rating never turns into a float.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


SIDE = _fields(("username", StringType()), ("rating", IntegerType()), ("result", StringType()))

# Fields of one game as the site serves it (Bronze element).
GAME_FIELDS = [
    ("uuid", StringType()),
    ("url", StringType()),
    ("pgn", StringType()),
    ("time_control", StringType()),
    ("time_class", StringType()),
    ("rules", StringType()),
    ("rated", BooleanType()),
    ("end_time", LongType()),
    ("white", SIDE),
    ("black", SIDE),
]
GAME = _fields(*GAME_FIELDS)

RAW_GAMES = _fields(
    ("player", StringType()),
    ("archive_year", IntegerType()),
    ("archive_month", IntegerType()),
    ("landed_at", TimestampType()),
    ("file_pos", IntegerType()),
    *GAME_FIELDS,
)

PLAYERS = _fields(
    ("username", StringType()),
    ("player_id", LongType()),
    ("joined_at", TimestampType()),
    ("tracked_since", TimestampType()),
    ("all_archives", BooleanType()),
    ("status", StringType()),
)

ARCHIVE_LISTS = _fields(
    ("username", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

LANDED_MONTHS = _fields(
    ("username", StringType()),
    ("archive_year", IntegerType()),
    ("archive_month", IntegerType()),
    ("landed_at", TimestampType()),
)

ARCHIVE_PAGES = _fields(
    ("archive_url", StringType()),
    ("username", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

OPENING_BOOK = _fields(
    ("book_ord", LongType()),
    ("eco", StringType()),
    ("family", StringType()),
    ("name", StringType()),
    ("pgn", StringType()),
)

TABLES = {
    "raw_games": RAW_GAMES,
    "players": PLAYERS,
    "archive_lists": ARCHIVE_LISTS,
    "landed_months": LANDED_MONTHS,
    "archive_pages": ARCHIVE_PAGES,
    "opening_book": OPENING_BOOK,
}

# JSON body of an archive-index response and of a monthly archive response.
ARCHIVE_LIST_BODY = _fields(("archives", ArrayType(StringType())))
ARCHIVE_PAGE_BODY = _fields(("games", ArrayType(GAME)))

SILVER = _fields(
    ("username", StringType()),
    ("game_id", StringType()),
    ("color_played", StringType()),
    ("user_rating", IntegerType()),
    ("opponent_rating", IntegerType()),
    ("win_loss", StringType()),
    ("victory_method", StringType()),
    ("date", TimestampNTZType()),
    ("year", IntegerType()),
    ("duration", DoubleType()),
    ("time_class", StringType()),
    ("rules", StringType()),
    ("eco", StringType()),
    ("family", StringType()),
    ("opening", StringType()),
)
SILVER_COLUMNS = SILVER.fieldNames()

SUMMARY = _fields(
    ("username", StringType()),
    ("win_loss", StringType()),
    ("eco", StringType()),
    ("family", StringType()),
    ("opening", StringType()),
    ("time_class", StringType()),
    ("game_count", LongType()),
)

KPIS = _fields(
    ("username", StringType()),
    ("time_class", StringType()),
    ("current_rating", IntegerType()),
    ("rating_change_last_n", IntegerType()),
    ("win_count", LongType()),
    ("loss_count", LongType()),
    ("draw_count", LongType()),
    ("win_pct", DoubleType()),
    ("win_count_last_n", LongType()),
    ("loss_count_last_n", LongType()),
    ("draw_count_last_n", LongType()),
    ("win_pct_last_n", DoubleType()),
)

TOP_OPENINGS = _fields(
    ("username", StringType()),
    ("time_class", StringType()),
    ("color_played", StringType()),
    ("opening", StringType()),
    ("win_count", LongType()),
    ("loss_count", LongType()),
    ("total_games", LongType()),
)

MOVES = ArrayType(StringType())

__all__ = [
    "ArrayType",
    "DateType",
    "DoubleType",
    "IntegerType",
    "LongType",
    "StringType",
    "TimestampNTZType",
    "TimestampType",
]
