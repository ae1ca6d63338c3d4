"""Silver: one row per current Bronze game from the archive owner's side, with opening labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schemas
from gambit.operators.games import normalize_games
from gambit.operators.openings import book_depth, classify_opening, opening_lookup
from gambit.session import cut_lineage
from gambit.sources.bronze import ROW_KEY, current_bronze, derive_current
from gambit.sources.tables import read_table
from gambit.sources.versions import VersionedTable

SILVER_COLUMNS = schemas.SILVER_COLUMNS


def build_silver(bronze: DataFrame, book: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """Silver rows beside ``key``, by default their Bronze row id (player, archive_year, archive_month, file_pos).

    Never filters or de-duplicates: repeated game ids stay, and games with bad
    or missing text keep NULL derived columns.
    """
    # Moves beyond the longest book line cannot change a label, and most of a game's text lies there.
    games = normalize_games(bronze, key, book_depth(book).first()[0])
    labelled = classify_opening(games, opening_lookup(book))
    return labelled.select(*key, F.col("player").alias("username"), *[c for c in SILVER_COLUMNS if c != "username"])


def build_current_silver(raw: DataFrame, book: DataFrame) -> DataFrame:
    """Silver rows, keyed as by ``build_silver``, of the current ones among all landed rows."""
    return derive_current(raw, lambda rows, key: build_silver(rows, book, key))


def silver_rows(silver_keyed: DataFrame) -> DataFrame:
    return silver_keyed.select(*SILVER_COLUMNS)


# Stored Silver keeps each row's Bronze month and position, so that a month can
# be replaced later without a rebuild. Readers see the Silver columns only.
MONTH_COLUMNS = ["archive_year", "archive_month", "file_pos"]
SILVER_STORED = schemas._fields(
    *[(f.name, f.dataType) for f in schemas.SILVER.fields],
    ("archive_year", schemas.IntegerType()),
    ("archive_month", schemas.IntegerType()),
    ("file_pos", schemas.IntegerType()),
)
# A path cannot tell an empty time class from NULL, so the files hold the value too.
STORED_CLASS = "stored_time_class"
SILVER_FILES = schemas._fields(*[(f.name, f.dataType) for f in SILVER_STORED.fields], (STORED_CLASS, schemas.StringType()))
MERGE_KEY = ["username", "archive_year", "archive_month"]
#: What the table remembers of each month merged: when it was landed, and with how many games.
MONTH_DETAILS = schemas._fields(("landed_at", schemas.TimestampType()), ("games", schemas.LongType()))


def silver_table(spark: SparkSession, path: str) -> VersionedTable:
    """Silver as stored: Parquet partitioned by time class, replaced by player and archive month."""
    return VersionedTable(spark, path, SILVER_FILES, MERGE_KEY, ["time_class"], MONTH_DETAILS)


def _to_files(silver_keyed: DataFrame) -> DataFrame:
    return silver_keyed.select(*SILVER_STORED.fieldNames(), F.col("time_class").alias(STORED_CLASS))


def write_silver(silver_keyed: DataFrame, path: str) -> None:
    """Make these rows the whole table; readers see the old one until all are written."""
    silver_table(silver_keyed.sparkSession, path).replace(_to_files(silver_keyed))


def merge_into_silver(spark: SparkSession, path: str, new_keyed: DataFrame, months: DataFrame | None = None) -> None:
    """Replace the rows of ``months`` by ``new_keyed``, by default those of the months it holds.

    Only the new rows are written. ``months`` may hold ``MONTH_DETAILS``; a month without rows disappears.
    """
    if months is None:
        new_keyed = cut_lineage(new_keyed, "merge-new")
        months = new_keyed.select(*MERGE_KEY).distinct()
    silver_table(spark, path).merge(_to_files(new_keyed), months)


def read_silver_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Stored Silver with each row's Bronze month; an absent table reads as empty."""
    rows = silver_table(spark, path).read()
    # Only the partition without a name needs the stored value; filters on time_class prune the others.
    named = rows.where(F.col("time_class").isNotNull())
    unnamed = rows.where(F.col("time_class").isNull()).withColumn("time_class", F.col(STORED_CLASS))
    return named.select(*SILVER_STORED.fieldNames()).unionByName(unnamed.select(*SILVER_STORED.fieldNames()))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_silver_keyed(spark, path).select(*SILVER_COLUMNS)


def current_bronze_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_bronze(read_table(spark, tables_dir, "raw_games"))


def book_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "opening_book", missing_ok=True)


def silver_keyed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_current_silver(read_table(spark, tables_dir, "raw_games"), book_from_tables(spark, tables_dir))


def silver_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows computed from the raw tables (not written)."""
    return silver_rows(silver_keyed_from_tables(spark, tables_dir))


def unlabelled_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows without the opening labels, for reports that need none: no move is parsed or looked up."""
    games = derive_current(read_table(spark, tables_dir, "raw_games"), lambda rows, key: normalize_games(rows, key).drop("moves"))
    return games.withColumnRenamed("player", "username").select(*[c for c in SILVER_COLUMNS if c not in ("eco", "family", "opening")])
