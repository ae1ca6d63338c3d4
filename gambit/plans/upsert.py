"""Incremental Silver: merge newly fetched archive months without a rebuild.

The merge unit is one player's archive month. A merge writes the rows of the
merged months only, and becomes visible together with the log of these months:
a job that stops anywhere leaves Silver and its log as they were, and is simply
started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.plans.curation import silver_sql_over
from gambit.plans.ingest import BRONZE_UNION_SQL, fetched_not_landed, now, page_bronze_rows, page_months, pages_to_land
from gambit.plans.silver import MERGE_KEY, book_from_tables, build_current_silver, build_silver, merge_into_silver, read_silver, silver_table, write_silver
from gambit.session import cut_lineage, scratch_dir
from gambit.sources.bronze import write_bronze
from gambit.sources.tables import read_table


def ensure_silver(spark: SparkSession, silver_dir: str, raw: DataFrame, book: DataFrame) -> None:
    """Build Silver from the landed rows unless it is there."""
    if not silver_table(spark, silver_dir).exists():
        write_silver(build_current_silver(raw, book), silver_dir)


def merged_months(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The log of a Silver table: each month merged into it once, with the time it was landed and its games."""
    return silver_table(spark, silver_dir).keys().where("landed_at is not null")


def upsert_fetched(spark: SparkSession, silver_dir: str, pages: DataFrame, landed: DataFrame, book: DataFrame) -> None:
    """Merge every fetched month that neither ``landed`` nor the table's own log holds."""
    seen = landed.select(*MERGE_KEY).unionByName(merged_months(spark, silver_dir).select(*MERGE_KEY))
    fetched = fetched_not_landed(pages, seen).where("year is not null")
    raw = fetched.withColumnsRenamed({"username": "player", "year": "archive_year", "month": "archive_month", "game_pos": "file_pos"})
    rows = cut_lineage(build_silver(raw, book), "merge-new")
    months = rows.groupBy(*MERGE_KEY).agg(F.count(F.lit(1)).alias("games")).withColumn("landed_at", F.lit(now()).cast("timestamp"))
    if not rows.isEmpty():
        merge_into_silver(spark, silver_dir, rows, months)


def silver_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver from current Bronze, then every fetched, not yet landed month merged into it."""
    out_dir = out_dir or scratch_dir(spark, "silver-upsert")
    silver_dir = f"{out_dir}/silver"
    book = book_from_tables(spark, tables_dir)
    ensure_silver(spark, silver_dir, read_table(spark, tables_dir, "raw_games"), book)
    upsert_fetched(spark, silver_dir, read_table(spark, tables_dir, "archive_pages"), read_table(spark, tables_dir, "landed_months"), book)
    return read_silver(spark, silver_dir)


def pending_pages(spark: SparkSession, pages: DataFrame, landed: DataFrame, work_dir: str) -> DataFrame:
    """The fetched months that the job in ``work_dir`` still has to land."""
    done = merged_months(spark, f"{work_dir}/silver").select(*MERGE_KEY)
    return pages_to_land(pages, landed.select(*MERGE_KEY).unionByName(done))


def land_and_curate(
    spark: SparkSession,
    raw_games: DataFrame,
    pages: DataFrame,
    landed: DataFrame,
    book: DataFrame,
    work_dir: str,
    max_months: int | None = None,
) -> int:
    """One run of the land-and-curate job; returns how many months it landed and merged.

    With ``max_months`` a run handles at most that many pending months (in
    username, year, month order); running it until it returns 0 lands them all.
    """
    ensure_silver(spark, f"{work_dir}/silver", raw_games, book)
    todo = pending_pages(spark, pages, landed, work_dir)
    if max_months is not None:
        todo = todo.orderBy("username", "year", "month").limit(max_months)
    todo = cut_lineage(todo, "pending")
    count = todo.count()
    if count:
        landed_at = now()
        games = page_bronze_rows(todo, landed_at)
        write_bronze(games, f"{work_dir}/bronze")
        merge_into_silver(spark, f"{work_dir}/silver", build_silver(games.where("file_pos is not null"), book), page_months(todo, landed_at))
    return count


def read_job_silver(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_silver(spark, f"{work_dir}/silver")


def read_job_log(spark: SparkSession, work_dir: str) -> DataFrame:
    return merged_months(spark, f"{work_dir}/silver")


# Reference SQL (DuckDB dialect): Silver over every row of the union of current
# Bronze and fetched, not yet landed months.
SILVER_UPSERT_SQL = silver_sql_over(
    "SELECT player, archive_year, archive_month, pos AS file_pos, uuid, url, pgn, time_control, time_class, rules, "
    f"rated, end_time, white, black FROM ({BRONZE_UNION_SQL})"
)
