"""The whole run: Bronze to Silver to Gold to CSV exports.

Silver is written once, partitioned by time class, and the Gold tables are
computed from the written Silver. Each player's Gold tables and games are
exported as CSV files with stable names (``<player>_<dataset>.csv``) for
dashboards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schemas
from gambit.operators import reports as R
from gambit.operators.sequences import load_order_rank
from gambit.plans.curation import SILVER_KEYED_SQL
from gambit.plans.gold import GAMES_SUMMARY_SQL, PLAYER_KPIS_SQL, TOP_OPENINGS_SQL
from gambit.plans.silver import (
    book_from_tables,
    build_current_silver,
    read_silver,
    silver_from_tables,
    silver_keyed_from_tables,
    write_silver,
)
from gambit.session import cut_lineage, scratch_dir
from gambit.sources.sinks import export_player_csvs, read_per_player, write_per_player
from gambit.sources.tables import read_table

LAST_N = 20
TOP_K = 5
GOLD_SCHEMAS = {"summary": schemas.SUMMARY, "kpis": schemas.KPIS, "top_openings": schemas.TOP_OPENINGS}


def gold_tables(silver: DataFrame, last_n: int = LAST_N, k: int = TOP_K, time_classes=None) -> dict[str, DataFrame]:
    """The three Gold tables of a Silver table."""
    silver = R.filter_time_classes(silver, time_classes)
    return {
        "summary": R.games_summary(silver),
        "kpis": R.player_kpis(silver, last_n),
        "top_openings": R.top_openings(R.opening_win_loss_pivot(silver), k),
    }


def _gold_order(name: str) -> list:
    return R.summary_order() if name == "summary" else []


def write_gold(tables: dict[str, DataFrame], gold_dir: str) -> None:
    """Each Gold table as Parquet, one file per player; summary rows in report order."""
    for name, df in tables.items():
        write_per_player(df, f"{gold_dir}/{name}", order=_gold_order(name))


def read_gold(spark: SparkSession, gold_dir: str, name: str) -> DataFrame:
    return read_per_player(spark, f"{gold_dir}/{name}", GOLD_SCHEMAS[name])


def export_csv(tables: dict[str, DataFrame], export_dir: str) -> DataFrame:
    """One CSV per player and dataset in ``export_dir``; returns the files written and their rows."""
    return reduce(DataFrame.unionByName, [export_player_csvs(df, export_dir, name, _gold_order(name)) for name, df in tables.items()])


def games_with_rank(silver_keyed: DataFrame) -> DataFrame:
    """Silver rows with ``game_rank``, the 0-based load-order position within the player."""
    return load_order_rank(silver_keyed, player="username").select("game_rank", *schemas.SILVER_COLUMNS)


def export_games_csv(ranked: DataFrame, export_dir: str) -> DataFrame:
    return export_player_csvs(ranked, export_dir, "games", [F.col("game_rank")])


def games_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each player's Silver games as ``<player>_games.csv`` in load order; return the rows."""
    out_dir = out_dir or scratch_dir(spark, "games-csv")
    keyed = silver_keyed_from_tables(spark, tables_dir)
    ranked = cut_lineage(games_with_rank(keyed))
    export_games_csv(ranked, f"{out_dir}/export")
    return ranked


def export_gold_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export each player's three Gold tables to CSV; report the files written and their rows."""
    out_dir = out_dir or scratch_dir(spark, "gold-csv")
    silver = cut_lineage(silver_from_tables(spark, tables_dir))
    tables = gold_tables(silver)
    return export_csv(tables, f"{out_dir}/export")


def publish_reports(
    spark: SparkSession, keyed: DataFrame, out_dir: str, last_n: int = LAST_N, k: int = TOP_K, time_classes: list[str] | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write Silver, the games CSVs, the Gold tables and their CSVs; returns Silver and the Gold tables as written.

    ``keyed`` holds Silver rows with their Bronze keys. ``time_classes`` limits
    the Gold tables to these time classes.
    """
    silver_dir, gold_dir, export_dir = f"{out_dir}/silver", f"{out_dir}/gold", f"{out_dir}/export"
    write_silver(keyed, silver_dir)
    export_games_csv(games_with_rank(keyed), export_dir)
    silver = read_silver(spark, silver_dir)
    write_gold(gold_tables(silver, last_n, k, time_classes), gold_dir)
    gold = {name: read_gold(spark, gold_dir, name) for name in GOLD_SCHEMAS}
    export_csv(gold, export_dir)
    return silver, gold


def rows_written(silver: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """Rows per player and written dataset (games, summary, kpis, top_openings)."""
    counts = [df.groupBy("username").agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(name)) for name, df in {"games": silver, **gold}.items()]
    return reduce(DataFrame.unionByName, counts).select("username", "dataset", "rows")


def run_medallion(
    spark: SparkSession, raw: DataFrame, book: DataFrame, out_dir: str, last_n: int = LAST_N, k: int = TOP_K, time_classes: list[str] | None = None
) -> DataFrame:
    """Whole run from all landed rows; returns rows per player and written dataset."""
    keyed = cut_lineage(build_current_silver(raw, book))
    return rows_written(*publish_reports(spark, keyed, out_dir, last_n, k, time_classes))


def medallion_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_dir(spark, "medallion")
    return run_medallion(spark, read_table(spark, tables_dir, "raw_games"), book_from_tables(spark, tables_dir), out_dir)


# Reference SQL (DuckDB dialect) over the input tables; tests compare the jobs above with it.

GAMES_CSV_EXPORT_SQL = f"""
SELECT (row_number() OVER (PARTITION BY username ORDER BY archive_year, archive_month, file_pos) - 1)::INT AS game_rank,
  username, game_id, color_played, user_rating, opponent_rating, win_loss, victory_method, date, year, duration,
  time_class, rules, eco, family, opening
FROM ({SILVER_KEYED_SQL})
"""

EXPORT_GOLD_CSV_SQL = f"""
SELECT username, dataset, username || '_' || dataset || '.csv' AS file_name, rows FROM (
  SELECT username, 'summary' AS dataset, count(*)::BIGINT AS rows FROM ({GAMES_SUMMARY_SQL}) GROUP BY username
  UNION ALL SELECT username, 'kpis', count(*)::BIGINT FROM ({PLAYER_KPIS_SQL}) GROUP BY username
  UNION ALL SELECT username, 'top_openings', count(*)::BIGINT FROM ({TOP_OPENINGS_SQL}) GROUP BY username)
"""

MEDALLION_RUN_SQL = f"""
SELECT username, 'games' AS dataset, count(*)::BIGINT AS rows FROM ({SILVER_KEYED_SQL}) GROUP BY username
UNION ALL SELECT username, dataset, rows FROM ({EXPORT_GOLD_CSV_SQL})
"""
