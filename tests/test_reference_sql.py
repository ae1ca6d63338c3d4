"""Each job equals its reference SQL, run by DuckDB over the same tables.

The two share no parsing or planning code: the reference statements are
written independently in DuckDB's dialect.
"""

from __future__ import annotations

import os

import pytest

from gambit.plans import curation as C
from gambit.plans import gold as G
from gambit.plans import medallion as M
from gambit.plans import warehouse as W
from tests.compare import assert_same_rows, duck_rows, duckdb_for, spark_rows

CASES = {
    "pgn_moves": (C.pgn_moves, C.PGN_MOVES_SQL),
    "opening_lookup": (C.opening_lookup, C.OPENING_LOOKUP_SQL),
    "opening_book_lines": (C.opening_book_lines, C.BOOK_LINES_SQL),
    "opening_book_depth": (C.opening_book_depth, C.OPENING_BOOK_DEPTH_SQL),
    "classify_opening": (C.classify_opening, C.CLASSIFY_OPENING_SQL),
    "player_perspective": (C.player_perspective, C.PLAYER_PERSPECTIVE_SQL),
    "classify_outcome": (C.classify_outcome, C.CLASSIFY_OUTCOME_SQL),
    "pgn_eco_tag": (C.pgn_eco_tag, C.PGN_ECO_TAG_SQL),
    "pgn_times": (C.pgn_times, C.PGN_TIMES_SQL),
    "game_duration_year": (C.game_duration_year, C.GAME_DURATION_YEAR_SQL),
    "end_time_utc": (C.end_time_utc, C.END_TIME_UTC_SQL),
    "repeated_games": (C.repeated_games, C.REPEATED_GAMES_SQL),
    "silver_games": (C.silver_games, C.SILVER_GAMES_SQL),
    "games_summary": (G.games_summary, G.GAMES_SUMMARY_SQL),
    "player_kpis": (G.player_kpis, G.PLAYER_KPIS_SQL),
    "filtered_kpis": (G.filtered_kpis, G.FILTERED_KPIS_SQL),
    "opening_win_loss_pivot": (G.opening_win_loss_pivot, G.OPENING_WIN_LOSS_PIVOT_SQL),
    "top_openings": (G.top_openings, G.TOP_OPENINGS_SQL),
    "color_results": (G.color_results, G.COLOR_RESULTS_SQL),
    "opponent_strength": (G.opponent_strength, G.OPPONENT_STRENGTH_SQL),
    "upset_wins": (G.upset_wins, G.UPSET_WINS_SQL),
    "activity_by_hour": (G.activity_by_hour, G.ACTIVITY_BY_HOUR_SQL),
    "rating_history_monthly": (G.rating_history_monthly, G.RATING_HISTORY_MONTHLY_SQL),
    "opening_popularity": (G.opening_popularity, G.OPENING_POPULARITY_SQL),
    "opening_win_rates": (G.opening_win_rates, G.OPENING_WIN_RATES_SQL),
    "head_to_head": (G.head_to_head, G.HEAD_TO_HEAD_SQL),
    "win_streaks": (G.win_streaks, G.WIN_STREAKS_SQL),
    "result_after_result": (G.result_after_result, G.RESULT_AFTER_RESULT_SQL),
    "play_sessions": (G.play_sessions, G.PLAY_SESSIONS_SQL),
    "normalize_games": (C.normalize_games, C.NORMALIZE_GAMES_SQL),
    "truncated_moves": (C.truncated_moves, C.TRUNCATED_MOVES_SQL),
    "game_quality_flags": (C.game_quality_flags, C.GAME_QUALITY_FLAGS_SQL),
    "opening_tree_counts": (C.opening_tree_counts, C.OPENING_TREE_COUNTS_SQL),
    "unmatched_move_prefixes": (C.unmatched_move_prefixes, C.UNMATCHED_MOVE_PREFIXES_SQL),
    "eco_tag_vs_book": (C.eco_tag_vs_book, C.ECO_TAG_VS_BOOK_SQL),
    "recency_ranks": (G.recency_ranks, G.RECENCY_RANKS_SQL),
    "games_csv_export": (M.games_csv_export, M.GAMES_CSV_EXPORT_SQL),
    "export_gold_csv": (M.export_gold_csv, M.EXPORT_GOLD_CSV_SQL),
    "medallion_run": (M.medallion_run, M.MEDALLION_RUN_SQL),
    "owner_spellings": (C.owner_spellings, C.OWNER_SPELLINGS_SQL),
    "move_clocks": (C.move_clocks, C.MOVE_CLOCKS_SQL),
    "time_trouble": (C.time_trouble, C.TIME_TROUBLE_SQL),
    "rating_change_by_opening": (G.rating_change_by_opening, G.RATING_CHANGE_BY_OPENING_SQL),
    "opening_repertoire_drift": (G.opening_repertoire_drift, G.OPENING_REPERTOIRE_DRIFT_SQL),
    "warehouse_load": (W.warehouse_load, W.WAREHOUSE_GAMES_SQL),
    "time_pressure_losses": (G.time_pressure_losses, G.TIME_PRESSURE_LOSSES_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    con = duckdb_for(tables_dir)
    assert_same_rows(spark_rows(df, df.columns), duck_rows(con, sql, df.columns), f"{name}@{folder}")
