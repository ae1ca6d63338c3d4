"""Physical plans have the intended shape: no Python evaluation, no nested loops, pruning and partial limits."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from gambit.operators import reports as R
from gambit.plans import curation as C
from gambit.plans import gold as G
from gambit.plans.silver import  read_silver, silver_from_tables, silver_keyed_from_tables, write_silver
from gambit.session import scratch_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_is_jvm_only_and_joins_no_book(spark, data_root):
    plan = _plan(silver_from_tables(spark, os.path.join(data_root, "sf0.01")))
    for node in FORBIDDEN:
        assert node not in plan, node
    assert "opening-index" in plan and "Join" not in plan


def _shuffled_columns(df) -> list[str]:
    """The input columns of every exchange, as the formatted plan lists them."""
    text = df._sc._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", text, re.MULTILINE)


def test_game_texts_are_in_no_shuffle(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for df in [silver_keyed_from_tables(spark, tables), G.win_streaks(spark, tables), C.normalize_games(spark, tables), C.eco_tag_vs_book(spark, tables)]:
        shuffled = _shuffled_columns(df)
        assert shuffled and not any("pgn#" in columns for columns in shuffled)
    assert any("pgn#" in columns for columns in _shuffled_columns(C.scan_current_bronze(spark, tables)))


def test_reports_without_labels_look_up_no_openings(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert "opening-index" in _plan(G.opening_popularity(spark, tables))
    for report in [G.filtered_kpis, G.color_results, G.recency_ranks, G.win_streaks, G.play_sessions, G.result_after_result]:
        assert "opening-index" not in _plan(report(spark, tables)), report.__name__


def test_kpis_use_partial_group_limit(spark, data_root):
    plan = _plan(R.player_kpis(silver_from_tables(spark, os.path.join(data_root, "sf0.01")), 20))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    for node in FORBIDDEN:
        assert node not in plan, node


def test_silver_scan_prunes_time_class_partitions_and_columns(spark, data_root):
    path = scratch_dir(spark, "plan-silver")
    write_silver(silver_keyed_from_tables(spark, os.path.join(data_root, "sf0.001")), path)
    df = read_silver(spark, path).where(F.col("time_class") == "blitz").select("username", "win_loss")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(time_class" in plan and "(time_class#" in plan
    assert "ReadSchema: struct<username:string,win_loss:string>" in plan
