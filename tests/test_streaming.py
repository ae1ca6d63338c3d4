"""Streams must keep every row of a landing, however it is cut into files, and ingest must read bodies strictly."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F
from gambit.sources.bronze import append_bronze, read_bronze_files
from gambit.sources.tables import read_table
from gambit.streaming.silver import newer_landings, read_opening_counts, start, stream_opening_counts, stream_silver


def test_bronze_files_keep_microseconds(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "raw_games").limit(3).withColumn("landed_at", F.expr("timestamp_micros(1700000000123456)"))
    append_bronze(raw, str(tmp_path / "bronze"))
    assert {r[0] for r in read_bronze_files(spark, str(tmp_path / "bronze")).select(F.unix_micros("landed_at")).collect()} == {1700000000123456}


def test_merged_months_are_looked_up_without_a_broadcast(spark, capsys):
    batch = spark.createDataFrame([("older",), ("same",), ("newer",), ("unknown",)], "player string").selectExpr(
        "player", "2024 archive_year", "1 archive_month", "0 file_pos", "timestamp'2024-02-02 00:00:00' landed_at"
    )
    merged = spark.createDataFrame([("older", 3), ("same", 2), ("newer", 1)], "username string, day int").selectExpr(
        "username", "2024 archive_year", "1 archive_month", "cast(make_date(2024, 2, day) as timestamp) landed_at"
    )
    rows = newer_landings(batch, merged)
    assert {r["player"] for r in rows.collect()} == {"same", "newer", "unknown"}
    capsys.readouterr()
    rows.explain()
    assert "Broadcast" not in capsys.readouterr().out
