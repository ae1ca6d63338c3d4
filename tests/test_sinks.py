"""Readers and writers: book CSV, Parquet overwrite modes, per-player CSV names."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gambit.session import local_path, scratch_dir
from gambit.sources.book import read_book_csv
from gambit.sources.sinks import export_player_csvs, write_csv, write_parquet


def test_book_csv_keeps_file_order_and_quoted_commas(spark):
    folder = local_path(scratch_dir(spark, "book-csv"))
    os.makedirs(folder)
    path = os.path.join(folder, "book.csv")
    with open(path, "w") as f:
        f.write('eco,family,name,pgn\nB00,King Pawn,King Pawn Game,1. e4\nA10,English,"English, ""Main"" Line",1. c4\n')
    rows = read_book_csv(spark, path).orderBy("book_ord").collect()
    assert [(r["book_ord"], r["name"]) for r in rows] == [(0, "King Pawn Game"), (1, 'English, "Main" Line')]
    assert read_book_csv(spark, os.path.join(folder, "missing.csv")).count() == 0


def test_parquet_full_rebuild_drops_vanished_partitions_and_refuses_existing(spark):
    path = scratch_dir(spark, "pq")
    df = spark.createDataFrame([("a", "blitz"), ("b", "rapid")], "k string, time_class string")
    write_parquet(df, path, partition_by=["time_class"])
    write_parquet(df.where(F.col("time_class") == "blitz"), path, partition_by=["time_class"])
    assert {r["time_class"] for r in spark.read.parquet(path).collect()} == {"blitz"}
    write_parquet(df.where(F.col("time_class") == "rapid"), path, partition_by=["time_class"], dynamic=True)
    assert {r["time_class"] for r in spark.read.parquet(path).collect()} == {"blitz", "rapid"}
    with pytest.raises(Exception):
        write_parquet(df, path, overwrite=False)


def test_per_player_csv_names_match_players_exactly(spark):
    df = spark.createDataFrame([("ann", 1), ("anna", 3), ("anna", 2), ("a/b c", 4)], "username string, v int")
    export = scratch_dir(spark, "csv-export")
    for _ in range(2):  # a second run replaces the files
        written = export_player_csvs(df, export, "kpis", [F.col("v")])
    assert {tuple(r) for r in written.collect()} == {
        ("ann", "kpis", "ann_kpis.csv", 1), ("anna", "kpis", "anna_kpis.csv", 2), ("a/b c", "kpis", "a%2Fb c_kpis.csv", 1)
    }
    assert sorted(os.listdir(local_path(export))) == ["a%2Fb c_kpis.csv", "ann_kpis.csv", "anna_kpis.csv"]
    ann = spark.read.option("header", True).csv(f"{export}/ann_kpis.csv").collect()
    assert [(r["username"], r["v"]) for r in ann] == [("ann", "1")]
    anna = spark.read.option("header", True).csv(f"{export}/anna_kpis.csv").collect()
    assert [r["v"] for r in anna] == ["2", "3"]


def test_player_csvs_are_written_as_spark_writes_csv(spark):
    values = [None, "", " x ", 'say "hi", all', "two\nlines", "é"]
    df = spark.createDataFrame([("ann", k, v) for k, v in enumerate(values)], "username string, k int, v string").withColumn(
        "at", F.expr("timestamp_ntz'2024-05-01 10:00:00.5'")
    )
    export, plain = scratch_dir(spark, "csv-export"), scratch_dir(spark, "csv-plain")
    export_player_csvs(df, export, "games", [F.col("k")])
    write_csv(df.orderBy("k"), plain, single_file=True)
    part = next(f for f in os.listdir(local_path(plain)) if f.startswith("part-"))
    with open(f"{local_path(export)}/ann_games.csv") as own, open(f"{local_path(plain)}/{part}") as spark_written:
        assert own.read() == spark_written.read()


def test_write_csv_single_file_with_header(spark):
    path = scratch_dir(spark, "csv")
    write_csv(spark.createDataFrame([("x", 'say "hi"')], "a string, b string"), path, single_file=True)
    parts = [f for f in os.listdir(local_path(path)) if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(local_path(path), parts[0])).read()
    assert text.splitlines()[0] == "a,b" and '"say ""hi"""' in text
