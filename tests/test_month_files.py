"""Files of months and players that tasks write and read themselves."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gambit.session import local_path, scratch_dir
from gambit.sources.sinks import read_per_player, write_per_player


def _files(root):
    root = local_path(root)
    return sorted(os.path.relpath(os.path.join(folder, name), root) for folder, _, names in os.walk(root) for name in names)


def test_player_tables_are_replaced_and_read_by_tasks(spark):
    table = spark.createDataFrame([("ann", 2, "x"), ("ann", 1, None), ("b/c", 3, "é"), ("old", 4, "")], "username string, v int, w string")
    path = scratch_dir(spark, "per-player")
    write_per_player(table, path)
    kept = table.where("username != 'old'")
    write_per_player(kept, path, order=[F.col("v")])
    files = [name for name in _files(path) if name.endswith(".parquet")]
    assert files == ["username=ann/part-0.snappy.parquet", "username=b%2Fc/part-0.snappy.parquet"]
    read = read_per_player(spark, path, table.schema)
    assert read.count() == 3 and read.exceptAll(kept).isEmpty()
    by_spark = spark.read.schema(table.schema).parquet(path).select(*table.columns)
    assert by_spark.count() == 3 and by_spark.exceptAll(kept).isEmpty()
