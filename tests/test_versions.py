"""Versioned tables: a change shows whole or not at all, and leaves other keys' files alone."""

from __future__ import annotations

import pytest

from gambit import schemas
from gambit.sources.versions import VersionedTable

ROWS = schemas._fields(("player", schemas.StringType()), ("month", schemas.IntegerType()), ("game", schemas.StringType()))


def _table(spark, path):
    return VersionedTable(spark, str(path), ROWS, ["player", "month"], ["game"], schemas._fields(("games", schemas.LongType())))


def _rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def _files(path):
    return {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


@pytest.fixture()
def filled(spark, tmp_path):
    table = _table(spark, tmp_path / "t")
    assert not table.exists() and _rows(table) == [] and table.keys().count() == 0
    table.replace(spark.createDataFrame([("ann", 1, "a"), ("ann", 2, "b"), ("bo", 1, "c")], ROWS))
    return table


def test_merge_replaces_adds_and_deletes_keys(spark, filled, tmp_path):
    before = _files(tmp_path)
    keys = spark.createDataFrame([("ann", 1, 2), ("bo", 1, 0), ("cy", 3, 1)], "player string, month int, games long")
    filled.merge(spark.createDataFrame([("ann", 1, "x"), ("ann", 1, "y"), ("cy", 3, "z")], ROWS), keys)
    expected = [("ann", 1, "x"), ("ann", 1, "y"), ("ann", 2, "b"), ("cy", 3, "z")]
    assert _rows(filled) == expected
    assert before.items() <= _files(tmp_path).items()
    assert {tuple(r) for r in filled.keys().collect()} == {("ann", 1, 2), ("ann", 2, None), ("bo", 1, 0), ("cy", 3, 1)}


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_stopped_merge_changes_nothing(spark, filled, monkeypatch, step):
    before, keys = _rows(filled), filled.keys().select("player", "month")
    new = spark.createDataFrame([("ann", 1, "x")], ROWS)
    whole = getattr(VersionedTable, step)

    def stop(self, *args):
        if step == "_write":
            whole(self, *args)  # all files are there, but nothing names them
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, step, stop)
        with pytest.raises(KeyboardInterrupt):
            filled.merge(new, keys)
    assert _rows(filled) == before
    filled.merge(new, keys)
    assert _rows(filled) == [("ann", 1, "x")]


def test_two_writers_do_not_overwrite_each_other(spark, filled):
    versions = filled.versions()
    with pytest.raises(Exception, match="exist"):
        filled._publish(versions)


@pytest.mark.parametrize("keep", [0, 1, 2])
def test_compaction_keeps_rows_and_keys(spark, filled, tmp_path, keep):
    for k in range(4):
        filled.merge(spark.createDataFrame([("ann", k, f"new{k}")], ROWS), spark.createDataFrame([("ann", k), ("bo", k)], "player string, month int"))
    rows, keys = _rows(filled), {tuple(r) for r in filled.keys().collect()}
    filled.compact(after=2, keep=keep)
    assert len(filled.versions()) == keep + 1
    assert _rows(_table(spark, tmp_path / "t")) == rows == [("ann", k, f"new{k}") for k in range(4)]
    assert {tuple(r) for r in filled.keys().collect()} == keys
    filled.merge(spark.createDataFrame([], ROWS), spark.createDataFrame([("ann", 0)], "player string, month int"))
    assert len(_rows(filled)) == 3
