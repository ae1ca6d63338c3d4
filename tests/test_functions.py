"""Column expressions on small hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gambit.functions import (
    book_line_moves,
    classify_outcome,
    duration_seconds,
    eco_tag,
    epoch_to_timestamp,
    pgn_moves,
    pgn_start,
    win_pct,
)


def _one(spark, value, fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1. O-O O-O-O 2. e8=Q+ Qxe8# 0-1", ["O-O", "O-O-O", "e8=Q+", "Qxe8#"]),
        ("1. e4! $1 (1. d4 d5) 1... e5 1/2-1/2", ["e4!", "$1", "(", "d4", "d5)", "e5"]),
        ("1. e4 {a\nb} e5 *", ["e4", "{a", "b}", "e5"]),
        ('[Event "x"]\n[Date "2024.01.01"]\n', []),
        ('[Event "x"]\n\n1. e4 {[%clk 0:02:59.9]} 1... c5 {[%clk 0:02:58]} 2. Nf3 1-0\r\n', ["e4", "c5", "Nf3"]),
        ("1.e4 e6 2.d4", ["e4", "e6", "d4"]),
        ("", None),
        (None, None),
    ],
)
def test_pgn_moves(spark, text, expected):
    assert _one(spark, text, pgn_moves) == expected


@pytest.mark.parametrize("most", [1, 2, 3, 20])
def test_first_moves_are_those_of_the_whole_text(spark, most):
    # Made-up texts: results, move numbers and comments at the places where the text is cut.
    texts = [
        None,
        "",
        '[Event "x"]\n',
        "1-0",
        "1. e4 1-0",
        "1. e4 e51-0 \r\n",
        "1. e4 e5 1/2-1/2 \u2028",
        "1. 2. 3.e4 4...d5 5.... Nf3 6..7. *",
        "1. e4 {[%clk 0:01:00]} 1... e5 {a [b] c} 2. Nf3 Nc6 3. Bb5 a6 0-1",
        "1. " * 100_000 + "e4 e5",
        "e4 " * 100_000,
    ]
    rows = spark.createDataFrame([(text,) for text in texts], "v string")
    found = rows.select(pgn_moves("v", most).alias("first"), F.slice(pgn_moves("v"), 1, most).alias("cut")).collect()
    assert [r["first"] for r in found] == [r["cut"] for r in found]


def test_book_line_keeps_black_numbering_dots(spark):
    assert _one(spark, "1. e4 1... e5", book_line_moves) == ["e4", "..", "e5"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('[ECO "F12"]\n[ECO "B27"]', "B27"),
        ('[ECO  \t"C20"]', "C20"),
        ('[ECO "b27"]', None),
        ("no tags", None),
        (None, None),
    ],
)
def test_eco_tag(spark, text, expected):
    assert _one(spark, text, eco_tag) == expected


@pytest.mark.parametrize(
    "date, time, expected",
    [
        ("2024.02.29", "23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2024.02.30", "10:00:00", None),
        ("2023.02.29", "10:00:00", None),
        ("2024.2.3", "10:00:00", None),
        ("0000.01.01", "10:00:00", None),
        ("????.??.??", "10:00:00", None),
        ("2024.01.01", "24:00:00", None),
        ("2024.01.01", "23:59:60", None),
        ("2024.13.01", "10:00:00", None),
    ],
)
def test_pgn_start(spark, date, time, expected):
    text = f'[EndDate "2024.05.05"]\n[Date "{date}"]\n[StartTime "{time}"]\n'
    assert _one(spark, text, pgn_start) == expected


def test_pgn_start_needs_both_tags_and_ignores_end_date(spark):
    assert _one(spark, '[EndDate "2024.05.05"]\n[StartTime "10:00:00"]', pgn_start) is None
    assert _one(spark, None, pgn_start) is None


def test_negative_duration_is_kept(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 10), dt.datetime(2024, 1, 1, 0, 0, 0))], "s timestamp_ntz, e timestamp_ntz"
    )
    assert df.select(duration_seconds("s", "e").alias("d")).first()["d"] == -10.0


def test_epoch_to_timestamp_guards_range(spark):
    df = spark.createDataFrame([(1700000000,), (10**18,), (None,), (-62135596801,)], "v bigint")
    got = [r["t"] for r in df.select(epoch_to_timestamp("v").alias("t")).collect()]
    assert got[0] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert got[1:] == [None, None, None]


@pytest.mark.parametrize(
    "code, expected",
    [("win", "win"), ("resigned", "loss"), ("50move", "draw"), ("abandoned", "other"), ("WIN", "other"), (None, "other")],
)
def test_classify_outcome(spark, code, expected):
    assert _one(spark, code, classify_outcome) == expected


def test_win_pct_order_of_operations(spark):
    df = spark.createDataFrame([(23, 160), (0, 0)], "w bigint, n bigint")
    got = [r["p"] for r in df.select(win_pct("w", "n").alias("p")).collect()]
    assert got == [14.38, None] or got == [14.37, None]
