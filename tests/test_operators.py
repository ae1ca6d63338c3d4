"""Operators on small hand-built tables: openings, KPIs, top openings, look-back, perspective."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gambit import schemas
from gambit.operators import openings as O
from gambit.operators import reports as R
from gambit.operators.games import player_perspective
from gambit.sources.bronze import current_bronze

# A made-up opening book for the tests: (book_ord, eco, family, name, line).
BOOK = [
    (0, "B00", "King Pawn", "King Pawn Game", "1. e4"),
    (1, "C20", "King Pawn", "Open Game", "1. e4 e5"),
    (2, "C60", "Spanish", "Spanish Game", "1. e4 e5 2. Nf3 Nc6 3. Bb5"),
    (3, "C50", "Italian", "Italian Game", "1. e4 e5 2. Nf3 Nc6 3. Bc4"),
    (4, "B20", "Sicilian", "Superseded", "1. e4 c5"),
    (5, "B20", "Sicilian", "Sicilian Defence", "1.e4 c5"),
    (6, "C00", "French", "French Defence", "1. e4 e6"),
    (7, "D00", "Queen Pawn", "Queen Pawn Game", "1. d4 d5"),
    (8, "D06", "Queen Pawn", "Queen Gambit", "1. d4 d5 2. c4"),
    (9, "A10", "English", "English, Main Line", "1. c4"),
    (10, None, None, None, None),
]
# Game move texts and the book row expected to label them (None: no label).
GAMES = [
    ("1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Ba4 Nf6", 2),
    ("1. e4 e5 2. Nf3 Nc6 3. Bc4", 3),
    ("1. e4 e5 2. Nf3 Nc6 3. d4", 1),
    ("1. e4 {[%clk 0:02:59.9]} 1... c5 {[%clk 0:02:58]} 2. Nf3", 5),
    ("1.e4 e6 2.d4", 6),
    ("1. e4 {a comment} d5", 0),
    ("1. d4 d5 2. c4 e6", 8),
    ("1. d4 d5 2. Bf4", 7),
    ("1. d4 Nf6", None),
    ("1. c4 e5", 9),
    ("1. Nf3 Nc6 2. e4 e5 3. Bb5", None),
    ("", None),
    (None, None),
]


def _book(spark, rows=BOOK):
    return spark.createDataFrame(rows, schemas.OPENING_BOOK)


def _games(spark):
    from gambit.functions import pgn_moves

    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(GAMES)], "id int, pgn string")
    return df.select("id", pgn_moves("pgn").alias("moves"))


def _expected_labels():
    by_ord = {r[0]: r for r in BOOK}
    return {i: (None if o is None else (by_ord[o][1], by_ord[o][2], by_ord[o][3])) for i, (_, o) in enumerate(GAMES)}


def _labels(df):
    return {r["id"]: (None if r["ply"] is None else (r["eco"], r["family"], r["opening"])) for r in df.collect()}


def test_book_depth_and_lookup(spark):
    book = _book(spark)
    assert O.book_depth(book).first()["depth"] == 6
    lookup = O.opening_lookup(book)
    assert lookup.count() == 9
    assert lookup.where(F.col("line") == "e4 c5").first()["name"] == "Sicilian Defence"
    empty = _book(spark, [])
    assert O.book_depth(empty).first()["depth"] == 1


def test_classify_opening_takes_the_longest_line(spark):
    lookup = O.opening_lookup(_book(spark))
    expected = _expected_labels()
    assert _labels(O.classify_opening(_games(spark), lookup)) == expected


def test_classify_opening_with_empty_book_keeps_every_game(spark):
    out = O.classify_opening(_games(spark), O.opening_lookup(_book(spark, [])))
    assert out.count() == len(GAMES)
    assert out.where(F.col("ply").isNotNull()).count() == 0


def test_blank_labels_still_win_when_longest(spark):
    rows = BOOK + [(11, "C61", None, "Bird", "1. e4 e5 2. Nf3 Nc6 3. Bb5 Nd4")]
    lookup = O.opening_lookup(_book(spark, rows))
    games = spark.createDataFrame([(0, ["e4", "e5", "Nf3", "Nc6", "Bb5", "Nd4", "Nxd4"])], "id int, moves array<string>")
    row = O.classify_opening(games, lookup).first()
    assert (row["eco"], row["family"], row["opening"], row["ply"]) == ("C61", None, "Bird", 6)


def _silver(spark, rows):
    return spark.createDataFrame(
        rows, "username string, time_class string, game_id string, date timestamp_ntz, user_rating int, win_loss string"
    )


def test_kpis_last_n_edge_cases(spark):
    d = dt.datetime
    rows = [
        ("ann", "blitz", "b1", d(2024, 1, 1), 1500, "win"),
        ("ann", "blitz", "b2", d(2024, 1, 2), 1510, "loss"),
        ("ann", "blitz", "b3", d(2024, 1, 3), 1490, "draw"),
        ("ann", "blitz", "b4", d(2024, 1, 4), 1495, "win"),
        ("ann", "blitz", "b5", d(2024, 1, 5), 1520, "other"),
        ("ann", "rapid", "r1", None, 1400, "loss"),
        ("ann", "rapid", "r2", d(2024, 1, 1), 1420, "win"),
        ("ann", "bullet", "u1", d(2024, 1, 1), 1300, "draw"),
        ("ann", "daily", "d1", d(2024, 1, 1), 1600, "win"),
        ("ann", "daily", "d2", d(2024, 1, 2), None, "win"),
        ("ann", None, "n1", d(2024, 1, 2), 1000, "win"),
    ]
    got = {r["time_class"]: r for r in R.player_kpis(_silver(spark, rows), last_n=3).collect()}
    b = got["blitz"]
    assert (b["current_rating"], b["rating_change_last_n"]) == (1520, 30)
    assert (b["win_count"], b["loss_count"], b["draw_count"], b["win_pct"]) == (2, 1, 1, 40.0)
    assert (b["win_count_last_n"], b["loss_count_last_n"], b["draw_count_last_n"], b["win_pct_last_n"]) == (1, 0, 1, 33.33)
    r = got["rapid"]
    assert (r["current_rating"], r["rating_change_last_n"], r["win_pct"], r["win_pct_last_n"]) == (1420, 20, 50.0, 50.0)
    u = got["bullet"]
    assert (u["current_rating"], u["rating_change_last_n"], u["win_pct"]) == (1300, 0, 0.0)
    dd = got["daily"]
    assert (dd["current_rating"], dd["rating_change_last_n"], dd["win_pct"]) == (None, None, 100.0)
    assert got[None]["current_rating"] == 1000


def test_top_openings_ties_and_null_opening(spark):
    rows = []
    spec = {"A": ["win"] * 3, "B": ["win", "loss"] + ["draw"] * 5, None: ["loss"], "C": ["win"], "D": ["win"], "E": ["win"], "F": ["draw"] * 9}
    for opening, results in spec.items():
        for k, res in enumerate(results):
            rows.append(("ann", "blitz", "white", opening, res))
    silver = spark.createDataFrame(rows, "username string, time_class string, color_played string, opening string, win_loss string")
    top = R.top_openings(R.opening_win_loss_pivot(silver), 5).collect()
    assert sorted((r["opening"] or "") for r in top) == sorted(["A", "B", "", "C", "D"])
    b = [r for r in top if r["opening"] == "B"][0]
    assert (b["win_count"], b["loss_count"], b["total_games"]) == (1, 1, 2)


def test_perspective_is_case_sensitive_and_defaults_to_black(spark):
    raw = spark.createDataFrame(
        [
            ("Ann", 2024, 1, dt.datetime(2024, 2, 1), 0, {"username": "ann", "rating": 1, "result": "win"}, {"username": "x", "rating": 2, "result": "resigned"}),
            ("ann", 2024, 1, dt.datetime(2024, 2, 1), 0, None, {"username": "ann", "rating": 3, "result": "agreed"}),
        ],
        "player string, archive_year int, archive_month int, landed_at timestamp, file_pos int, "
        "white struct<username:string,rating:int,result:string>, black struct<username:string,rating:int,result:string>",
    )
    got = {r["player"]: r for r in player_perspective(raw).collect()}
    assert (got["Ann"]["color_played"], got["Ann"]["user_rating"], got["Ann"]["victory_method"]) == ("black", 2, "resigned")
    assert (got["ann"]["color_played"], got["ann"]["user_rating"], got["ann"]["opponent_rating"]) == ("black", 3, None)


def test_current_bronze_keeps_latest_landing_and_one_copy(spark):
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    rows = [("ann", 2024, 1, t1, 0, "a"), ("ann", 2024, 1, t2, 0, "a2"), ("ann", 2024, 1, t2, 0, "a2"), ("ann", 2024, 1, t2, 1, "b")]
    raw = spark.createDataFrame(rows, "player string, archive_year int, archive_month int, landed_at timestamp, file_pos int, uuid string")
    got = sorted((r["file_pos"], r["uuid"]) for r in current_bronze(raw).collect())
    assert got == [(0, "a2"), (1, "b")]
