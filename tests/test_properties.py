"""Properties: opening matching equals a brute-force longest prefix; reports do not depend
on partitioning; a many-player run equals the union of single-player runs."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gambit import schemas
from gambit.operators import openings as O
from gambit.operators import reports as R
from gambit.plans.silver import silver_from_tables

TOKENS = ["e4", "e5", "d4", "d5", "Nf3", "Nc6", "c4", "(", "$1"]
lines = st.lists(st.sampled_from(TOKENS), min_size=1, max_size=4)
moves = st.one_of(st.none(), st.lists(st.sampled_from(TOKENS), min_size=0, max_size=6))


def _brute(book_rows, game_moves):
    best_by_line = {}
    for ord_, toks in enumerate(book_rows):
        best_by_line[tuple(toks)] = ord_
    best = None
    for toks, ord_ in best_by_line.items():
        if game_moves is not None and len(toks) <= len(game_moves) and tuple(game_moves[: len(toks)]) == toks:
            if best is None or len(toks) > best[0]:
                best = (len(toks), ord_)
    return None if best is None else f"n{best[1]}"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(book=st.lists(lines, min_size=0, max_size=6), games=st.lists(moves, min_size=1, max_size=6))
def test_classify_equals_brute_force(spark, book, games):
    book_df = spark.createDataFrame(
        [(i, "X", "F", f"n{i}", " ".join(f"{k + 1}. {t}" for k, t in enumerate(toks))) for i, toks in enumerate(book)],
        schemas.OPENING_BOOK,
    )
    games_df = spark.createDataFrame([(i, g) for i, g in enumerate(games)], "id int, moves array<string>")
    out = O.classify_opening(games_df, O.opening_lookup(book_df))
    got = {r["id"]: r["opening"] for r in out.collect()}
    assert len(got) == len(games)
    assert got == {i: _brute(book, g) for i, g in enumerate(games)}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_kpis_do_not_depend_on_shuffle_partitions(spark, data_root):
    silver = silver_from_tables(spark, os.path.join(data_root, "sf0.01"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(R.player_kpis(silver, 20))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(R.player_kpis(silver, 20))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_many_players_equal_union_of_single_players(spark, data_root):
    silver = silver_from_tables(spark, os.path.join(data_root, "sf0.001")).cache()
    together = _rows(R.player_kpis(silver, 20))
    players = [r[0] for r in silver.select("username").distinct().collect()]
    separate = []
    for p in players:
        separate += _rows(R.player_kpis(silver.where(F.col("username") == p), 20))
    assert together == sorted(separate, key=lambda row: tuple((v is None, str(v)) for v in row))
    silver.unpersist()
