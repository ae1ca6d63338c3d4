"""Openings of games, looked up in a book."""

from __future__ import annotations

from pyspark.sql import functions as F

from gambit.operators.openings import classify_opening, opening_lookup


def test_filter_on_labels_does_not_copy_the_search(spark, capsys):
    # Made-up book lines: 1. m0 to 1. m63.
    book = spark.createDataFrame([(k, "A00", "f", f"line {k}", f"1. m{k}") for k in range(64)], "book_ord int, eco string, family string, name string, pgn string")
    games = spark.createDataFrame([(1, ["m7", "x"]), (2, ["x", "m7"]), (3, [])], "id int, moves array<string>")
    unlabelled = classify_opening(games, opening_lookup(book)).where(F.col("ply").isNull())
    assert {row["id"] for row in unlabelled.collect()} == {2, 3}
    unlabelled.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert plan.count("scalar-subquery") < 100
