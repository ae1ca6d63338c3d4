"""Conversation repair against a search over all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from gambit.llm.conversations import cheapest_edits, repair_conversations, summarise_repairs

NEXT = {"": ("u", "u"), "s": ("u", "u"), "u": ("a", "a"), "a": ("u", "u")}


def search_edits(symbols: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair, first in the alphabet, trying every edit of every row."""

    @lru_cache(None)
    def best(i: int, last: str, inserts: int) -> tuple[int, str]:
        expected = "a" if last == "u" else "u"
        tried = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        add = lambda cost, edit, rest: tried.append((cost + rest[0], edit + rest[1]))
        if inserts:
            add(5, "I", best(i, expected, inserts - 1))
        if i < len(symbols):
            add(2, "D", best(i + 1, last, 2))
            if symbols[i] != "-":
                role, extra = symbols[i].lower(), 5 * symbols[i].isupper()
                if role == expected or (role == "s" and last == ""):
                    add(extra, "K", best(i + 1, role, 2))
                add(extra + 1, "R", best(i + 1, expected, 2))
        return min(tried, default=(10**9, ""))

    return best(0, "", 2)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(11)
    for _ in range(3000):
        symbols = "".join(c * rng.choice((1, 1, 1, 2, 6)) for c in rng.choices("uuaaso-UASO", k=rng.randint(0, 8)))
        assert cheapest_edits(symbols) == search_edits(symbols)[1], symbols


def test_long_runs():
    assert cheapest_edits("u" * 100_000) == "KR" * 50_000
    assert cheapest_edits("ua" * 50_000) == "K" * 100_000
    assert cheapest_edits("-" * 100_001) == "D" * 100_001


def _digest(*rows: str) -> str:
    return hashlib.sha256("\n".join(rows).encode()).hexdigest()


def test_rows_with_nulls_copies_and_missing_turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, None, None, None, "x"), (2, 3, "user", "Why?", "x"), (2, 3, "user", "Why?", "x"), (2, 6, "tool", "42.", "x"),
        (3, 0, "user", "and then", "x"),
    ]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(3)
    repaired = repair_conversations(data)
    report = {r["conv_id"]: tuple(r)[1:] for r in summarise_repairs(repaired).collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK", _digest("system:Be brief.", "user:Hello?", "assistant:Hello.")),
        2: (2, 1, 1, 0, 3, 5, "DKDR", _digest("user:Why?", "assistant:42.")),
        3: (0, 0, 0, 1, 0, 2, "D", _digest()),
    }
    assert [r["fault"] for r in repaired.where("conv_id = 2").collect()] == ["blank", None, "duplicate", None]


def test_inserted_turns(spark):
    talk = [(k, role, f"Turn {k}.") for k, role in enumerate(["system", "assistant", "user", "assistant", "user", "assistant", "user"])]
    data = spark.createDataFrame([(7, *t) for t in talk], "conv_id int, turn int, role string, text string")
    symbols = "sauauau"
    report = summarise_repairs(repair_conversations(data)).first()
    assert (report["cost"], report["audit"]) == search_edits(symbols)


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarise_repairs(repair_conversations(none)).count() == 0
