"""Finding personal data against plain patterns. All names and numbers are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from gambit.llm.personal_data import KINDS, disguised, find_personal_data, identifiers, written
from gambit.llm.queries import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def by_patterns(text: str) -> list[tuple[int, int, int]]:
    count = lambda m: len(re.sub("[^0-9]", "", m.group()))
    found = [(0, *m.span()) for m in EMAIL.finditer(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 14 <= count(m) <= 19 and _luhn(re.sub("[^0-9]", "", m.group()))]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 10 <= count(m) <= 15]
    return sorted(found, key=lambda s: (s[1], s[0]))


@pytest.mark.parametrize("letters", ["a@.1- 2+(0é_9", "0123456789 -.+"])
def test_plain_identifiers(letters):
    rng = random.Random(12)
    for _ in range(20_000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        assert identifiers(text) == by_patterns(text), text


@pytest.mark.parametrize(
    "kind, text",
    [
        ("email", "write to <jo.doe (at) example (dot) com> now"),
        ("email", "<jo at mail dot example dot com>"),
        ("email", "so: <раураl@ехаmple.com>"),
        ("email", "<jo​doe@example.com>"),
        ("phone", "call <plus four nine one five one two three four five six seven>!"),
        ("phone", "call <+49 (0) one seven one 2 3 4 five six seven eight 9>"),
        ("ip", "at <192 dot 168 dot 1 dot 1> or so"),
        ("card", "no. <４111 １１１１ 1111 1111>"),
        (None, "look at example.com, 3 at 5 dot 99, one two three, deux points"),
    ],
)
def test_disguised_identifiers(kind, text):
    start, end = text.find("<"), text.rfind(">") - 1
    text = text.replace("<", "").replace(">", "")
    assert disguised(text, identifiers(text)) == ([(KINDS.index(kind), start, end)] if kind else [])


def test_table_with_odd_rows(spark):
    long = "a" * 3_000_000 + "@" + "b" * 1000
    rows = [(1, None), (2, ""), (3, "é jo@example.com, jo@example.com"), (4, long), (5, long + ".com"), (5, long + ".com")]
    data = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string")
    found = find_personal_data(data).withColumn("all", written("spans"))
    assert [r["all"] for r in found.orderBy("doc_id").collect()] == ["", "", "email:2:16,email:18:32", "", *["email:0:3001005"] * 2]
    assert find_personal_data(data.limit(0)).count() == 0


def test_report_of_a_table(spark, tmp_path):
    texts = [None, "jo@example.com or +49 171 2345678", "jo (at) example.com"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    assert [tuple(r)[1:] for r in personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()] == [
        (0, 0, 0, 0, digest(""), ""),
        (1, 0, 0, 1, digest("email:0:14,phone:18:33"), "email:0:14,phone:18:33"),
        (0, 0, 0, 0, digest(""), "email:0:19"),
    ]
