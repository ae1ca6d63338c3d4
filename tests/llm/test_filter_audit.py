"""The filter audit against running the filters in every order. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from gambit.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _documents():
    rng = random.Random(13)
    words = lambda n, kinds: " ".join(rng.choices([f"word{k}" for k in range(kinds)], k=n))
    texts = [None, "", "\n ", "A & B", "LOUD " * 120, words(150, 20), words(150, 9000), words(99, 9000), words(100, 9000)]
    return [(k, rng.choice(texts + [words(120, 5000) + " #1"]), rng.choice(["de", "", None, "fr"])) for k in range(90)]


def test_every_order(spark):
    docs = _documents()
    labels = [(k, k % 2 if k % 5 else None, k % 3 % 2) for k in range(0, 90, 2)]
    marks = {k: (good == 1, toxic == 1) for k, good, toxic in labels}
    first, parts = {}, {}
    for k, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        first.setdefault(text, k)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] != k,
        }
        parts.setdefault(lang or "", []).append(({f for f in failed if failed[f]}, *marks.get(k, (False, False))))
    expected, shares = {}, {}
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                removed, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                redundant = sum(f in r[0] and bool(r[0] & set(order[: step - 1])) for r in rows)
                only = sum(r[0] == {f} for r in rows)
                expected[part, order, step] = (len(left), len(removed), redundant, only, sum(r[1] for r in removed), sum(r[2] for r in removed))
                shares[part, f] = shares.get((part, f), 0) + len(removed)

    data = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, lang string, part string")
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(data.repartition(5), marked).collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == expected and len(found) == len(expected)
    assert all(r["shapley"] == shares[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
    assert audit_filters(data.limit(0), marked).count() == 0
