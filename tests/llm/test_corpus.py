"""The corpus operators against brute-force versions, over small odd rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from gambit.llm import suffix_dedup
from gambit.llm.fingerprints import fingerprint, fingerprint_edits, likeness
from gambit.llm.hashing import winnow
from gambit.llm.language_id import fit_languages, identify_languages
from gambit.llm.main_text import extract_main_text, learn_weights, main_text
from gambit.llm.mixing import SLOT_WORDS, mix_sources
from gambit.llm.near_dedup import near_duplicates
from gambit.llm.substring_dedup import remove_repeated_passages
from gambit.llm.url_filter import filter_urls
from gambit.llm.vector_dedup import near_duplicate_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in "bdfglmnprst" for b in ("a", "é", "io", "un")]


def _made_up_texts():
    """Invented words: copies, near copies, shared passages, periodic and odd texts."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choices(VOCABULARY, k=n))
    base, passage = prose(300), prose(70)
    texts = [None, "", " \n ", "one", "One", "two words", "aaa " * 400, base, base, base.upper()]
    for _ in range(12):
        words = base.split()
        for k in rng.sample(range(300), rng.randint(1, 9)):
            words[k] = "X"
        texts.append(" ".join(words))
    texts += [f"{prose(rng.randint(0, 60))} {passage} {prose(rng.randint(0, 60))}" for _ in range(9)]
    return [*texts, *(prose(80) for _ in range(9)), prose(20000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * k, t, f"s{k % 4}" if k % 7 else None, "clash", 1) for k, t in enumerate(_made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, member string, count int").cache()


def _components(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("block", [256, 3])
def test_near_duplicates_equal_brute_force(docs, block):
    sets = {}
    for r in docs.collect():
        w = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), r["text"] or ""))
        sets[r["doc_id"]] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = {i: (len(sets[i]), c, c == i) for i, c in _components(sets, linked).items()}
    assert {r[0]: tuple(r[1:]) for r in near_duplicates(docs, percent=85, block=block).collect()} == expected


def _covered(texts, length):
    seen = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    return {i: [any(seen[t[s : s + length]] > 1 for s in range(max(0, k - length + 1), min(k, len(t) - length) + 1)) for k in range(len(t))] for i, t in texts.items()}


def test_repeated_passages_equal_brute_force(docs):
    words = {r["doc_id"]: tuple((r["text"] or "").encode().split()) for r in docs.collect() if len(r["text"] or "") < 9000}
    covered = _covered(words, 35)
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs, 35).collect()}
    assert len(got) == docs.count()
    for i, w in words.items():
        assert got[i]["n_units"] == len(w)
        assert bytes(got[i]["kept"]) == b" ".join(x for x, gone in zip(w, covered[i]) if not gone)


@pytest.mark.parametrize("block", [4096, 3])
def test_repeated_bytes_equal_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect() if len(r["text"] or "") < 9000}
    covered = _covered(texts, 100)
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeated_bytes(docs, 100).collect()}
    assert {i: got[i] for i in texts} == {i: bytes(b for b, gone in zip(t, covered[i]) if not gone) for i, t in texts.items()}


def test_large_groups_of_suffixes_are_sorted_in_shards(monkeypatch):
    rng = random.Random(3)
    pieces = [bytes(rng.choices(b"ab", k=rng.randint(12, 40))) for _ in range(120)]
    windows = Counter(p[k : k + 12] for p in pieces for k in range(len(p) - 11))
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 500)
    found = [np.zeros(len(p) - 11, bool) for p in pieces]
    for row, flags in suffix_dedup._group_repeats(pieces, 12):
        found[row] |= flags
    assert [f.tolist() for f in found] == [[windows[p[k : k + 12]] > 1 for k in range(len(p) - 11)] for p in pieces]


def test_suffix_arrays_and_common_prefixes():
    rng = np.random.default_rng(1)
    for _ in range(40):
        data = rng.integers(0, rng.integers(1, 5), rng.integers(1, 150)).astype(np.uint8)
        raw = data.tobytes()
        order, rank = suffix_dedup.suffix_array(data)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = suffix_dedup.common_prefixes(data, order, rank, np.array([0]), 30)
        for a, b in zip(order[:-1], order[1:]):
            same = next((k for k, (x, y) in enumerate(zip(raw[a:], raw[b:])) if x != y), min(len(raw) - a, len(raw) - b))
            assert shared[b] == min(same, 30)


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((6, 16))
    rows = [(k, (base[k % 6] + rng.standard_normal(16) * 0.12).tolist(), k % 2) for k in range(200)]
    rows += [(200 + k, rows[3][1], 1) for k in range(5)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1), (304, rows[3][1], None), (305, [1.0], 1), (306, [], 1)]
    usable = {i: np.array(v) for i, v, label in rows if i < 300}
    label = {i: lab for i, _, lab in rows}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    linked = [(a, b) for a in usable for b in usable if a < b and label[a] == label[b] and cosine(usable[a], usable[b]) >= 0.98]
    count = Counter(i for pair in linked for i in pair)
    expected = {i: (count[i], c, c == i) for i, c in _components(label, linked).items()}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(vectors).collect()} == expected and linked


def test_mix_meets_targets(docs):
    documents, parts = mix_sources(docs)
    size = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in docs.collect()}
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target = Counter(), {}
    of_doc = Counter()
    for r in parts.collect():
        taken[source[r["doc_id"]]] += r["words"]
        of_doc[r["doc_id"]] += r["words"]
    for r in documents.collect():
        assert r["size"] == size[r["doc_id"]] and of_doc[r["doc_id"]] <= 2 * r["size"]
        target[source[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())


def test_every_part_of_the_mix_has_the_target_shares(docs):
    documents, parts = mix_sources(docs)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    target = {source[r["doc_id"]]: r["target"] for r in documents.collect()}
    mixed, taken = sorted(parts.collect(), key=lambda r: (r["slot"], r["doc_id"])), Counter()
    slots = Counter()
    for r in mixed:
        slots[r["slot"]] += r["words"]
        taken[source[r["doc_id"]]] += r["words"]
        total = sum(taken.values())
        # Text that came source by source would be off by thousands of words.
        assert all(abs(taken[s] - total * t / sum(target.values())) <= 4 * SLOT_WORDS for s, t in target.items())
    assert sorted(slots.values())[len(target)] == max(slots.values()) == SLOT_WORDS and len(slots) > 50


def test_winnowing_takes_the_rightmost_smallest():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 9, 300).astype(np.uint64) << np.uint64(24)
    assert winnow(hashes, 7).tolist() == [max(range(k, k + 7), key=lambda p: (-int(hashes[p]), p)) for k in range(294)]


def test_edited_texts_and_fingerprints(docs):
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    ids = sorted(text)
    for r in fingerprint_edits(docs, parts=5).collect():
        old, new = text[r["doc_id"]], text[ids[(ids.index(r["doc_id"]) + 1) % len(ids)]]
        tail = len(old) // 4
        assert r["edited_sha256"] == hashlib.sha256((old[: len(old) - tail] + new[:tail]).encode()).hexdigest()
        assert r["positions"] == fingerprint(old)[1].tolist() and 0 <= r["near_edited"] <= 1
    assert fingerprint_edits(docs.where("false")).count() == 0


def test_short_texts_stay_alike_when_their_end_changes():
    rng = random.Random(8)
    for n in [*range(1, 100)] * 5:
        old = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
        new = old[: n - n // 4] + "#" * (n // 4)
        assert likeness(fingerprint(old)[0], fingerprint(new)[0]) > 0, (old, new)


def test_url_rules_and_listed_urls(spark):
    urls = [None, "no scheme", "http://A.Example.ORG/es/1?x=/en/", "https://example.org/en/12", "https://example.org", "http://www.bad.net/a/?utm_source=f#t", "http://bad.net/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.net/a",), (None,)], "url string")
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1")]
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, listed, rules).orderBy("page_id").collect()]
    assert got == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "", None, "allow"),
        ("www.bad.net", "/a/", None, "block"),
        ("bad.net", "/b", None, "allow"),
    ]


def test_main_text_leaves_out_what_is_not_content(spark):
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><nav><a>Home</a></nav><div class='cookie-notice'>We bake</div>"
        "<article><h1>Head &amp; line</h1><p>First  <b>bold</b>\n text.</p><aside>See also</aside><p>Second&nbsp;part.</p></article>"
        "<section id='comments'><p>A reader says so and says it at great length</p></section><form>Name</form><footer>&copy; x</footer></body></html>"
    )
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<p>only &lt;this",)], "html string")
    weights = learn_weights(pages)
    got = [r[0] for r in pages.select(extract_main_text(pages["html"], weights)).collect()]
    assert got == ["Head & line\nFirst bold text.\nSecond part.", "", "", "only <this"]


def test_content_in_an_element_named_for_something_else():
    weights = {"": 1.0, "a": -3.0, "/a": -3.0}
    links = "<div>" + "<a href='/x'>More</a>" * 9 + "</div>"
    page = f"<body><div class='content-with-sidebar'>{links}<h2>Title</h2><p>The text itself, at some length.</p>{links}</div></body>"
    assert main_text(page, weights) == "Title\nThe text itself, at some length."
    assert main_text("<p>Text.</p><div class='comments'><p>A reader says so at great length.</p></div>", weights) == "Text."
    assert main_text("<p>" + "long " * 200_000 + "</p>", weights) == ("long " * 200_000).strip()


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    model = fit_languages(docs.where("doc_id % 2 = 0"))
    scored = identify_languages(docs.where("doc_id % 2 = 1"), model).selectExpr("avg(int(lang = lang_pred))", "min(score)", "max(score)").first()
    assert scored[0] > 0.97 and 0 <= scored[1] <= scored[2] <= 1
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {tuple(r) for r in identify_languages(odd, model).select("lang_pred", "score").collect()} == {("und", 0.0)}
