"""Piece encoding: exact round trips, and n best segmentations equal to a full enumeration."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from corpus_pipeline import encode_pieces
from gambit.llm.pieces import SPACE, Pieces, decode, encode, encode_texts


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _all_segmentations(pieces, word):
    if not word:
        return [(0.0, ())]
    found = []
    for end in range(1, len(word) + 1):
        node = pieces.steps
        for character in word[:end]:
            node = node.get(character, {})
        entry = node.get("")
        if end == 1 and not entry:
            ids = tuple(pieces.byte_id[b] for b in word[0].replace(SPACE, " ").encode())
            entry = (pieces.byte_score * len(ids), ids)
        if entry:
            found += [(entry[0] + score, entry[1] + ids) for score, ids in _all_segmentations(pieces, word[end:])]
    return found


def test_best_segmentations_equal_full_enumeration(model_path):
    pieces = Pieces(model_path, 4)
    for text in ["the cat", "Thehat.", "a  b", "éau\n!!x", "\U0001F9FFok", "aaaaaaa", "x"]:
        every = sorted((-score for score, _ in _all_segmentations(pieces, SPACE + text.replace(" ", SPACE))))[:4]
        (batch,) = encode_texts(pa.array([text]), pieces)
        got = [batch["score"][0].as_py(), *(n["score"] for n in batch["next_best"][0].as_py())]
        assert got == pytest.approx([-s for s in every]), text


def test_round_trip_of_odd_texts(spark, model_path):
    texts = ["", None, " ", "  two  spaces ", "tab\tand\r\nline", "naïve ñ 漢字 \U0001F600", "\x00\x7f", "x" * 5000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = {r["doc_id"]: r for r in decode(encode(docs, model_path), model_path).collect()}
    assert [rows[i]["decoded"] for i in range(len(texts))] == [t or "" for t in texts]
    assert rows[0]["ids"] == [] and rows[8]["ids"] == rows[9]["ids"]
    assert encode(docs.where("false"), model_path).count() == 0


def test_last_stage_tells_whether_texts_are_restored(spark, model_path):
    docs = spark.createDataFrame([(1, "en", "s", " two  words"), (2, None, "s", None)], "doc_id long, lang string, source string, text string")
    assert [r["restored"] for r in encode_pieces(spark, docs, "").collect()] == [True, True]
