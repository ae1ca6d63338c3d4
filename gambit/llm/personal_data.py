"""Find e-mail and IP addresses, card and phone numbers in texts, disguised ones too.

Plain identifiers are found in the text as it is. Disguised ones are found in a
rewritten copy: transducers replace look-alike characters, spelled digits and
written-out ``at`` and ``dot``, and keep for each character the stretch of the
source that it stands for. Spans always refer to the source, in code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm import texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # index of its kind, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBERS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, ``@`` and a domain with a dot. Walks from each ``@`` outwards, so long words cost no more than short ones."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > low and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            low = domain.end()
        at = text.find("@", at + 1)


def _luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """All identifiers written plainly, those of one kind not overlapping, by start and kind."""
    found = [(0, *span) for span in _emails(text)]
    for m in _ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m.group().split(".")):
            found.append((1, *m.span()))
    for m in _NUMBERS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NO_DIGIT.sub("", m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NO_DIGIT.sub("", m.group())) <= 15:
            found.append((3, *m.span()))
    return sorted(found, key=lambda s: (s[1], s[0]))


#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X", "І": "I", "Ѕ": "S", "Ј": "J",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d", "һ": "h", "ԛ": "q", "ԝ": "w",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
    "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "υ": "u", "ı": "i", "ɑ": "a", "ɡ": "g",
}
#: Digits as English, German, French and Spanish spell them.
SPELLED_DIGITS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}

_DIGIT_WORD = "|".join(SPELLED_DIGITS)
_LABEL = r"[A-Za-z0-9-]+"
_DIGITS_OF_OTHER_SCRIPTS = "".join(c for c in map(chr, range(128, 0x10000)) if c.isdecimal())
# Soft hyphens and marks without width; spaces, hyphens and full-width forms that stand for ASCII.
_ODD = re.compile(rf"[\u00ad\u200b-\u200f\u2060\ufeff\u00a0\u2000-\u200a\u202f\u3000\u2010-\u2015\u2212\uff01-\uff5e{''.join(LOOK_ALIKES)}{_DIGITS_OF_OTHER_SCRIPTS}]")
_DIGIT_RUN = re.compile(rf"\b(?:{_DIGIT_WORD})(?:[ -](?:{_DIGIT_WORD}))+\b", re.IGNORECASE)
_IN_BRACKETS = re.compile(r"[(\[{<] ?(?:at|ät|arroba|arobase|@|dot|punkt|punto|point|\.)", re.IGNORECASE)


def _plain(m: re.Match) -> str:
    c = m.group()
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    if "\uff01" <= c <= "\uff5e":
        return chr(ord(c) - 0xFEE0)
    if c.isdecimal():
        return str(int(c))
    return " " if c.isspace() else "-" if c in "\u2010\u2011\u2012\u2013\u2014\u2015\u2212" else ""


def _digits(m: re.Match) -> str:
    return "".join(SPELLED_DIGITS[word] for word in re.split("[ -]", m.group().lower()))


def _spells_digits(text: str) -> bool:
    return not SPELLED_DIGITS.keys().isdisjoint(text.lower().replace("-", " ").split(" "))


#: Transducers, applied in this order: a quick test of whether a text may need one, what it looks for, and what that stands for.
TRANSDUCERS = [
    (lambda text: not text.isascii(), _ODD, _plain),
    (_spells_digits, _DIGIT_RUN, _digits),
    (lambda text: "lus " in text or "LUS " in text or "ás " in text, re.compile(r"\b(?:plus|más) (?=[0-9])", re.IGNORECASE), lambda m: "+"),
    (_IN_BRACKETS.search, re.compile(r" ?[(\[{<] ?(?:at|ät|arroba|arobase|@) ?[)\]}>] ?", re.IGNORECASE), lambda m: "@"),
    (_IN_BRACKETS.search, re.compile(r" ?[(\[{<] ?(?:dot|punkt|punto|point|\.) ?[)\]}>] ?", re.IGNORECASE), lambda m: "."),
    (lambda text: " dot " in text.lower(), re.compile(rf" at (?<=[A-Za-z0-9] at )(?={_LABEL}(?:\.{_LABEL})* dot {_LABEL})", re.IGNORECASE), lambda m: "@"),
    (lambda text: " dot " in text.lower(), re.compile(r" dot (?<=[A-Za-z0-9] dot )(?=[A-Za-z0-9])", re.IGNORECASE), lambda m: "."),
]


def rewrite(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """(copy, starts, ends) after all transducers: character i stands for text[starts[i]:ends[i]]; None if nothing changes."""
    starts = ends = None
    for needed, pattern, replace in TRANSDUCERS:
        if not needed(text):
            continue
        at, copy, first, last = 0, [], [], []
        for m in pattern.finditer(text):
            if starts is None:
                starts = np.arange(len(text))
                ends = starts + 1
            new = replace(m)
            copy += [text[at : m.start()], new]
            first += [starts[at : m.start()], np.full(len(new), starts[m.start()])]
            last += [ends[at : m.start()], np.full(len(new), ends[m.end() - 1])]
            at = m.end()
        if copy:
            text = "".join([*copy, text[at:]])
            starts, ends = np.concatenate([*first, starts[at:]]), np.concatenate([*last, ends[at:]])
    return None if starts is None else (text, starts, ends)


def disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers of the rewritten copy as spans of the source, without those that lie within a plain one of their kind."""
    copy = rewrite(text)
    if copy is None:
        return []
    new, starts, ends = copy
    found = []
    for kind, start, end in identifiers(new):
        span = (kind, int(starts[start]), int(ends[end - 1]))
        if kind == 0 and not new[start:end].rsplit(".", 1)[1].isalpha():
            continue  # prices and scores after an "at"
        if not any(k == kind and a <= span[1] and span[2] <= b for k, a, b in plain):
            found.append(span)
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))


def _find(column: pa.Array) -> pa.Array:
    rows = []
    for text in column.to_pylist():
        plain = identifiers(text or "")
        spans = [(*s, False) for s in plain] + [(*s, True) for s in disguised(text or "", plain)]
        rows.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in sorted(spans, key=lambda s: (s[1], s[0]))])
    return pa.array(rows, _SPANS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, with ``spans``: the identifiers in ``text`` by start and kind.

    A span has its ``kind``, ``start`` and ``end`` (exclusive) in code points, and
    whether it was ``disguised``. Texts that are null or empty have none. Spans of
    different kinds may overlap, and a disguised span may contain a plain one. A
    column named ``spans`` is replaced.
    """
    texts.bound_batches(docs.sparkSession)
    return docs.withColumn("spans", F.arrow_udf(_find, "array<struct<kind: string, start: int, end: int, disguised: boolean>>")(F.col("text")))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
