"""Extract the main text of web pages as a maximum-scoring subsequence.

A page is a row of words and tags. Words score above zero and tags below it,
with weights learned from pages that mark their article themselves. One pass
finds the run with the highest sum: the content. Parts that are never content,
such as menus, forms or reader comments, are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never part of the main text.
SKIPPED_TAGS = frozenset(
    "aside button canvas datalist dialog footer form head iframe input menu nav noscript object select script style svg template textarea title".split()
)
#: Words in a class, id or role that mark an element as something else than content.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer form header masthead menu nav "
    "navbar navigation newsletter notice popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that stand inside a line of text; all others end a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output picture q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = ("script", "style", "textarea", "title", "noscript", "iframe", "template")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW_TAGS) + r")\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_MAIN = ("article", "main")


def _is_skipped(tag: str, attributes: str, in_main: bool, by_name: bool) -> bool:
    """Whether an element holds no content, by its tag or by the names it has; a header inside the article itself does."""
    if tag in SKIPPED_TAGS or (tag == "header" and not in_main):
        return True
    if not by_name or tag in ("html", "body", *_MAIN) or "=" not in attributes:
        return False
    return any(SKIPPED_NAMES & set(re.split(r"[^a-z]+", "".join(found).lower())) for found in _NAMES.findall(attributes))


def tokens(page: str, by_name: bool = True) -> Iterator[tuple[str, str]]:
    """("", text) and (tag, "") in page order, without skipped elements; end tags begin with a slash."""
    at, skipped, depth, in_main = 0, "", 0, 0
    for found in _TOKEN.finditer(page):
        if found.start() > at and not skipped:
            yield "", page[at : found.start()]
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        closing = found[2] == "/"
        if skipped:
            # An element that was never closed ends where its surroundings or the article begin or end.
            if tag == skipped and tag not in VOID_TAGS:
                depth += -1 if closing else 1
            if depth <= 0 or tag in _MAIN or (closing and tag == "body"):
                skipped = ""
                if tag not in _MAIN:
                    yield "/" + tag, ""
                    continue
            else:
                continue
        if tag in _MAIN:
            in_main = max(0, in_main + (-1 if closing else 1))
        if not closing and tag not in VOID_TAGS and not found[4].endswith("/") and _is_skipped(tag, found[4], in_main > 0, by_name):
            skipped, depth = tag, 1
            continue
        yield ("/" + tag if closing else tag), ""
    if at < len(page) and not skipped:
        yield "", page[at:]


def learn_weights(pages: DataFrame, sample: int = 2000) -> dict[str, float]:
    """Score of a word (key ``""``) and of each tag, from pages with an ``article`` or ``main`` element.

    At most ``sample`` different pages are learned from, those with the smallest
    hashes of their text. A weight is the logarithm of how much more often a token stands
    inside the marked part than outside. Words stay above zero and tags below.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch["html"]:
                inside = 0
                for tag, text in tokens(page):
                    if tag in _MAIN:
                        inside += 1
                    seen[tag, inside > 0] += 1 if tag else len(text.split())
                    if tag[1:] in _MAIN:
                        inside -= 1
        yield pd.DataFrame([(tag, inside, n) for (tag, inside), n in seen.items()], columns=["tag", "inside", "n"])

    marked = pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[ >]")).withColumn("key", F.xxhash64("html"))
    # Only the hashes are sorted; whole pages stay where they are.
    chosen = marked.select("key").distinct().orderBy("key").limit(sample)
    marked = marked.join(F.broadcast(chosen), "key", "left_semi").select("html")
    counts = {(r["tag"], r["inside"]): r["n"] for r in marked.mapInPandas(count, "tag string, inside boolean, n long").groupBy("tag", "inside").agg(F.sum("n").alias("n")).collect()}
    total = {side: 1 + sum(n for (_, inside), n in counts.items() if inside == side) for side in (True, False)}
    weights = {}
    for tag in {tag for tag, _ in counts} | {""}:
        odds = np.log((counts.get((tag, True), 0) + 1) / total[True]) - np.log((counts.get((tag, False), 0) + 1) / total[False])
        weights[tag] = float(max(odds, 1.0) if not tag else min(odds, -0.05))
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """The content of a page: one line for each block, with its white space folded and references decoded.

    Names such as ``content-with-sidebar`` may stand on what holds the content too.
    If nothing is left without the elements so named, they stay, and the scores alone decide.
    """
    return _best_run(list(tokens(page)), weights) or _best_run(list(tokens(page, by_name=False)), weights)


def _best_run(row: list[tuple[str, str]], weights: dict[str, float]) -> str:
    """Text of the run of words and tags with the highest sum."""
    best = total = 0.0
    start = first = last = 0
    for k, (tag, text) in enumerate(row):
        total += weights.get(tag, -0.05) if tag else weights[""] * len(text.split())
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, first, last = total, start, k + 1
    blocks, block = [], []
    for tag, text in [*row[first:last], ("p", "")]:
        if not tag:
            block.append(text)
        elif tag.lstrip("/") not in INLINE_TAGS and block:
            line = " ".join(html.unescape("".join(block)).split())
            if line:
                blocks.append(line)
            block = []
    return "\n".join(blocks)


def extract_main_text(page: Column, weights: dict[str, float]) -> Column:
    """Main text of an HTML column; empty for a null page or one without content."""

    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) if p else "" for p in pages], dtype=object)

    return F.pandas_udf(extract, "string")(page)
