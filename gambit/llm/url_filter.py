"""Filter pages by URL: rules for hosts and paths, and a list of unwanted URLs.

A blocked Bloom filter of the listed URLs passes those that may be listed to an
exact join, which removes the false positives. The filter is a small table of
64-bit blocks, so most URLs never reach the join with the list itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.session import cut_lineage

KEYS_PER_BLOCK = 4
BITS_PER_KEY = 5
#: Words in a host name that tell of a trade not wanted in training text.
UNWANTED_HOST_WORDS = ("adult", "casino", "gambling", "pills", "porn", "viagra", "xxx")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """The URL without scheme, ``www.`` or ``m.``, tracking parameters, fragment and closing slash; null if it has no host."""
    name = F.regexp_replace(host(url), r"^(www|m)\.", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_[a-z]+|ref|gclid|fbclid)(=|$)")))
    rest = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(name != "", F.concat(name, F.regexp_replace(path(url), "/+$", ""), rest))


def _rule(rules: list[tuple[str, str, str]], name: Column, way: Column) -> Column:
    """(verdict, rule) of the longest rule that fits, or null."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [
        F.when(((name == h) | name.endswith("." + h)) & way.startswith(p), F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule")))
        for v, h, p in longest
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict: string, rule: string>")


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    return reduce(lambda a, b: a.bitwiseOR(b), [F.expr(f"shiftleft(1L, int(shiftrightunsigned(mark, {6 * k}) & 63))") for k in range(BITS_PER_KEY)])


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every page.

    ``pages`` has ``page_id`` and ``url``, ``listed`` has ``url``; other columns
    are ignored. ``rules`` are (``allow`` or ``block``, host, path): a rule fits
    its host and all its subdomains where the path begins with the rule's, and
    the longest that fits decides. Without one, a page is blocked if its
    canonical URL is that of a listed URL, and allowed otherwise; a null URL or
    one without ``://`` has an empty host and path and is allowed.
    """
    names = cut_lineage(listed.select(canonical(F.col("url")).alias("name")).where("name is not null").distinct(), "listed-urls")
    blocks = names.count() // KEYS_PER_BLOCK + 1
    keyed = lambda rows: rows.withColumn("cell", F.pmod(F.xxhash64("name"), F.lit(blocks))).withColumn("mark", F.xxhash64(F.lit("mark"), "name"))
    bloom = cut_lineage(keyed(names).groupBy("cell").agg(F.bit_or(_bits(F.col("mark"))).alias("filled")), "url-filter")
    asked = keyed(
        pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), canonical(F.col("url")).alias("name"))
    )
    passed = F.coalesce(F.col("filled").bitwiseAND(_bits(F.col("mark"))) == _bits(F.col("mark")), F.lit(False)) & F.col("name").isNotNull()
    # URLs that the filter stops get keys of their own, which match nothing and spread evenly.
    sought = asked.join(bloom, "cell", "left").withColumn("name", F.when(passed, F.col("name")).otherwise(F.concat(F.lit(" "), F.col("page_id").cast("string"))))
    judged = sought.join(names.withColumn("listed", F.lit(True)), "name", "left").withColumn("fit", _rule(rules, F.col("host"), F.col("path")))
    listed_url = F.coalesce("listed", F.lit(False))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(listed_url, "block").otherwise("allow")).alias("verdict"),
        listed_url.alias("listed"),
    )


def urls_of_unwanted_hosts(pages: DataFrame, words: tuple[str, ...] = UNWANTED_HOST_WORDS) -> DataFrame:
    """(url): URLs whose host name has one of ``words`` as a part between dots and hyphens."""
    return pages.where(host(F.col("url")).rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")).select("url")
