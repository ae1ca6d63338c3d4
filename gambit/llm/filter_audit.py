"""Audit how filters interact: what each removes in every order in which they could run.

Documents are first counted by the set of filters that they fail, so the audit
itself works on at most 32 counts for each part of the corpus, however large it is.
A recursive query then extends each sequence of filters by every filter not yet in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.session import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DUPLICATE = "E"


def text_faults(text: str = "text") -> dict[str, str]:
    """SQL conditions on a text that fails: A few words, B repeated words, C capitals, D symbols."""
    words = rf"filter(split(coalesce({text}, ''), '[\\x20\\x09-\\x0D]+'), w -> w != '')"
    return {
        "A": f"size({words}) < 100",
        "B": f"100 * size(array_distinct({words})) < 80 * size({words})",
        "C": f"100 * (length({text}) - length(translate({text}, '{UPPER}', ''))) > 10 * length({text})",
        "D": f"{text} rlike '[#$%&*|]'",
    }


def count_by_faults(docs: DataFrame, labels: DataFrame, faults: dict[str, str]) -> DataFrame:
    """(part, cells): for each language, how many documents fail exactly which filters.

    A cell holds the set of failed filters as bits (``mask``), the documents, and
    how many of them have ``quality`` 1 and ``toxic`` 1. The filter after those of
    ``faults`` fails texts that a document with a smaller ``doc_id`` has too. Only
    hashes, bits and ids are shuffled. Copies are counted in groups, and not
    gathered, however many there are.
    """
    bits = [F.when(F.coalesce(F.expr(condition), F.lit(False)), 1 << k).otherwise(0) for k, condition in enumerate(faults.values())]
    repeat = 1 << len(faults)
    seen = docs.select(
        F.col("doc_id").alias("id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("hash"),
        reduce(Column.bitwiseOR, bits).alias("mask"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    marked = seen.join(marks, "id", "left").na.fill(0, ["good", "bad"])
    copies = marked.groupBy("hash", "part", "mask", "good", "bad").agg(F.count(F.lit(1)).alias("docs"), F.min("id").alias("first"))
    original = (F.expr("first = min(first) over (partition by hash)")).cast("long")
    split = copies.withColumn("original", original).withColumn(
        "cell", F.explode(F.array(F.struct("mask", F.col("original").alias("docs")), F.struct((F.col("mask") + repeat).alias("mask"), (F.col("docs") - F.col("original")).alias("docs"))))
    )
    counts = split.where("cell.docs > 0").groupBy("part", "cell.mask").agg(
        F.sum("cell.docs").alias("docs"), F.sum(F.expr("cell.docs * good")).alias("good"), F.sum(F.expr("cell.docs * bad")).alias("toxic")
    )
    return counts.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))


def _total(value: str, condition: str) -> str:
    return f"aggregate(cells, 0L, (n, c) -> n + if({condition}, c.{value}, 0L))"


STEPS_SQL = f"""
WITH RECURSIVE letters AS (SELECT letter, shiftleft(1, bit) AS bit FROM (SELECT posexplode(split(:letters, '')) AS (bit, letter))),
steps AS (
  SELECT part, cells, '' AS prefix, 0 AS applied, 0 AS step,
    0L AS kept, 0L AS removed, 0L AS redundant, 0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
  FROM {{cells}}
  UNION ALL
  SELECT part, cells, prefix || letter, applied | bit, step + 1,
    {_total("docs", "c.mask & (applied | bit) = 0")},
    {_total("docs", "c.mask & applied = 0 AND c.mask & bit != 0")},
    {_total("docs", "c.mask & applied != 0 AND c.mask & bit != 0")},
    {_total("docs", "c.mask = bit")},
    {_total("good", "c.mask & applied = 0 AND c.mask & bit != 0")},
    {_total("toxic", "c.mask & applied = 0 AND c.mask & bit != 0")}
  FROM steps JOIN letters ON applied & bit = 0)
SELECT * EXCEPT (cells) FROM steps WHERE step > 0
"""

ORDERS_SQL = """
WITH shares AS (
  SELECT part, right(prefix, 1) AS letter, sum(removed * factorial(:filters - step)) AS shapley FROM {steps} GROUP BY ALL),
orders AS (SELECT part, prefix AS filter_order FROM {steps} WHERE step = :filters)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley
FROM orders JOIN {steps} USING (part) JOIN shares USING (part)
WHERE startswith(filter_order, prefix) AND letter = right(prefix, 1)
"""


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each language, order of the filters A to E, and step: what the step's filter does there.

    ``kept`` documents pass all filters so far, ``removed`` ones fail this filter
    first, ``redundant`` ones were removed before, ``unique_fails`` fail no other
    filter. ``good_lost`` and ``toxic_lost`` count removed documents so labelled.
    ``shapley`` is what the filter removes, summed over all orders.

    A null text counts as empty, a null language as the empty string, a document
    without a label as neither good nor toxic. No documents give no rows. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    # The number of sequences grows with the languages alone; Spark's own limit is a million rows.
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    faults = text_faults()
    cells = cut_lineage(count_by_faults(docs, labels, faults), "filter-cells")
    steps = cut_lineage(spark.sql(STEPS_SQL, args={"letters": "".join(faults) + DUPLICATE}, cells=cells), "filter-steps")
    return spark.sql(ORDERS_SQL, args={"filters": len(faults) + 1}, steps=steps)
