"""Approximate aggregates: distinct counts and percentiles with bounded error.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries),
built per partition and combined, so they need no exact shuffle of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.operators.games import other_side

# HyperLogLog++ relative standard deviation; 1% keeps the estimate within a few
# percent, and small counts are exact in practice (linear counting).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_opponents(bronze: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL opponent handles per archive owner."""
    opp = other_side("player").getField("username")
    return bronze.groupBy("player").agg(F.approx_count_distinct(opp, rsd).cast("double").alias("opponents_est"))


def approx_quantiles(df: DataFrame, value: str, group: str, probs: dict[str, float], cast: str) -> DataFrame:
    """Exact count and approximate percentiles of ``value`` per ``group``; NULL values are left out."""
    names = list(probs)
    q = F.percentile_approx(F.col(value), [probs[n] for n in names], QUANTILE_ACCURACY)
    out = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(group, "n", *[F.col("_q")[i].cast(cast).alias(n) for i, n in enumerate(names)])


def rating_quantiles(silver: DataFrame) -> DataFrame:
    return approx_quantiles(silver, "user_rating", "time_class", {"p10": 0.1, "p50": 0.5, "p90": 0.9}, "int")


def duration_quantiles(silver: DataFrame) -> DataFrame:
    return approx_quantiles(silver, "duration", "time_class", {"p50": 0.5, "p90": 0.9}, "double")
