"""Outcome model: predicts win, draw or loss from ratings, colour and time class.

A multinomial logistic regression (Spark MLlib) is trained on a random 80% of
the decisive-or-drawn games with both ratings known and scored on the other
20%. Training is distributed (gradient aggregation over partitions).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = ["win", "draw", "loss"]
SEED = 42
TRAIN_SHARE = 0.8


def outcome_features(silver: DataFrame) -> DataFrame:
    usable = silver.where(
        F.col("win_loss").isin(*OUTCOMES) & F.col("user_rating").isNotNull() & F.col("opponent_rating").isNotNull()
    )
    label = F.when(F.col("win_loss") == "win", 0.0).when(F.col("win_loss") == "draw", 1.0).otherwise(2.0)
    return usable.select(
        "username",
        "game_id",
        "date",
        F.coalesce("time_class", F.lit("unknown")).alias("tc"),
        "time_class",
        "color_played",
        "user_rating",
        "opponent_rating",
        "win_loss",
        label.alias("label"),
        ((F.col("user_rating") - F.col("opponent_rating")) / F.lit(400.0)).alias("diff"),
        ((F.col("user_rating") + F.col("opponent_rating")) / F.lit(4000.0)).alias("level"),
        (F.col("color_played") == "white").cast("double").alias("white"),
    )


def fit_and_score(silver: DataFrame, seed: int = SEED) -> DataFrame:
    """Held-out games with the actual outcome, the predicted one and the three probabilities."""
    data = outcome_features(silver)
    # A game can stand in both players' archives: all its rows go to the same side.
    game = F.coalesce("game_id", F.concat_ws("|", "username", F.col("date").cast("string")))
    in_training = F.pmod(F.xxhash64(game, F.lit(seed)), F.lit(1000)) < round(1000 * TRAIN_SHARE)
    train, test = data.where(in_training), data.where(~in_training)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="tc", outputCol="tc_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["tc_idx"], outputCols=["tc_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["diff", "level", "white", "tc_vec"], outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=100, regParam=1e-4),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability"))
    names = F.array(*[F.lit(o) for o in OUTCOMES])
    return scored.select(
        "username",
        "game_id",
        "date",
        "time_class",
        "color_played",
        "user_rating",
        "opponent_rating",
        "win_loss",
        names[F.col("prediction").cast("int")].alias("predicted"),
        F.col("p")[0].alias("p_win"),
        F.col("p")[1].alias("p_draw"),
        F.col("p")[2].alias("p_loss"),
    )
