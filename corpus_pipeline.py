"""Turn raw documents into encoded training text, stage by stage.

Each stage takes the documents that the stage before it kept, and all but the
last return the columns of ``documents``. ``run`` writes what a stage returns to
the session's checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.language_id import UNKNOWN, fit_languages, identify_languages
from gambit.llm.mixing import mix_sources
from gambit.llm.near_dedup import near_duplicates
from gambit.llm.pieces import decode, encode
from gambit.llm.suffix_dedup import remove_repeated_bytes
from gambit.session import cut_lineage

#: Fifty words of five bytes each, the space included. Longer words make such a passage longer still.
REPEATED_BYTES = 250


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a language, and fill in the languages that are not known."""
    found = identify_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def remove_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of ``REPEATED_BYTES`` and more that still repeat out of the texts."""
    left = remove_repeated_bytes(docs, REPEATED_BYTES, whole_characters=True).select(F.col("doc_id").alias("left_id"), F.decode("kept", "UTF-8").alias("left_text"))
    new = {"text": F.col("left_text"), "n_chars": F.length("left_text").cast("long")}
    return docs.join(left, docs["doc_id"] == left["left_id"]).select(*[new.get(c, docs[c]).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights.

    A document appears as often as the mix takes its words, rounded to whole copies.
    """
    planned, parts = mix_sources(docs)
    taken = parts.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    copies = planned.join(taken, "doc_id").select(F.col("doc_id").alias("mixed_id"), F.round(F.col("taken") / F.col("size")).cast("int").alias("mix_copies"))
    repeated = docs.join(copies.where("mix_copies > 0"), docs["doc_id"] == copies["mixed_id"])
    return repeated.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*[docs[c] for c in docs.columns])


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts, and tell as ``restored`` whether their pieces give them back.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode(encode(docs.select("doc_id", "lang", "source", "text"), model, n_best=2), model)
    return decoded.withColumn("restored", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("text", "decoded")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", remove_repeats),
    ("source mix", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
