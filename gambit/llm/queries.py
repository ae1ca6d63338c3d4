"""The corpus jobs: each reads its table from a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85% of their five-word shingles."""
    from gambit.llm.near_dedup import near_duplicates

    return near_duplicates(_table(spark, tables_dir, "documents"), words=5, percent=85)


def _removed() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words and more that repeat, and report what is left of each document."""
    from gambit.llm.substring_dedup import remove_repeated_passages

    left = remove_repeated_passages(_table(spark, tables_dir, "documents"), length=35)
    return left.select("doc_id", F.col("n_units").alias("n_words"), _removed().alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove strings of 400 bytes and more that repeat, and report what is left of each document."""
    from gambit.llm.suffix_dedup import remove_repeated_bytes

    left = remove_repeated_bytes(_table(spark, tables_dir, "documents"), length=400)
    return left.select(
        "doc_id",
        F.col("n_units").alias("n_bytes"),
        _removed().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings of equal label with a cosine of 0.98 or more."""
    from gambit.llm.vector_dedup import near_duplicate_vectors

    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.98)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to source weights 3, 1, 2, at 150% of their words, and report what each gives."""
    from gambit.llm.mixing import mix_sources

    documents, parts = mix_sources(_table(spark, tables_dir, "documents"), weights=(3, 1, 2), total=1.5, most=2.0)
    taken = parts.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and by the list of URLs on unwanted hosts."""
    from gambit.llm.url_filter import filter_urls, urls_of_unwanted_hosts

    pages = _table(spark, tables_dir, "pages")
    return filter_urls(pages, urls_of_unwanted_hosts(pages), URL_RULES)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents and edited versions of them, and compare these and neighbours."""
    from gambit.llm.fingerprints import fingerprint_edits

    return fingerprint_edits(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("hashes")).alias("fingerprint"),
        F.lower(F.hex("edited_hashes")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, after learning from three quarters of those with a known one."""
    from gambit.llm.language_id import fit_languages, identify_languages

    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of all pages, with weights learned from pages that mark their article."""
    from gambit.llm.main_text import extract_main_text, learn_weights

    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    text = extract_main_text(F.col("html"), learn_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into their three best segmentations, and decode the best again.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    from gambit.llm.pieces import decode, encode

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, model, n_best=3), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "ids",
        "score",
        "next_best",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in all documents: counts and a digest of what is written plainly, and all spans."""
    from gambit.llm.personal_data import KINDS, find_personal_data, written

    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(written(plain), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes in each order in which they could run, by language."""
    from gambit.llm.filter_audit import audit_filters

    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
