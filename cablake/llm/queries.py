"""The training-text operators over a folder of stored tables.

Each function takes the session and the folder that holds `documents.parquet`
and the other tables, and returns one row for each document or page.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.llm import language_id as languages
from cablake.llm import quality_classifier as classifier
from cablake.llm import quality_rules as rules
from cablake.llm.decontamination import find_passages
from cablake.llm.page_text import extract_main_text
from cablake.llm.piece_encoding import encode_pieces
from cablake.llm.simhash import near_duplicates
from cablake.llm.source_mix import mix_sources
from cablake.llm.substring_dedup import remove_repeats
from cablake.llm.token_counts import count_tokens
from cablake.session import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by counted defects and by its likeness to documents labelled good."""
    docs = _table(spark, folder, "documents")
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return rules.apply_quality_rules(docs, rules.ngram_log_ratios(docs, trusted))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens through a cache that starts empty."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(_table(spark, folder, "documents"), vocabulary, scratch_dir(spark, "token-counts"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with digests of the ids and of the decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_corrected",
    )


def _remainder(parts: int) -> F.Column:
    """A fixed share of the documents, by the checksum of the id, for held-out rows."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model that has seen the labels of four fifths of them."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = classifier.train_quality_model(docs, labels.where(_remainder(5) != 0))
    scored = classifier.score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", F.col("accepted").cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of every document repeat benchmark items, and which items."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from every document and give a digest of the words that are left."""
    found = remove_repeats(_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language with a network that has seen two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    found = languages.identify_languages(docs, languages.train_language_model(docs.where(_remainder(3) != 1)))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every stored web page."""
    found = extract_main_text(_table(spark, folder, "pages"))
    return found.select(F.col("row.page_id").alias("page_id"), F.col("row.url").alias("url"), "text", F.length("text").cast("long").alias("n_chars"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources, every third one favoured, and report how many words each document gives."""
    docs = _table(spark, folder, "documents")
    sources = [row["source"] for row in docs.select("source").distinct().collect()]
    weights = dict(zip(sorted(sources, key=lambda name: (name is None, name or "")), cycle((5, 2, 1))))
    mix = mix_sources(docs, weights)
    taken = mix.groupBy("row", F.col("id").alias("doc_id"), "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
    return taken.drop("row")
