"""From raw documents to token ids for training, in five stages.

Each stage takes all documents that the one before it kept and returns them
with the same columns; the last one returns token ids.  `run` writes each
stage's result to the shared checkpoint folder and reads it back, so that a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.llm.decontamination import find_passages
from cablake.llm.piece_encoding import encode_pieces
from cablake.llm.quality_classifier import score_quality, train_quality_model
from cablake.llm.simhash import drop_near_duplicates
from cablake.llm.substring_dedup import remove_repeats
from cablake.session import scratch_dir


def _with_text(found: DataFrame, columns: list[str], text: F.Column) -> DataFrame:
    """The columns of `row` with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text)}
    own = {field.name: field.dataType for field in found.schema["row"].dataType}
    return found.select(*[new.get(name, F.col("row").getField(name)).cast(own[name]).alias(name) for name in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_quality(rows, model, ["row"]).where("accepted").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of four-word shingles differ in at most four bits."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that stand elsewhere too; a document of nothing else goes."""
    found = remove_repeats(docs, window=35).where("n_removed = 0 or n_removed < n_words")
    return _with_text(found, docs.columns, F.col("kept"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark; a document of nothing else goes."""
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    covered = F.aggregate("spans", F.lit(0), lambda total, span: total + span["end"] - span["start"])
    cleaned = found.where((covered == 0) | (covered < F.col("n_words")))
    return _with_text(cleaned, docs.columns, F.coalesce("cut", "text"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, begin and end included, as packed 32-bit numbers."""
    encoded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_passages),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
