"""Streaming reads of delivered line files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.config import DEFAULT_RULES, QualityRules
from cablake.operators.cleaning import typed_trips
from cablake.operators.quality import first_failed_rule
from cablake.schemas import RAW_LINE_SCHEMA
from cablake.sources.landing import is_csv_name


# Stored bytes that a batch takes, about.  A batch has a fixed cost, so many small files share one.
BATCH_BYTES = 1 << 30


def batch_limit(files_per_batch: int | None) -> dict[str, int]:
    """The option that ends a batch: after so many files, or by size where no number is given."""
    return {"maxBytesPerTrigger": BATCH_BYTES} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def line_files_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered lines (source_file, line_no, 19 text columns, `_modified`) from Parquet line files.

    The schema is declared, never inferred, so a new file cannot change the
    stream's columns.  Files are taken in arrival (modification time) order,
    `files_per_batch` at a time, or as many as `BATCH_BYTES` hold; lines of
    files that are not delivered CSV files, or are hidden, are ignored.
    """
    return (
        spark.readStream.schema(RAW_LINE_SCHEMA)
        .options(**batch_limit(files_per_batch))
        .parquet(landing_dir)
        .withColumn("_modified", F.col("_metadata.file_modification_time"))
        .where(is_csv_name(F.col("source_file")))
    )


def with_arrival(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Streamed lines with `_landed_at`, their file's arrival time.

    It comes from the landing manifest, or is the time the file was last
    modified where the manifest lacks the file.
    """
    arrivals = manifest.groupBy(F.col("file_name").alias("source_file")).agg(F.min("landed_at").alias("_listed"))
    return lines.join(arrivals, "source_file", "left").withColumn("_landed_at", F.coalesce("_listed", "_modified"))


def checked_arrivals(lines: DataFrame, manifest: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Typed, derived lines with `_landed_at`, `_modified` and `_failed`, the first rule that they fail.

    Invalid lines are left for the batch to drop.  A filter in the stream itself
    would be moved below the typing, and every value it tests parsed again.
    """
    typed = typed_trips(with_arrival(lines, manifest), carry=["_landed_at", "_modified"])
    return typed.withColumn("_failed", first_failed_rule(rules))
