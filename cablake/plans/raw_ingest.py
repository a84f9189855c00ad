"""Load a delivery into the raw layer with lineage, replacing only its months.

The raw layer is Parquet partitioned by `ref_month`, the delivery month read
from each file name.  A load overwrites exactly the months it delivers
(dynamic partition overwrite) and leaves every other month as stored, so
rerunning the same delivery gives the same layer.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake import session
from cablake.config import RAW_COLUMNS
from cablake.functions.parsing import base_name, month_from_name
from cablake.schemas import RAW_LAYER_SCHEMA
from cablake.sources import landing


def with_lineage(lines: DataFrame, loaded_at: datetime) -> DataFrame:
    """Delivered lines with source_file as a base name, the load time and ref_month."""
    name = base_name(F.col("source_file"))
    return lines.withColumn("source_file", name).withColumns(
        {
            "ingestion_timestamp": F.lit(loaded_at).cast("timestamp"),
            "ref_month": month_from_name(name),
        }
    )


def delivered_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of the CSV files a load reads (hidden and non-CSV files contribute nothing)."""
    files = landing.csv_discover(manifest).select(F.col("file_name").alias("source_file"))
    return lines.join(files, "source_file", "left_semi")


def ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    raw_dir: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Write delivered lines into the raw layer; returns rows loaded per selected file.

    Every column is kept as text.  Fails when no CSV file qualifies.  Lines
    are written where they are read, without a shuffle: a delivered file has
    one month, so a task writes few files.
    """
    session.prepare(spark)
    loaded_at = loaded_at or datetime.now(timezone.utc)
    text = lines.select(*[F.col(c).cast("string") if c != "line_no" else F.col(c) for c in RAW_COLUMNS])
    stamped = with_lineage(delivered_lines(text, manifest), loaded_at)
    (
        stamped.select(*RAW_LAYER_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ref_month")
        .parquet(raw_dir)
    )
    return landing.ingest_counts(manifest, lines)


def read_raw_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw layer with its declared schema (months stay text)."""
    return spark.read.schema(RAW_LAYER_SCHEMA).parquet(raw_dir)


def store_raw_layer(spark: SparkSession, rows: DataFrame, raw_dir: str) -> None:
    """Store raw-layer rows (lines plus lineage) as the whole raw layer."""
    (
        rows.select(*RAW_LAYER_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .partitionBy("ref_month")
        .parquet(raw_dir)
    )


def ingest_landing(spark: SparkSession, landing_dir: str, raw_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Load the CSV files of a landing folder into the raw layer; returns rows loaded per file.

    Files are listed and their headers read by Spark; each file's columns are
    bound by its own header, every value stays text.
    """
    from cablake.sources.csv_delivery import read_delivery

    manifest = landing.list_landing(spark, landing_dir)
    return ingest_lines(spark, read_delivery(spark, landing_dir, manifest), manifest, raw_dir, loaded_at)
