"""Readers for the lake's stored tables.

Each table is one Parquet dataset under a base folder.  Reads are lazy and
column-pruned by Catalyst, so a query that needs three columns reads three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered trip lines: (source_file, line_no) plus 19 text value columns."""
    return read_table(spark, base_dir, "trip_records")


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of the landing folder: file_name, landed_at, byte_size, header_line."""
    return read_table(spark, base_dir, "landing_files")


def raw_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw layer stored by earlier loads, with ingestion_timestamp and ref_month."""
    return read_table(spark, base_dir, "raw_lake")
