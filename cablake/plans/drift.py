"""Judging deliveries by the stored summaries of earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cablake import session
from cablake.operators.drift import SUMMARY_SCHEMA, delivery_drift, file_summaries
from cablake.sinks import files


def judge_deliveries(spark: SparkSession, lines: DataFrame, manifest: DataFrame, summary_dir: str) -> DataFrame:
    """Add summaries of the files among `lines` that have none yet; returns the drift of every file.

    Only lines of new files are summed up, so a run may bring the latest
    delivery alone, or all of them.  `manifest` tells when each file landed.
    """
    session.prepare(spark)
    if files.exists(spark, summary_dir):
        known = spark.read.schema(SUMMARY_SCHEMA).parquet(summary_dir).select("source_file").distinct()
        lines = lines.join(known, "source_file", "left_anti")
    file_summaries(lines).write.mode("append").parquet(summary_dir)
    return delivery_drift(spark.read.schema(SUMMARY_SCHEMA).parquet(summary_dir), manifest)
