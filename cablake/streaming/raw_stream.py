"""Continuous raw ingest: landing files appended to the raw layer with lineage.

Line files (Parquet with the declared text schema of a delivered line) are
written by Spark's file sink, whose commit log in the checkpoint and the
sink's own metadata make every file's lines land exactly once, also across
stops and restarts; readers of the output folder see only committed
batches.  Landing CSV files are read as text and bound by their own headers
in each micro-batch (`start_raw_csv_stream`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cablake import session
from cablake.functions.parsing import base_name, month_from_name, read_file_name
from cablake.schemas import RAW_LAYER_SCHEMA
from cablake.sinks.batches import append_batch
from cablake.streaming.sources import batch_limit, line_files_stream

log = logging.getLogger(__name__)


def with_stream_lineage(lines: DataFrame) -> DataFrame:
    """Lineage of streamed lines: the batch's write time and the delivery month."""
    name = base_name(F.col("source_file"))
    return lines.withColumn("source_file", name).withColumns(
        {"ingestion_timestamp": F.current_timestamp(), "ref_month": month_from_name(name)}
    )


def start_raw_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append landing lines to `raw_dir` (partitioned by ref_month); returns the running query."""
    session.prepare(spark)
    lines = line_files_stream(spark, landing_dir, files_per_batch)
    writer = (
        with_stream_lineage(lines)
        .select(*RAW_LAYER_SCHEMA.fieldNames())
        .writeStream.format("parquet")
        .partitionBy("ref_month")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/raw")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return session.start_stream(spark, writer, state_partitions, raw_dir)


def start_file_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    report_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep a table of rows loaded per delivered file, rewritten after every batch.

    The running counts are aggregation state in the checkpoint; each batch
    publishes the complete, small per-file table, so re-running a batch
    rewrites the same table.
    """
    session.prepare(spark)
    counts = (
        line_files_stream(spark, landing_dir, files_per_batch)
        .groupBy(base_name(F.col("source_file")).alias("source_file"))
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(report_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/file_counts")
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return session.start_stream(spark, writer, state_partitions)


def read_stream_raw_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The committed rows of a raw layer written by the stream."""
    return spark.read.schema(RAW_LAYER_SCHEMA).parquet(raw_dir).select(*RAW_LAYER_SCHEMA.fieldNames())


def start_raw_csv_stream(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append landing CSV files to the raw layer as they arrive, each bound by its own header.

    The stream reads the files as text lines with their file and split.  A
    micro-batch holds whole files, so each batch numbers its lines, takes
    every file's header from its first line, binds the values by name and
    adds lineage; the rows are then added under batch-named files (see
    `sinks.batches`), which makes the layer exactly-once across restarts.
    Rows loaded per file are logged as each batch completes.
    """
    from cablake.sources.csv_delivery import bind_by_header, headers_of, numbered_lines

    session.prepare(spark)
    text = (
        spark.readStream.format("text")
        .option("pathGlobFilter", "*.csv")
        .options(**batch_limit(files_per_batch))
        .load(landing_dir)
        .select(
            F.col("value"),
            read_file_name().alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            lines = numbered_lines(batch)
            delivered = with_stream_lineage(bind_by_header(lines, headers_of(lines))).persist()
            append_batch(spark, delivered.select(*RAW_LAYER_SCHEMA.fieldNames()), raw_dir, "ref_month", batch_id)
            for row in delivered.groupBy("source_file").count().collect():
                log.info("batch %d loaded %d rows from %s", batch_id, row["count"], row["source_file"])
            delivered.unpersist()
        finally:
            batch.unpersist()

    writer = text.writeStream.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/raw_csv").foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return session.start_stream(spark, writer, state_partitions)
