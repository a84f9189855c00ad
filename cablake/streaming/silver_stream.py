"""Continuous cleaning: typed, valid, first-arrived trips appended to silver.

Lines are typed and checked exactly as in the batch silver job.  A trip key
is kept only the first time it arrives: the survivor is the valid copy from
the earliest-landed file, then the smallest line number.  The keys already seen
are those in stored silver: copies of a trip share its pickup time, so each
batch is compared with the stored trips of its own pickup months, and a copy
that arrives later, however late, never adds a row.  Survivors are final once
written, and a batch that runs again replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cablake import session
from cablake.config import DEDUPE_KEY, DEFAULT_RULES, SILVER_COLUMNS, QualityRules
from cablake.operators.dedupe import without_keys
from cablake.schemas import SILVER_SCHEMA
from cablake.sinks import files
from cablake.sinks.batches import append_batch, of_other_batches
from cablake.streaming.sources import checked_arrivals, line_files_stream

ARRIVAL_ORDER = ["_landed_at", "line_no", "source_file"]


def first_arrivals(checked: DataFrame) -> DataFrame:
    """One row per trip key: its first-arrived copy among the valid lines of `checked_arrivals`."""
    rest = [c for c in SILVER_COLUMNS if c not in ARRIVAL_ORDER]
    valid = checked.where("_failed is null")
    first = valid.groupBy(*DEDUPE_KEY).agg(F.min(F.struct(*ARRIVAL_ORDER, *rest)).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in SILVER_COLUMNS])


def start_silver_stream(
    spark: SparkSession,
    landing_dir: str,
    manifest: DataFrame,
    silver_dir: str,
    checkpoint_dir: str,
    rules: QualityRules = DEFAULT_RULES,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append first-arrived valid trips to `silver_dir` (partitioned by pickup_month)."""
    session.prepare(spark)

    def append(batch: DataFrame, batch_id: int) -> None:
        arrived = first_arrivals(batch).persist()
        months = [r[0] for r in arrived.select("pickup_month").distinct().collect()]
        stored = spark.read.schema(SILVER_SCHEMA).parquet(silver_dir).where(F.col("pickup_month").isin(months) & of_other_batches(batch_id))
        fresh = without_keys(arrived, stored, DEDUPE_KEY).persist()
        try:
            append_batch(spark, fresh, silver_dir, "pickup_month", batch_id)
        finally:
            fresh.unpersist()
            arrived.unpersist()

    files.make_dirs(spark, silver_dir)
    arrivals = checked_arrivals(line_files_stream(spark, landing_dir, files_per_batch), manifest, rules)
    writer = arrivals.writeStream.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/silver").foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return session.start_stream(spark, writer, state_partitions)


def read_stream_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The rows of a silver table written by the stream."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_dir).select(*SILVER_COLUMNS)
