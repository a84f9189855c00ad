"""Appending the micro-batches of a stream to a partitioned Parquet table, each exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.sinks import files

ROWS_PER_FILE = 2_000_000


def _prefix(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def of_other_batches(batch_id: int) -> Column:
    """Whether a stored row was written by another batch than this one."""
    return ~F.col("_metadata.file_name").startswith(_prefix(batch_id))


def append_batch(spark: SparkSession, rows: DataFrame, path: str, column: str, batch_id: int) -> None:
    """Add one micro-batch's rows to the table at `path`, partitioned by `column`.

    The files are written to a staging folder and then renamed into place, as
    `<column>=<value>/batch-<id>-<part>.parquet`.  How many parts there are and
    which line goes to which depends on the rows alone, so re-running a batch
    after a failure replaces its own files, and the table holds each batch once.
    `rows` is used twice and should be persisted.
    """
    parts = 1 + rows.count() // ROWS_PER_FILE
    staging = files.staging_folder(path)
    files.make_dirs(spark, path)
    (
        rows.withColumn("_part", F.pmod(F.xxhash64("source_file", "line_no"), F.lit(parts)))
        .repartition(column, "_part")
        .write.partitionBy(column, "_part")
        .parquet(staging)
    )
    moves = {}
    for written in files.list_matching(spark, f"{staging}/{column}=*/_part=*/*.parquet"):
        value, part = written.split("/")[-3:-1]
        target = f"{path}/{value}/{_prefix(batch_id)}-{int(part.removeprefix('_part=')):05d}.parquet"
        if target in moves:
            raise RuntimeError(f"expected one file for {target}, found {moves[target]} and {written}")
        moves[target] = written
    for folder in {target.rsplit("/", 1)[0] for target in moves}:
        files.make_dirs(spark, folder)
    files.move_all_replacing(spark, [(written, target) for target, written in moves.items()])
    files.remove_own_folder(spark, staging)


def append_whole(spark: SparkSession, rows: DataFrame, path: str, batch_id: int) -> None:
    """Add one micro-batch's few rows to the table at `path` as one file, which a batch that runs again replaces."""
    staging = files.staging_folder(path)
    rows.repartition(1).write.parquet(staging)
    (written,) = files.list_matching(spark, f"{staging}/*.parquet")
    files.move_replacing(spark, written, f"{path}/{_prefix(batch_id)}.parquet")
    files.remove_own_folder(spark, staging)
