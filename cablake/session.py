"""Session settings the lake relies on, and a shared scratch location.

Times in delivered files are wall-clock text without a zone and are read as
UTC, so every entry point pins the session time zone to UTC before building
plans.  Adaptive execution is switched on so that joins against small
aggregates become broadcasts only after their size has been measured, and so
that skewed partitions (one hot file, month or grid cell) are split.
Partition overwrites are static unless a writer asks for dynamic mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Typing 19 text columns generates long methods; HotSpot does not JIT
    # methods above 8000 bytes of bytecode, so larger whole-stage methods
    # would run interpreted.  Above this size Spark splits the stage instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Stored layers are read far more often than written: pack them tightly.
    "spark.sql.parquet.compression.codec": "zstd",
    # A task that writes a few months keeps their files open instead of
    # sorting its rows by month first; beyond this number it sorts.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the lake's session settings and return the session."""
    for key, value in LAKE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this setting names storage that every executor can reach.
    Only when it is unset (a local session, as in tests) is a fresh local
    folder taken and registered as the checkpoint directory.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="cablake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def start_stream(spark: SparkSession, writer, state_partitions: int | None = None, path: str | None = None):
    """Start a streaming query with `state_partitions` shuffle partitions.

    A stateful query keeps one state store per shuffle partition, and the
    count is fixed in its checkpoint at the first start.  Batch defaults are
    sized for large shuffles and would give a stream thousands of tiny state
    stores, so the count is chosen here: by default the cluster's
    parallelism.  The session's own setting is restored once the query has
    taken its copy of the configuration.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.start(path) if path is not None else writer.start()
    finally:
        spark.conf.set(key, previous)
