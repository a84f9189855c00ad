"""Rebuild the silver trip table from the whole raw layer.

A trip's pickup month can differ from its file's delivery month, so silver
is always rebuilt in full rather than patched month by month.  Rows read and
kept are observed during the write itself (no extra counting pass), and the
lines that do not survive are written beside silver, partitioned by reason.
Where both are wanted, lines are typed and judged once, stored in the shared
scratch folder, and both tables are written from that.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cablake import session
from cablake.config import DEFAULT_RULES, DERIVED_COLUMNS, QualityRules
from cablake.operators.audit import rejected_rows
from cablake.operators.cleaning import checked_lines, outcomes_of_checked, silver_by_day
from cablake.operators.features import with_derived_columns
from cablake.schemas import SILVER_SCHEMA
from cablake.sinks import files


@dataclass(frozen=True)
class CleaningReport:
    rows_read: int
    rows_kept: int

    @property
    def rows_discarded(self) -> int:
        return self.rows_read - self.rows_kept

    @property
    def discarded_share(self) -> float | None:
        return self.rows_discarded / self.rows_read if self.rows_read else None

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows_read, self.rows_kept, self.rows_discarded, self.discarded_share)],
            "rows_read bigint, rows_kept bigint, rows_discarded bigint, discarded_share double",
        )


def build_silver(
    spark: SparkSession,
    raw: DataFrame,
    silver_dir: str,
    quarantine_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> CleaningReport:
    """Clean `raw` into `silver_dir` (partitioned by pickup_month), replacing it whole."""
    session.prepare(spark)
    run = uuid.uuid4().hex[:8]
    read_obs = Observation(f"rows_read_{run}")
    kept_obs = Observation(f"rows_kept_{run}")
    observed_raw = raw.observe(read_obs, F.count(F.lit(1)).alias("n"))

    def write(silver: DataFrame) -> None:
        kept = silver.observe(kept_obs, F.count(F.lit(1)).alias("n"))
        kept.write.mode("overwrite").partitionBy("pickup_month").parquet(silver_dir)

    if quarantine_dir is None:
        write(silver_by_day(checked_lines(observed_raw, rules)))
    else:
        with stored_checks(observed_raw, rules) as checked:
            write(silver_by_day(checked))
            _write_rejected(checked, quarantine_dir)
    return CleaningReport(observed_count(read_obs, raw), observed_count(kept_obs, None))


@contextmanager
def stored_checks(raw: DataFrame, rules: QualityRules = DEFAULT_RULES) -> Iterator[DataFrame]:
    """The lines of `checked_lines`, stored while the block runs, so that they are typed once however often they are read.

    Derived columns are not stored but computed again.
    """
    spark = raw.sparkSession
    folder, checked = files.staging_folder(session.checkpoint_root(spark)), checked_lines(raw, rules).drop(*DERIVED_COLUMNS)
    checked.write.parquet(folder)
    try:
        yield with_derived_columns(spark.read.schema(checked.schema).parquet(folder))
    finally:
        files.remove_own_folder(spark, folder)


def observed_count(observation: Observation, fallback: DataFrame | None) -> int:
    """The observed row count; when Spark pruned the plan as provably empty no
    metrics are produced, and the count is taken directly (it is 0)."""
    try:
        return int(observation.get["n"])
    except Exception:
        return 0 if fallback is None else fallback.count()


def _write_rejected(checked: DataFrame, quarantine_dir: str) -> None:
    rejected = rejected_rows(outcomes_of_checked(checked)).hint("rebalance", "reason")
    rejected.write.mode("overwrite").partitionBy("reason").parquet(quarantine_dir)


def write_quarantine(raw: DataFrame, quarantine_dir: str, rules: QualityRules = DEFAULT_RULES) -> None:
    """Write every line that does not reach silver, partitioned by the reason."""
    with stored_checks(raw, rules) as checked:
        _write_rejected(checked, quarantine_dir)


def read_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The stored silver table, columns in silver order."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_dir).select(*SILVER_SCHEMA.fieldNames())
