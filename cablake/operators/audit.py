"""Accounting for every delivered line: kept, duplicate or rejected, and why.

`rejected_rows` takes the lines of `cleaning.line_outcomes`, `cleaning_audit`
the delivered lines, and the other reports the counts of
`cleaning.outcome_counts`, so that counting matches no lines with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.config import DEDUPE_KEY, DEFAULT_RULES, RAW_COLUMNS, QualityRules
from cablake.functions.parsing import month_from_name
from cablake.functions.rounding import ratio
from cablake.operators.cleaning import typed_trips
from cablake.operators.quality import first_failed_rule


def cleaning_audit(raw: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Rows read, kept and discarded, and the discarded share (NULL for no input).

    One pass: lines are counted per trip key, and a key with a valid line keeps one.
    """
    trips = (
        typed_trips(raw)
        .withColumn("_valid", first_failed_rule(rules).isNull())
        .groupBy(*DEDUPE_KEY)
        .agg(F.count("*").alias("lines"), F.max("_valid").alias("kept"))
    )
    counts = trips.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("rows_read"), F.count_if("kept").alias("rows_kept"))
    discarded = F.col("rows_read") - F.col("rows_kept")
    return counts.select(
        "rows_read",
        "rows_kept",
        discarded.alias("rows_discarded"),
        ratio(discarded.cast("double"), F.col("rows_read").cast("double")).alias("discarded_share"),
    )


def rejected_rows(outcomes: DataFrame) -> DataFrame:
    """Every line that does not reach silver, with its delivered text and reason."""
    value_cols = [c for c in RAW_COLUMNS if c not in ("source_file", "line_no")]
    return outcomes.where(F.col("outcome") != "kept").select(
        "source_file",
        "line_no",
        *[F.col(f"_raw.{c}").alias(c) for c in value_cols],
        F.col("outcome").alias("reason"),
    )


def rule_failure_counts(counts: DataFrame) -> DataFrame:
    """Lines per delivered file and outcome (first failed rule, duplicate or kept)."""
    return counts.select("source_file", "outcome", "rows")


def file_quality_scorecard(counts: DataFrame) -> DataFrame:
    """Per delivered file: lines, kept, duplicates, rejected and off-month trips."""
    of = lambda outcome: F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("rows"))), F.lit(0))
    per_file = (
        counts.withColumn("ref_month", month_from_name(F.col("source_file")))
        .groupBy("source_file", "ref_month")
        .agg(F.sum("rows").alias("lines"), of("kept").alias("kept"), of("duplicate").alias("duplicates"), F.sum("off_month").alias("_off"))
    )
    return per_file.select(
        "source_file",
        "ref_month",
        "lines",
        "kept",
        "duplicates",
        (F.col("lines") - F.col("kept") - F.col("duplicates")).alias("rejected"),
        (F.col("kept") / F.col("lines")).alias("kept_share"),
        F.when(F.col("ref_month") != "unknown", F.col("_off")).alias("off_month"),
    )


def quarantine_reason_trends(counts: DataFrame) -> DataFrame:
    """Lines not reaching silver per delivery month and reason, with their share of the month's lines.

    Shows whether a kind of defect grows or shrinks from one delivery to the
    next.  Shares are computed on the per-month aggregate, a table bounded by
    months x reasons.
    """
    from pyspark.sql import Window

    per_month = (
        counts.withColumn("ref_month", month_from_name(F.col("source_file")))
        .groupBy("ref_month", "outcome")
        .agg(F.sum("rows").alias("rows"))
    )
    month = Window.partitionBy("ref_month")
    return (
        per_month.withColumn("line_share", F.col("rows") / F.sum("rows").over(month))
        .where(F.col("outcome") != "kept")
        .select("ref_month", F.col("outcome").alias("reason"), "rows", "line_share")
    )
