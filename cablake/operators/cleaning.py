"""From delivered text lines to clean silver trips, and the fate of every line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.config import DEDUPE_KEY, DEFAULT_RULES, LINE_ID_COLUMNS, RAW_COLUMNS, SILVER_COLUMNS, TYPED_COLUMNS, QualityRules
from cablake.functions.parsing import month_from_name
from cablake.operators.dedupe import dedupe_trips
from cablake.operators.features import with_derived_columns
from cablake.operators.quality import first_failed_rule, quality_filter
from cablake.operators.schema import cast_types, normalize_schema


def typed_trips(raw: DataFrame, carry=()) -> DataFrame:
    """Delivered lines renamed, typed and given every derived column (no row dropped).

    Columns named in `carry` travel along unchanged after the silver columns.
    """
    typed = cast_types(normalize_schema(raw))
    return with_derived_columns(typed).select(*SILVER_COLUMNS, *carry)


def valid_trips(raw: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Typed lines that pass every quality rule, duplicates included."""
    return quality_filter(typed_trips(raw), rules)


def silver_trips(raw: DataFrame, rules: QualityRules = DEFAULT_RULES, columns=None) -> DataFrame:
    """The silver table: one typed, derived row per distinct valid trip.

    `columns` names the columns to return; only those, the trip key and what
    the rules test are read and shuffled.
    """
    checked = typed_trips(raw).withColumn("_failed", first_failed_rule(rules))
    return dedupe_trips(checked, F.col("_failed").isNull(), columns or SILVER_COLUMNS)


def silver_by_day(checked: DataFrame) -> DataFrame:
    """The silver table of typed lines with `_failed`, all trips of a day in one task.

    Meant for storing silver by month.  Copies of a trip share its pickup day, so
    one shuffle serves both to find them and to keep a month in few files;
    what derives from other columns is computed after it.  Invalid lines are
    dealt evenly, since many of them have no pickup time.
    Unlike in `silver_trips`, all copies of a trip meet in one task.
    """
    valid = F.col("_failed").isNull()
    dealt = checked.select(
        *TYPED_COLUMNS, valid.alias("_valid"), F.when(valid, F.xxhash64("pickup_date")).otherwise(F.col("line_no")).alias("_day")
    ).repartition("_day")
    trips = dedupe_trips(dealt, F.col("_valid"), TYPED_COLUMNS, within=["_day"])
    return with_derived_columns(trips).select(*SILVER_COLUMNS)


def outcome_counts(raw: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """(source_file, outcome, rows, off_month): lines per delivered file and outcome.

    The outcomes are those of `line_outcomes`, but no line is matched with
    another: a file's duplicates are its valid lines less those in silver.
    `off_month` counts kept trips picked up in another month than the file's.
    """
    checked = typed_trips(raw).select("source_file", F.coalesce(first_failed_rule(rules), F.lit("duplicate")).alias("outcome"))
    judged = checked.groupBy("source_file", "outcome").agg(F.count("*").alias("rows")).withColumn("off_month", F.lit(0))
    off = F.col("pickup_month") != month_from_name(F.col("source_file"))
    kept = silver_trips(raw, rules, ["source_file", "line_no", "pickup_month"]).groupBy("source_file").agg(F.count("*").alias("n"), F.count_if(off).alias("off"))
    moved = F.array(
        F.struct(F.lit("kept").alias("outcome"), F.col("n").alias("rows"), F.col("off").alias("off_month")),
        F.struct(F.lit("duplicate").alias("outcome"), (-F.col("n")).alias("rows"), F.lit(0).cast("long").alias("off_month")),
    )
    both = judged.unionByName(kept.select("source_file", F.explode(moved).alias("x")).select("source_file", "x.*"))
    return both.groupBy("source_file", "outcome").agg(F.sum("rows").alias("rows"), F.sum("off_month").alias("off_month")).where("rows > 0")


def line_outcomes(raw: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Every delivered line with its outcome and typed values; see `outcomes_of_checked`."""
    return outcomes_of_checked(checked_lines(raw, rules))


def outcomes_of_checked(checked: DataFrame) -> DataFrame:
    """Every line of `checked_lines` with its outcome and typed values.

    `outcome` is the first quality rule the line fails, 'duplicate' when it is
    valid but another copy of its trip survives, or 'kept'.  The raw text
    values travel along in the struct `_raw`.  Only trip keys held by two or
    more valid lines can hold duplicates; they are found by an aggregation on
    the trip key (combined map-side) and matched back on the key.  That table
    is a small share of all trips, so adaptive execution broadcasts it once
    its size is measured and the lines themselves are not shuffled; when it
    is large the match falls back to a shuffled join, whose skewed keys
    adaptive execution splits.
    """
    ident = F.struct(*LINE_ID_COLUMNS)
    copies = (
        checked.groupBy(*[F.col(k).alias(f"_k_{k}") for k in DEDUPE_KEY])
        .agg(
            F.count(F.when(F.col("_failed").isNull(), F.lit(1))).alias("_copies"),
            F.min(F.when(F.col("_failed").isNull(), ident)).alias("_survivor"),
        )
        .where(F.col("_copies") > 1)
    )
    match = None
    for k in DEDUPE_KEY:
        term = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        match = term if match is None else match & term
    joined = checked.join(copies, match & F.col("_failed").isNull(), "left")
    duplicate = F.col("_survivor").isNotNull() & (ident != F.col("_survivor"))
    outcome = F.coalesce(
        F.col("_failed"), F.when(duplicate, F.lit("duplicate")).otherwise(F.lit("kept"))
    )
    return joined.withColumn("outcome", outcome).select(*SILVER_COLUMNS, "_raw", "outcome")


def checked_lines(raw: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Typed lines with `_failed`, the first failed rule, and `_raw`, the delivered text."""
    raw_values = [c for c in RAW_COLUMNS if c in raw.columns and c not in LINE_ID_COLUMNS]
    with_text = raw.withColumn("_raw", F.struct(*[F.col(c) for c in raw_values]))
    typed = with_derived_columns(cast_types(normalize_schema(with_text)))
    return typed.select(*SILVER_COLUMNS, "_raw").withColumn("_failed", first_failed_rule(rules))
