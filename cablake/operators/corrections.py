"""Corrections that a later delivery of a trip brought but silver does not hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.config import COLUMN_ALIASES, DEDUPE_KEY, DEFAULT_RULES, LINE_ID_COLUMNS, TRIP_VALUE_COLUMNS, QualityRules
from cablake.operators.cleaning import checked_lines
from cablake.operators.schema import cast_types, normalize_schema


def delivery_corrections(raw: DataFrame, manifest: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """One row for each value that differs between a trip's kept line and its latest copy.

    Silver keeps the copy with the smallest line id.  The latest copy is that
    of the file which landed last; files that the manifest lacks count as
    landed after all others.  Values are compared as typed and returned as
    delivered.  Both copies are found by one aggregation on the trip key, which
    Spark begins before the shuffle.  It carries the delivered text alone; only
    the few pairs whose text differs are typed again.
    """
    delivered = {COLUMN_ALIASES.get(c.lower(), c): c for c in TRIP_VALUE_COLUMNS}
    compared = [c for c in delivered if c not in DEDUPE_KEY]
    landed = manifest.groupBy(F.col("file_name").alias("source_file")).agg(F.max("landed_at").alias("_landed_at"))
    lines = checked_lines(raw, rules).join(landed, "source_file", "left")
    line = [*LINE_ID_COLUMNS, F.col("_raw").alias("text")]
    valid = F.col("_failed").isNull()
    known = F.col("_landed_at").isNotNull()
    copies = lines.groupBy(*DEDUPE_KEY).agg(
        F.min(F.when(valid, F.struct(*line))).alias("kept"),
        F.max(F.when(valid, F.struct((~known).alias("unlisted"), "_landed_at", *line))).alias("latest"),
    )
    changed = copies.select("kept", "latest").where("kept is not null and not kept.text <=> latest.text")
    for side in ("kept", "latest"):
        text = changed.select(f"{side}.source_file", f"{side}.line_no", f"{side}.text.*", *[F.col(c).alias(f"_{c}") for c in changed.columns])
        typed = cast_types(normalize_schema(text)).withColumn(f"_{side}_typed", F.struct(*compared))
        changed = typed.select(*[F.col(f"_{c}").alias(c) for c in (*changed.columns, f"{side}_typed")])
    differences = F.array(
        *[
            F.when(
                ~F.col(f"kept_typed.{c}").eqNullSafe(F.col(f"latest_typed.{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"kept.text.{delivered[c]}").alias("kept_value"),
                    F.col(f"latest.text.{delivered[c]}").alias("latest_value"),
                ),
            )
            for c in compared
        ]
    )
    return (
        changed.select("kept", "latest", F.explode(F.array_compact(differences)).alias("change"))
        .select(
            "kept.source_file",
            "kept.line_no",
            "change.*",
            F.col("latest.source_file").alias("latest_source_file"),
            F.col("latest.line_no").alias("latest_line_no"),
        )
    )
