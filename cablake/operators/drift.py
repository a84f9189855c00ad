"""How far the values of each delivered file stray from those of all earlier files.

A file is kept as a summary of `RANKS` quantiles per column.  The share of its
values up to any number can be read from them, and the shares of several files
add up, so earlier files need not be read again.  Each share is off by little
more than 1 / RANKS.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.config import LINE_ID_COLUMNS
from cablake.operators.schema import cast_types, normalize_schema

RANKS = 1000
# Of the digits that number the files.
BASE = 8
WATCHED = ("trip_distance", "fare_amount")
SUMMARY_SCHEMA = "source_file string, column_name string, value_count bigint, quantiles array<double>"


def file_summaries(lines: DataFrame, columns=WATCHED) -> DataFrame:
    """One summary per file and column of delivered text lines; unparsable values do not count."""
    typed = cast_types(normalize_schema(lines.select(*LINE_ID_COLUMNS, *columns)))
    steps = [(i + 1) / RANKS for i in range(RANKS)]
    found = [
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("value_count"), F.percentile_approx(c, steps, 10 * RANKS).alias("quantiles"))
        for c in columns
    ]
    return typed.groupBy("source_file").agg(F.array(*found).alias("x")).select("source_file", F.inline("x"))


def delivery_drift(summaries: DataFrame, manifest: DataFrame) -> DataFrame:
    """The greatest difference between the shares of a file and of all files that landed before it.

    Files outside the manifest come last, together.  To add up the earlier
    files, files are numbered by arrival, and the numbers are written with
    digits below `BASE`: what came before a file are, for each of its digits, the
    files with the same higher digits and a smaller one in that place.  So each
    summary is used once per digit, not once per later file.  The weights of equal
    values are added up before they are sorted, so that the files of a long
    history never gather in one task.
    """
    file = ["source_file", "column_name"]
    landed = manifest.groupBy(F.col("file_name").alias("source_file")).agg(F.min("landed_at").alias("landed_at"))
    arrival = Window.partitionBy("column_name").orderBy(F.col("landed_at").asc_nulls_last())
    # One short row per file and column: the quantiles are not needed for numbering.
    numbered = summaries.select(*file, "value_count").join(landed, "source_file", "left").withColumn("number", F.dense_rank().over(arrival) - 1)
    before = Window.partitionBy("column_name").orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    files = numbered.select(
        *file,
        "value_count",
        "number",
        F.coalesce(F.sum("value_count").over(before), F.lit(0)).alias("earlier_count"),
        F.length(F.conv(F.max("number").over(Window.partitionBy("column_name")).cast("string"), 10, BASE)).alias("digits"),
    )

    steps = summaries.select(*file, F.posexplode("quantiles").alias("place", "value"))
    # Of each file's values, `below` / RANKS are less than `value`, and `upto` / RANKS are at most that.
    steps = steps.groupBy(*file, "value").agg(F.min("place").alias("below"), (F.max("place") + 1).alias("upto"))
    # Sent to every task: were the steps sent to the files, they would gather in the few tasks that number these.
    named = F.broadcast(files.withColumnsRenamed({c: f"_{c}" for c in file}))
    same = F.col("source_file").eqNullSafe(F.col("_source_file")) & (F.col("column_name") == F.col("_column_name"))
    digits = steps.join(named, same).withColumn("place", F.explode(F.sequence(F.lit(0), F.col("digits") - 1)))
    unit = F.pow(F.lit(BASE), F.col("place")).cast("long")
    digits = digits.withColumns({"digit": F.floor(F.col("number") / unit) % BASE, "higher": F.floor(F.col("number") / (unit * BASE))})

    group = ["column_name", "place", "higher"]
    weight = (F.col("upto") - F.col("below")) * F.col("value_count")
    smaller = [F.coalesce(F.sum(F.when(F.col("digit") < d, weight)), F.lit(0)).alias(f"_{d}") for d in range(1, BASE)]
    equal = digits.groupBy(*group, "value").agg(*smaller)
    upto = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = equal.select(
        *group,
        "value",
        F.array(*[F.col(f"_{d}") for d in range(1, BASE)]).alias("equal"),
        F.array(*[F.sum(f"_{d}").over(upto) for d in range(1, BASE)]).alias("sums"),
    )
    of_digit = lambda sums: F.element_at(sums, F.col("digit").cast("int"))
    added = digits.where("digit > 0 and earlier_count > 0").join(earlier, [*group, "value"])
    sums = added.groupBy(*file, "earlier_count", "value", "below", "upto").agg(
        F.sum(of_digit("sums")).alias("earlier_upto"), F.sum(of_digit("equal")).alias("earlier_equal")
    )
    # Between two of the file's values its share stands still, so the difference is greatest next to one of them.
    gap = lambda own, earlier: F.abs(own - earlier / F.col("earlier_count")) / RANKS
    at, under = gap(F.col("upto"), F.col("earlier_upto")), gap(F.col("below"), F.col("earlier_upto") - F.col("earlier_equal"))
    drift = sums.groupBy(*file).agg(F.max(F.greatest(at, under)).alias("drift"))
    return files.select(*file, "value_count", "earlier_count").join(drift, file, "left")
