"""Publishing a table as exactly one named, sorted, headered CSV file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cablake.sinks import files


def write_named_csv(df: DataFrame, out_dir: str, name: str, keys) -> tuple[str, int]:
    """Write `df` as `<out_dir>/<name>.csv`, rows sorted by `keys` (ascending, NULLs first).

    Spark writes one part file into a staging folder beside the target; the
    part is then renamed over the target and the staging folder removed, so
    no part or marker files are left and a rerun replaces the file.  Meant
    for published extracts, whose size is bounded by their keys.  Returns the
    file's path and the number of rows written (observed during the write).
    """
    spark = df.sparkSession
    staging = files.staging_folder(out_dir)
    order = [F.asc_nulls_first(k) for k in keys]
    observed = Observation(f"csv_rows_{uuid.uuid4().hex[:8]}")
    (
        df.observe(observed, F.count(F.lit(1)).alias("n"))
        .repartition(1)
        .sortWithinPartitions(*order)
        .write.option("header", True)
        .mode("errorifexists")
        .csv(staging)
    )
    parts = [n for n in files.list_names(spark, staging) if n.startswith("part-") and n.endswith(".csv")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {parts}")
    target = f"{out_dir.rstrip('/')}/{name}.csv"
    files.move_replacing(spark, f"{staging}/{parts[0]}", target)
    files.remove_own_folder(spark, staging)
    return target, int(observed.get["n"])


def read_named_csv(spark, path: str, schema: str) -> DataFrame:
    """A published CSV read back with the table's schema."""
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False)
