"""Replacing chosen partitions of a month-partitioned Parquet table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _written_values(observation: Observation, rows: DataFrame, column: str) -> set:
    """The values observed during a write; when Spark pruned the plan as provably
    empty no metrics are produced, and the values are looked up directly."""
    try:
        return set(observation.get["written"])
    except Exception:
        return {r[0] for r in rows.select(column).distinct().collect()}


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, column: str, values, gathered: bool = False) -> None:
    """Make partitions `column = v` of the table at `path` hold exactly `rows` for each v.

    Values present in `rows` are rewritten by a dynamic partition overwrite;
    values in `values` with no rows left are cleared by Spark's static
    partition overwrite through a temporary external catalog entry (dropping
    the entry keeps the data).  Every other partition is left untouched.
    Rows are shuffled by `column` first, unless they are `gathered`: each task
    then holds few of its values already.  They are computed once, by the write.
    """
    values = sorted(set(values))
    if not values:
        return
    seen = Observation(f"written_values_{uuid.uuid4().hex[:12]}")
    observed = rows.observe(seen, F.collect_set(column).alias("written"))
    (
        (observed if gathered else observed.hint("rebalance", column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    present = _written_values(seen, rows, column)
    vanished = [v for v in values if v not in present]
    if not vanished:
        return
    data_cols = [f for f in rows.schema.fields if f.name != column]
    table = f"cablake_replace_{uuid.uuid4().hex[:12]}"
    empty = f"{table}_empty"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(
        f"CREATE TABLE {table} ({ddl}, `{column}` string) USING parquet "
        f"PARTITIONED BY (`{column}`) LOCATION '{path}'"
    )
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        spark.createDataFrame([], ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)).createOrReplaceTempView(empty)
        names = ", ".join(f"`{f.name}`" for f in data_cols)
        for value in vanished:
            literal = value.replace("'", "\\'")
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = '{literal}') SELECT {names} FROM {empty}"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(empty)
