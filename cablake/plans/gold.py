"""Compute and store the seven indicator tables.

Silver is read once: one map-side-combined aggregation reduces it to the
gold cube (month x hour x weekday x payment code x pickup cell), which is
checkpointed to the shared checkpoint folder.  All seven tables derive from
the cube, whose size is bounded by those keys rather than by the number of
trips.  Each table is stored as Parquet partitioned by pickup_month, so a
later refresh can replace single months, and copied to a one-file CSV.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cablake import session
from cablake.config import DEFAULT_CONFIG, GOLD_TABLES, LakeConfig
from cablake.operators import indicators
from cablake.plans.silver import observed_count
from cablake.schemas import GOLD_SCHEMAS


def gold_tables(cube: DataFrame, config: LakeConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The seven indicator tables from a measure frame (trips or the cube)."""
    out = {}
    for name in GOLD_TABLES:
        build = indicators.GOLD_BUILDERS[name]
        out[name] = build(cube, config.peak_hours_k) if name == "peak_hours" else build(cube)
    return out


def write_gold_table(df: DataFrame, path: str, dynamic: bool = False) -> None:
    """Store one indicator table partitioned by month (small: one task per month)."""
    writer = df.repartition("pickup_month").write.mode("overwrite").partitionBy("pickup_month")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_gold_table(spark: SparkSession, gold_dir: str, name: str) -> DataFrame:
    """A stored indicator table with its published columns and types, sorted by its key."""
    schema = GOLD_SCHEMAS[name]
    columns = [f.split()[0] for f in schema.split(", ")]
    keys = indicators.GOLD_KEYS[name]
    return spark.read.schema(schema).parquet(f"{gold_dir.rstrip('/')}/{name}").select(*columns).orderBy(*keys)


def build_gold(
    spark: SparkSession, silver: DataFrame, gold_dir: str, config: LakeConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write all seven tables and their CSV copies; returns (table_name, row_count).

    Row counts are observed while each table is written, so counting costs
    no extra pass.
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    cube = indicators.gold_cube(silver, config.grid_precision).checkpoint(eager=True)
    run = uuid.uuid4().hex[:8]

    def store(item) -> tuple[str, int]:
        name, table = item
        path = f"{gold_dir.rstrip('/')}/{name}"
        observed = Observation(f"{name}_{run}")
        write_gold_table(table.observe(observed, F.count(F.lit(1)).alias("n")), path)
        write_csv_copy(table, f"{path}_csv", indicators.GOLD_KEYS[name])
        return name, observed_count(observed, table)

    # The tables are small, independent reads of the checkpointed cube: their
    # writes are submitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(store, gold_tables(cube, config).items()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_csv_copy(table: DataFrame, path: str, keys) -> None:
    """A headered one-file CSV copy of an indicator table, sorted by its key."""
    (
        table.repartition(1)
        .sortWithinPartitions(*[F.asc_nulls_first(k) for k in keys])
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )
