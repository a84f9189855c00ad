"""The lake's jobs run end to end over a folder of stored tables.

Each function takes a SparkSession and the folder holding trip_records,
landing_files and raw_lake, runs one job of the lake against a fresh lake
folder under the shared checkpoint location (spark.checkpoint.dir), and
returns what the job produced, read back from storage.  The existing raw
layer (raw_lake) is first stored in its partitioned layout, as earlier loads
left it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake import session
from cablake.config import DEFAULT_CONFIG
from cablake.operators import indicators
from cablake.operators.audit import rejected_rows
from cablake.operators.cleaning import line_outcomes, silver_trips
from cablake.operators.duration_model import fit_duration_model, predict_durations
from cablake.operators.public_release import ENDS, public_trip_release as _public_trip_release
from cablake.plans.drift import judge_deliveries
from cablake.plans.export import export_dashboard
from cablake.plans.gold import build_gold, read_gold_table, write_gold_table
from cablake.plans.lake import Delivery, LakeLayout, refresh_lake, upsert_delivery, withdraw_files
from cablake.plans.raw_ingest import ingest_lines, read_raw_layer, store_raw_layer, with_lineage
from cablake.plans.silver import build_silver, read_silver, write_quarantine
from cablake.schemas import GOLD_SCHEMAS
from cablake.sinks.csv_export import read_named_csv, write_named_csv
from cablake.sources import tables


def _lake(spark: SparkSession, purpose: str) -> LakeLayout:
    session.prepare(spark)
    return LakeLayout(session.scratch_dir(spark, purpose))


def _seeded_lake(spark: SparkSession, base_dir: str, purpose: str) -> LakeLayout:
    lake = _lake(spark, purpose)
    store_raw_layer(spark, tables.raw_lake(spark, base_dir), lake.raw)
    return lake


def silver_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the delivered lines into a stored silver table; read it back."""
    lake = _lake(spark, "silver")
    build_silver(spark, tables.trip_records(spark, base_dir), lake.silver, rules=DEFAULT_CONFIG.rules)
    return read_silver(spark, lake.silver)


def rejected_rows_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every line that does not reach silver beside it, partitioned by reason; read it back."""
    lake = _lake(spark, "quarantine")
    lines = tables.trip_records(spark, base_dir)
    write_quarantine(lines, f"{lake.root}/quarantine", DEFAULT_CONFIG.rules)
    columns = rejected_rows(line_outcomes(lines, DEFAULT_CONFIG.rules))
    return spark.read.schema(columns.schema).parquet(f"{lake.root}/quarantine").select(*columns.columns)


def gold_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all seven indicator tables of the delivered lines' silver trips; returns rows per table.

    Silver is computed in the same job and reduced once into the gold cube.
    """
    lake = _lake(spark, "gold")
    silver = silver_trips(tables.trip_records(spark, base_dir), DEFAULT_CONFIG.rules)
    return build_gold(spark, silver, lake.gold, DEFAULT_CONFIG)


def dashboard_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the indicator tables and publish them as named CSV files; returns the export report."""
    lake = _lake(spark, "export")
    silver = silver_trips(tables.trip_records(spark, base_dir), DEFAULT_CONFIG.rules)
    build_gold(spark, silver, lake.gold, DEFAULT_CONFIG)
    return export_dashboard(spark, lake.gold, f"{lake.root}/extracts")


def named_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store monthly revenue, publish it as revenue_by_period.csv and read the file back."""
    lake = _lake(spark, "named-csv")
    silver = silver_trips(tables.trip_records(spark, base_dir), DEFAULT_CONFIG.rules)
    table = indicators.revenue_by_period(indicators.trip_measures(silver, DEFAULT_CONFIG.grid_precision))
    write_gold_table(table, f"{lake.gold}/revenue_by_period")
    stored = read_gold_table(spark, lake.gold, "revenue_by_period")
    path, _ = write_named_csv(stored, f"{lake.root}/extracts", "revenue_by_period", ("pickup_month",))
    return read_named_csv(spark, path, GOLD_SCHEMAS["revenue_by_period"])


def raw_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the delivery into the existing raw layer, replacing delivered months; read the layer back.

    The rows loaded from each file are stored beside the layer, in `rows_per_file`.
    """
    lake = _seeded_lake(spark, base_dir, "raw-ingest")
    delivery = Delivery.from_tables(spark, base_dir)
    counts = ingest_lines(spark, delivery.lines, delivery.manifest, lake.raw)
    counts.write.parquet(f"{lake.root}/rows_per_file")
    return read_raw_layer(spark, lake.raw)


def lake_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole flow on the delivery and the existing raw layer; returns stored monthly revenue."""
    lake = _seeded_lake(spark, base_dir, "refresh")
    delivery = Delivery.from_tables(spark, base_dir)
    return refresh_lake(spark, delivery, lake.root, f"{lake.root}/extracts", DEFAULT_CONFIG)


def gold_month_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build gold from the existing raw layer, then upsert only the months the delivery touches."""
    lake = _seeded_lake(spark, base_dir, "upsert")
    build_silver(spark, read_raw_layer(spark, lake.raw), lake.silver)
    build_gold(spark, read_silver(spark, lake.silver), lake.gold, DEFAULT_CONFIG)
    upsert_delivery(spark, Delivery.from_tables(spark, base_dir), lake.root, DEFAULT_CONFIG)
    return read_gold_table(spark, lake.gold, "revenue_by_period")


def delivery_withdrawal(spark: SparkSession, base_dir: str, ending: str = "_0000.csv") -> DataFrame:
    """Build a lake of all delivered lines, then take out the files whose names have this ending; returns the trips that lost their line."""
    lake = _lake(spark, "withdrawal")
    store_raw_layer(spark, with_lineage(tables.trip_records(spark, base_dir), datetime.now(timezone.utc)), lake.raw)
    raw = read_raw_layer(spark, lake.raw)
    build_silver(spark, raw, lake.silver)
    build_gold(spark, read_silver(spark, lake.silver), lake.gold, DEFAULT_CONFIG)
    return withdraw_files(spark, raw.where(F.col("source_file").endswith(ending)), lake.root, DEFAULT_CONFIG)


def public_trip_release(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Store the clean trips as finely placed as `k` of them share, without anything that tells one apart; read them back."""
    lake = _lake(spark, "release")
    silver = silver_trips(tables.trip_records(spark, base_dir), DEFAULT_CONFIG.rules, ["tpep_pickup_datetime", *ENDS, "total_amount"])
    _public_trip_release(silver, k).write.parquet(f"{lake.root}/public_trips")
    return spark.read.parquet(f"{lake.root}/public_trips")


def delivery_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a summary of each delivered file, and tell how far its values stray from all files before it."""
    lake = _lake(spark, "drift")
    return judge_deliveries(spark, tables.trip_records(spark, base_dir), tables.landing_files(spark, base_dir), f"{lake.root}/file_summaries")


def trip_duration_forecast(spark: SparkSession, base_dir: str, test_month: str = "2016-03") -> DataFrame:
    """Store a duration model of all trips before `test_month`, and predict that month's trips with it."""
    lake = _lake(spark, "duration-model")
    session.checkpoint_root(spark)
    ends = [f"{end}_{axis}" for end in ("pickup", "dropoff") for axis in ("latitude", "longitude")]
    columns = ["source_file", "line_no", "pickup_month", "trip_duration_min", "tpep_pickup_datetime", *ends, "passenger_count", "vendor_id", "ratecode_id"]
    silver = silver_trips(tables.trip_records(spark, base_dir), DEFAULT_CONFIG.rules, columns).checkpoint()
    model = fit_duration_model(silver.where(F.col("pickup_month") < test_month), f"{lake.root}/model", DEFAULT_CONFIG.grid_precision)
    return predict_durations(silver.where(F.col("pickup_month") == test_month), model, DEFAULT_CONFIG.grid_precision)
