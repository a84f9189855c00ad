"""Physical plans: work stays in the JVM, shuffles are few, scans are pruned."""

from __future__ import annotations

from cablake import queries
from cablake.operators import indicators
from cablake.operators.cleaning import checked_lines, silver_by_day, silver_trips
from cablake.plans.silver import build_silver, read_silver
from cablake.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_shuffles_once_by_trip_key(spark, data_root):
    raw = tables.trip_records(spark, str(data_root / "sf0.01")).repartition(16)
    plan = plan_of(silver_trips(raw))
    hashed = plan.count("hashpartitioning(vendor_id")
    assert hashed == 1
    assert "BroadcastExchange" not in plan
    assert "partial_min" in plan  # map-side combine before the shuffle


def test_silver_is_stored_after_a_single_shuffle(spark, data_root):
    raw = tables.trip_records(spark, str(data_root / "sf0.01"))
    silver = silver_by_day(checked_lines(raw))
    plan = plan_of(silver)
    assert plan.count("Exchange ") == 1 and "hashpartitioning(_day" in plan
    assert sorted(silver.collect(), key=str) == sorted(silver_trips(raw).collect(), key=str)


def test_stored_silver_prunes_months_and_columns(spark, data_root, tmp_path):
    raw = tables.trip_records(spark, str(data_root / "sf0.001"))
    build_silver(spark, raw, str(tmp_path / "silver"))
    silver = read_silver(spark, str(tmp_path / "silver")).where("pickup_month = '2016-01'")
    monthly = indicators.revenue_by_period(indicators.trip_measures(silver))
    plan = monthly._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan and "2016-01" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "store_and_fwd_flag" not in scan and "pickup_hour" not in scan


def test_gold_cube_is_one_aggregation_over_silver(spark, data_root):
    silver = silver_trips(tables.trip_records(spark, str(data_root / "sf0.01")).repartition(16))
    plan = plan_of(indicators.gold_cube(silver))
    assert plan.count("hashpartitioning(pickup_month") == 1


def test_line_reports_read_only_their_columns(spark, data_root):
    folder = str(data_root / "sf0.01")
    plan = plan_of(queries.grid_cell(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "pickup_latitude" in scan and "pickup_longitude" in scan
    assert "total_amount" not in scan and "VendorID" not in scan
    plan = plan_of(queries.filter_passengers(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "passenger_count" in scan and "fare_amount" not in scan


def test_reports_read_only_their_columns(spark, data_root):
    plan = plan_of(queries.revenue_by_period(spark, str(data_root / "sf0.001")))
    assert "total_amount" in plan
    assert "store_and_fwd_flag" not in plan
