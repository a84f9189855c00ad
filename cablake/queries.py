"""Ready-to-run reports over a folder of lake tables.

Every function here takes a SparkSession and the folder holding the lake's
tables (trip_records, landing_files, raw_lake as Parquet) and returns a lazy
DataFrame.  Reports over clean trips rebuild silver from the delivered lines
with the same operators the silver job uses, so they always agree with it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake import session
from cablake.config import DEFAULT_CONFIG
from cablake.functions.labels import payment_label, weekday_name
from cablake.operators import analytics, areas, audit, distributions, fleet, indicators, modeling, profiling, travel
from cablake.operators.cleaning import line_outcomes, outcome_counts, silver_trips, typed_trips, valid_trips
from cablake.operators.corrections import delivery_corrections as _delivery_corrections
from cablake.operators.demand_forecast import hourly_demand_forecast as _hourly_demand_forecast
from cablake.operators.dedupe import duplicate_groups as _duplicate_groups
from cablake.operators.features import with_calendar_features, with_grid_cell
from cablake.operators.near_copies import near_duplicate_trips as _near_duplicate_trips
from cablake.operators.quality import RULES, quality_filter as _quality_filter
from cablake.operators.schema import cast_types as _cast_types
from cablake.operators.schema import normalize_schema as _normalize_schema
from cablake.operators.tariffs import tariff_change_dates as _tariff_change_dates
from cablake.plans.raw_ingest import with_lineage
from cablake.sources import tables

ID = ["source_file", "line_no"]


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.trip_records(spark, base_dir)


def _lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Delivered lines with only the raw columns a line-level report reads.

    Absent columns type as NULL.
    """
    return _raw(spark, base_dir).select(*ID, *columns)


PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
RULE_INPUTS = {
    "required": (PICKUP, DROPOFF, "trip_distance", "pickup_latitude", "pickup_longitude",
                 "dropoff_latitude", "dropoff_longitude", "total_amount"),
    "bounding_box": ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"),
    "distance": ("trip_distance",),
    "duration": (PICKUP, DROPOFF),
    "passengers": ("passenger_count",),
    "amounts": ("fare_amount", "tip_amount", "total_amount"),
}


def _manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.landing_files(spark, base_dir)


def _silver(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Clean trips with the columns that a report reads (all when none are named)."""
    return silver_trips(_raw(spark, base_dir), DEFAULT_CONFIG.rules, columns=columns or None)


def _measures(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return indicators.trip_measures(_silver(spark, base_dir, *columns), DEFAULT_CONFIG.grid_precision)


# Line-level typing and features -------------------------------------------


def normalize_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return _normalize_schema(_raw(spark, base_dir))


def cast_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cast_types(_normalize_schema(_raw(spark, base_dir)))


def trip_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_trips(_lines(spark, base_dir, PICKUP, DROPOFF)).select(*ID, "trip_duration_min")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_trips(_lines(spark, base_dir, PICKUP)).select(
        *ID, "pickup_hour", "pickup_dayofweek", "pickup_date", "pickup_month"
    )


def trip_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_trips(_lines(spark, base_dir, PICKUP, DROPOFF, "trip_distance")).select(*ID, "avg_speed_mph")


def payment_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = typed_trips(_lines(spark, base_dir, "payment_type"))
    return typed.select(*ID, "payment_type", payment_label(F.col("payment_type")).alias("payment_type_label"))


def weekday_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = typed_trips(_lines(spark, base_dir, PICKUP))
    return typed.select(*ID, "pickup_dayofweek", weekday_name(F.col("pickup_dayofweek")).alias("weekday_name"))


def grid_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = typed_trips(_lines(spark, base_dir, "pickup_latitude", "pickup_longitude"))
    return with_grid_cell(typed, DEFAULT_CONFIG.grid_precision).select(*ID, "pickup_lat_grid", "pickup_lon_grid")


def lineage_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_lineage(_raw(spark, base_dir), datetime.now(timezone.utc))


# Landing checks -------------------------------------------------------------


# Quality rules ---------------------------------------------------------------


def _rule(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    typed = typed_trips(_lines(spark, base_dir, *RULE_INPUTS[name]))
    return typed.where(RULES[name](DEFAULT_CONFIG.rules)).select(*ID)


def filter_required(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "required")


def filter_bounding_box(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "bounding_box")


def filter_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "distance")


def filter_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "duration")


def filter_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "passengers")


def filter_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "amounts")


def quality_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return _quality_filter(typed_trips(_raw(spark, base_dir)), DEFAULT_CONFIG.rules).select(*ID)


def dedupe_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return _silver(spark, base_dir, "source_file", "line_no").select(*ID)


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return _duplicate_groups(valid_trips(_raw(spark, base_dir), DEFAULT_CONFIG.rules))


def silver_trips_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The silver trips of the delivered lines, computed without storing them."""
    return _silver(spark, base_dir)


# Line accounting --------------------------------------------------------------


def _outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcome_counts(_raw(spark, base_dir), DEFAULT_CONFIG.rules)


def rejected_rows_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.rejected_rows(line_outcomes(_raw(spark, base_dir), DEFAULT_CONFIG.rules))


def rule_failure_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.rule_failure_counts(_outcome_counts(spark, base_dir))


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.cleaning_audit(_raw(spark, base_dir), DEFAULT_CONFIG.rules)


def file_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.file_quality_scorecard(_outcome_counts(spark, base_dir))


def raw_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.raw_column_profile(_raw(spark, base_dir))


def amount_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _silver(spark, base_dir, "source_file", "line_no", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount")
    return profiling.amount_reconciliation(trips)


def delivery_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return _delivery_corrections(_raw(spark, base_dir), _manifest(spark, base_dir), DEFAULT_CONFIG.rules)


# Indicator tables ---------------------------------------------------------------


def trips_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.trips_by_hour(_measures(spark, base_dir, "total_amount", "pickup_hour", "pickup_month"))


def trips_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.trips_by_weekday(_measures(spark, base_dir, "pickup_dayofweek", "pickup_month"))


def revenue_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "fare_amount", "tip_amount", "tolls_amount", "total_amount", "pickup_month")
    return indicators.revenue_by_period(trips)


def distance_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "trip_distance", "trip_duration_min", "avg_speed_mph", "pickup_month")
    return indicators.distance_duration_stats(trips)


def demand_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "pickup_longitude", "pickup_latitude", "total_amount", "pickup_month")
    return indicators.demand_by_region(trips)


def payment_type_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "payment_type", "tip_amount", "total_amount", "pickup_month")
    return indicators.payment_type_distribution(trips)


def peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "pickup_hour", "pickup_month")
    return indicators.peak_hours(trips, DEFAULT_CONFIG.peak_hours_k)


# Further reports ------------------------------------------------------------------


def hour_weekday_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "total_amount", "pickup_hour", "pickup_dayofweek", "pickup_month")
    return analytics.hour_weekday_matrix(trips)


def daily_trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "trip_distance", "tip_amount", "total_amount", "pickup_date", "pickup_month")
    return analytics.daily_trip_counts(trips)


def month_over_month_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.month_over_month_revenue(_measures(spark, base_dir, "total_amount", "pickup_month"))


def top_demand_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "pickup_longitude", "pickup_latitude", "total_amount", "pickup_month")
    return analytics.top_demand_cells(trips, k=10)


def dropoff_demand_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "dropoff_longitude", "dropoff_latitude", "total_amount", "pickup_month")
    return analytics.dropoff_demand_by_region(trips, DEFAULT_CONFIG.grid_precision)


def origin_destination_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "total_amount", "trip_duration_min", "pickup_month")
    return analytics.origin_destination_flows(trips, DEFAULT_CONFIG.grid_precision)


def peak_hours_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "pickup_hour", "pickup_dayofweek", "pickup_month")
    return analytics.peak_hours_by_weekday(trips, k=3)


def payment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.payment_share(_measures(spark, base_dir, "payment_type", "total_amount", "pickup_month"))


def vendor_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "vendor_id", "trip_distance", "store_and_fwd_flag", "total_amount", "pickup_month")
    return analytics.vendor_monthly_summary(trips)


def ratecode_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "trip_distance", "ratecode_id", "fare_amount", "tolls_amount", "pickup_month")
    return analytics.ratecode_summary(trips)


def passenger_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "passenger_count", "total_amount", "pickup_month")
    return analytics.passenger_count_distribution(trips)


def distance_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "trip_distance", "total_amount", "trip_duration_min", "avg_speed_mph", "pickup_month")
    return analytics.distance_bands(trips)


def speed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "trip_duration_min", "pickup_hour", "pickup_dayofweek", "avg_speed_mph")
    return analytics.speed_profile(trips)


def busiest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.busiest_days(_measures(spark, base_dir, "total_amount", "pickup_date", "pickup_month"), k=5)


def rolling_7day_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rolling_7day_trips(_measures(spark, base_dir, "total_amount", "pickup_date"))


def tip_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _measures(spark, base_dir, "payment_type", "fare_amount", "tip_amount", "pickup_hour", "pickup_month")
    return analytics.tip_rate_by_hour(trips)


def trips_by_ref_vs_pickup_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.trips_by_ref_vs_pickup_month(_silver(spark, base_dir, "source_file", "pickup_month"))


def demand_anomaly_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _silver(spark, base_dir, "pickup_hour", "pickup_dayofweek", "pickup_date", "pickup_month")
    return analytics.demand_anomaly_hours(trips, threshold=2.5)


def trips_in_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return fleet.trips_in_progress(_silver(spark, base_dir, "tpep_pickup_datetime", "tpep_dropoff_datetime"))


def shared_ride_potential(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _silver(spark, base_dir, "tpep_pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    return fleet.shared_ride_potential(with_calendar_features(trips), DEFAULT_CONFIG.grid_precision)


def duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.duration_percentiles(_silver(spark, base_dir, "trip_duration_min", "pickup_month"))


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.approx_duration_quantiles(_silver(spark, base_dir, "trip_duration_min", "pickup_month"))


def approx_distinct_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _silver(spark, base_dir, "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "pickup_month")
    return distributions.approx_distinct_cells(trips, DEFAULT_CONFIG.grid_precision)


def approx_heavy_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _silver(spark, base_dir, "pickup_longitude", "pickup_latitude", "pickup_month")
    return distributions.approx_heavy_cells(trips, DEFAULT_CONFIG.grid_precision)


def fare_model(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _silver(spark, base_dir, "trip_distance", "ratecode_id", "fare_amount", "trip_duration_min")
    return modeling.fare_model(trips, ratecode=1)


def fare_model_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _silver(spark, base_dir, "trip_distance", "ratecode_id", "fare_amount", "trip_duration_min", "pickup_month")
    return modeling.robust_fare_model(trips, ratecode=1, by=("pickup_month",))


def quarantine_reason_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.quarantine_reason_trends(_outcome_counts(spark, base_dir))


def pickup_hotspot_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _silver(spark, base_dir, "pickup_longitude", "pickup_latitude", "total_amount")
    return modeling.pickup_hotspot_clusters(trips, k=8)


# Planning --------------------------------------------------------------------

PICKUP_POINT = ("pickup_latitude", "pickup_longitude")
DROPOFF_POINT = ("dropoff_latitude", "dropoff_longitude")


def cell_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return travel.cell_travel_times(_silver(spark, base_dir, "trip_duration_min", *PICKUP_POINT, *DROPOFF_POINT), precision=DEFAULT_CONFIG.grid_precision)


def adaptive_demand_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return areas.adaptive_demand_areas(_silver(spark, base_dir, *PICKUP_POINT))


def near_duplicate_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _silver(spark, base_dir, *ID, "vendor_id", PICKUP, DROPOFF, "trip_distance", "total_amount", *PICKUP_POINT, *DROPOFF_POINT)
    return _near_duplicate_trips(trips)


def tariff_change_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tariff_change_dates(_silver(spark, base_dir, "pickup_date", "ratecode_id", "fare_amount", "trip_distance"))


def hourly_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _hourly_demand_forecast(_silver(spark, base_dir, PICKUP, *PICKUP_POINT), precision=DEFAULT_CONFIG.grid_precision)


def demand_hotspot_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    return areas.demand_hotspot_significance(_silver(spark, base_dir, "pickup_month", *PICKUP_POINT), precision=DEFAULT_CONFIG.grid_precision)


def balanced_od_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return travel.balanced_od_matrix(typed_trips(_raw(spark, base_dir)), precision=DEFAULT_CONFIG.grid_precision)
