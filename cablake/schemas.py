"""Declared schemas of the lake's layers."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cablake.config import DOUBLE_COLUMNS, INT_COLUMNS, TIME_COLUMNS, TRIP_VALUE_COLUMNS

# Delivered lines: every value is text.
RAW_LINE_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in TRIP_VALUE_COLUMNS]
)

RAW_LAYER_SCHEMA = StructType(
    RAW_LINE_SCHEMA.fields
    + [StructField("ingestion_timestamp", TimestampType()), StructField("ref_month", StringType())]
)


def _typed(name: str):
    if name in TIME_COLUMNS:
        return TimestampType()
    if name in INT_COLUMNS:
        return IntegerType()
    if name in DOUBLE_COLUMNS:
        return DoubleType()
    return StringType()


SILVER_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType())]
    + [
        StructField(c, _typed(c))
        for c in (
            "vendor_id",
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
            "passenger_count",
            "trip_distance",
            "pickup_longitude",
            "pickup_latitude",
            "ratecode_id",
            "store_and_fwd_flag",
            "dropoff_longitude",
            "dropoff_latitude",
            "payment_type",
            "fare_amount",
            "extra",
            "mta_tax",
            "tip_amount",
            "tolls_amount",
            "improvement_surcharge",
            "total_amount",
        )
    ]
    + [
        StructField("trip_duration_min", DoubleType()),
        StructField("pickup_hour", IntegerType()),
        StructField("pickup_dayofweek", IntegerType()),
        StructField("pickup_date", DateType()),
        StructField("avg_speed_mph", DoubleType()),
        StructField("pickup_month", StringType()),
    ]
)

# Indicator tables, columns in published order.
GOLD_SCHEMAS = {
    "trips_by_hour": "pickup_month string, pickup_hour int, trip_count bigint, avg_total_amount double",
    "trips_by_weekday": "pickup_month string, pickup_dayofweek int, trip_count bigint, weekday_name string",
    "revenue_by_period": (
        "pickup_month string, trip_count bigint, total_revenue double, total_fare double, "
        "total_tips double, total_tolls double, avg_tip double"
    ),
    "distance_duration_stats": (
        "pickup_month string, avg_trip_distance_miles double, avg_trip_duration_min double, avg_speed_mph double"
    ),
    "demand_by_region": (
        "pickup_month string, pickup_lat_grid double, pickup_lon_grid double, trip_count bigint, "
        "avg_total_amount double"
    ),
    "payment_type_distribution": (
        "pickup_month string, payment_type int, trip_count bigint, avg_tip double, total_revenue double, "
        "payment_type_label string"
    ),
    "peak_hours": "pickup_month string, pickup_hour int, trip_count bigint, rank int",
}
