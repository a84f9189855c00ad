"""Derived trip columns: duration, calendar parts, speed, grid cells, labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.functions.labels import payment_label, weekday_name
from cablake.functions.parsing import month_text
from cablake.functions.rounding import grid


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Minutes between two times, each truncated to whole epoch seconds first."""
    return (F.unix_seconds(dropoff) - F.unix_seconds(pickup)) / F.lit(60.0)


def speed_mph(distance: Column, minutes: Column) -> Column:
    """Miles per hour, NULL unless the duration is positive."""
    return F.when(minutes > 0, distance / (minutes / F.lit(60.0)))


def with_trip_duration(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "trip_duration_min",
        duration_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")),
    )


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Pickup hour (0-23), weekday (1 = Sunday), date and 'YYYY-MM' month, in UTC."""
    ts = F.col("tpep_pickup_datetime")
    return df.withColumns(
        {
            "pickup_hour": F.hour(ts),
            "pickup_dayofweek": F.dayofweek(ts),
            "pickup_date": F.to_date(ts),
            "pickup_month": month_text(ts),
        }
    )


def with_trip_speed(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_speed_mph", speed_mph(F.col("trip_distance"), F.col("trip_duration_min")))


def with_derived_columns(df: DataFrame) -> DataFrame:
    """All derived silver columns, in silver order."""
    ts = F.col("tpep_pickup_datetime")
    minutes = duration_minutes(ts, F.col("tpep_dropoff_datetime"))
    return df.withColumns(
        {
            "trip_duration_min": minutes,
            "pickup_hour": F.hour(ts),
            "pickup_dayofweek": F.dayofweek(ts),
            "pickup_date": F.to_date(ts),
            "avg_speed_mph": speed_mph(F.col("trip_distance"), minutes),
            "pickup_month": month_text(ts),
        }
    )


def with_grid_cell(df: DataFrame, precision: int = 2, side: str = "pickup") -> DataFrame:
    """`<side>_lat_grid` and `<side>_lon_grid`: coordinates rounded to the grid."""
    return df.withColumns(
        {
            f"{side}_lat_grid": grid(F.col(f"{side}_latitude"), precision),
            f"{side}_lon_grid": grid(F.col(f"{side}_longitude"), precision),
        }
    )


def with_payment_label(df: DataFrame) -> DataFrame:
    return df.withColumn("payment_type_label", payment_label(F.col("payment_type")))


def with_weekday_name(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday_name", weekday_name(F.col("pickup_dayofweek")))
