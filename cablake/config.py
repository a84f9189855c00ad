"""Settings shared by every stage of the trip lake.

All thresholds, code labels and layout names live here so that filtering,
auditing, quarantining and reporting share one definition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The value columns of a delivered trip line, in delivery order, as the
# current (2016) header spells them.  Every column is text in the raw layer.
TRIP_VALUE_COLUMNS: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "RatecodeID",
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

# Row identity of a delivered line: the file it came from and its line number.
LINE_ID_COLUMNS: tuple[str, ...] = ("source_file", "line_no")

RAW_COLUMNS: tuple[str, ...] = LINE_ID_COLUMNS + TRIP_VALUE_COLUMNS

# Lineage columns added by the raw load.
LINEAGE_COLUMNS: tuple[str, ...] = ("ingestion_timestamp", "ref_month")

# Delivered spellings that map to one snake-case name, matched ignoring case.
COLUMN_ALIASES: dict[str, str] = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
}

TIME_COLUMNS: tuple[str, ...] = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
INT_COLUMNS: tuple[str, ...] = ("vendor_id", "passenger_count", "ratecode_id", "payment_type")
DOUBLE_COLUMNS: tuple[str, ...] = (
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)
# Charges whose sum should equal total_amount.
CHARGE_COLUMNS: tuple[str, ...] = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

# Typed trip columns in silver order (after renaming and typing).
TYPED_COLUMNS: tuple[str, ...] = (
    "source_file",
    "line_no",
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
DERIVED_COLUMNS: tuple[str, ...] = (
    "trip_duration_min",
    "pickup_hour",
    "pickup_dayofweek",
    "pickup_date",
    "avg_speed_mph",
    "pickup_month",
)
SILVER_COLUMNS: tuple[str, ...] = TYPED_COLUMNS + DERIVED_COLUMNS

# A trip is the same trip when these agree (nulls equal each other).
DEDUPE_KEY: tuple[str, ...] = (
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
)

# Display labels of payment codes (output values, spelled without accents).
PAYMENT_LABELS: dict[int, str] = {
    1: "Cartao de credito",
    2: "Dinheiro",
    3: "Sem cobranca",
    4: "Disputa",
    5: "Desconhecido",
    6: "Viagem anulada",
}

# Weekday names by Spark's dayofweek numbering (1 = Sunday ... 7 = Saturday).
WEEKDAY_LABELS: dict[int, str] = {
    1: "Domingo",
    2: "Segunda-feira",
    3: "Terca-feira",
    4: "Quarta-feira",
    5: "Quinta-feira",
    6: "Sexta-feira",
    7: "Sabado",
}

# Names of the seven indicator tables, in build order.
GOLD_TABLES: tuple[str, ...] = (
    "trips_by_hour",
    "trips_by_weekday",
    "revenue_by_period",
    "distance_duration_stats",
    "demand_by_region",
    "payment_type_distribution",
    "peak_hours",
)

# Quality rule names in the order a rejected line is attributed to them.
RULE_ORDER: tuple[str, ...] = (
    "required",
    "bounding_box",
    "distance",
    "duration",
    "passengers",
    "amounts",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the six quality rules.

    The defaults describe the New York City metropolitan box and plausible
    trips: a positive distance, a duration in (0, 240] minutes, one to six
    passengers and non-negative fare, tip and total.
    """

    lat_min: float = 40.40
    lat_max: float = 41.10
    lon_min: float = -74.40
    lon_max: float = -73.50
    max_duration_min: float = 240.0
    max_passengers: int = 6
    required_columns: tuple[str, ...] = (
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
        "total_amount",
    )
    non_negative_columns: tuple[str, ...] = ("fare_amount", "tip_amount", "total_amount")


@dataclass(frozen=True)
class LakeConfig:
    """Parameters of the indicator tables."""

    rules: QualityRules = field(default_factory=QualityRules)
    grid_precision: int = 2
    peak_hours_k: int = 5


DEFAULT_RULES = QualityRules()
DEFAULT_CONFIG = LakeConfig()
