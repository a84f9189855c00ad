"""Boundary rows for typing, the six quality rules, deduplication and features.

Every row here is made up for the test: a base trip and single-field
variations around each threshold.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cablake.config import TRIP_VALUE_COLUMNS
from cablake.operators.cleaning import line_outcomes, silver_trips, typed_trips
from cablake.operators.features import with_grid_cell
from cablake.operators.schema import cast_types, normalize_schema

BASE = {
    "VendorID": "1",
    "tpep_pickup_datetime": "2016-01-03 08:00:00",
    "tpep_dropoff_datetime": "2016-01-03 08:15:00",
    "passenger_count": "1",
    "trip_distance": "3.00",
    "pickup_longitude": "-73.99",
    "pickup_latitude": "40.75",
    "RatecodeID": "1",
    "store_and_fwd_flag": "N",
    "dropoff_longitude": "-73.97",
    "dropoff_latitude": "40.76",
    "payment_type": "1",
    "fare_amount": "12.00",
    "extra": "0.50",
    "mta_tax": "0.50",
    "tip_amount": "2.00",
    "tolls_amount": "0.00",
    "improvement_surcharge": "0.30",
    "total_amount": "14.80",
}


def frame(spark, variants, base=BASE, start=2, file="cab_trips_2016-01_000_0000.csv", distinct=True):
    """Raw text lines: the base row changed by each dict in `variants`.

    With `distinct`, rows that do not set a total get one of their own, so
    they are different trips rather than copies of one trip.
    """
    rows = []
    for i, change in enumerate(variants):
        row = dict(base)
        if distinct and "total_amount" not in change:
            row["total_amount"] = f"{14.80 + i / 100:.2f}"
        row.update(change)
        rows.append((file, start + i, *[row[c] for c in TRIP_VALUE_COLUMNS]))
    schema = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in TRIP_VALUE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def outcomes(spark, variants, distinct=True):
    got = line_outcomes(frame(spark, variants, distinct=distinct)).select("line_no", "outcome").collect()
    return {r.line_no - 2: r.outcome for r in got}


def test_base_row_derives_expected_features(spark):
    row = typed_trips(frame(spark, [{}])).collect()[0]
    assert row.trip_duration_min == 15.0
    assert row.pickup_hour == 8
    assert row.pickup_dayofweek == 1
    assert row.pickup_date == dt.date(2016, 1, 3)
    assert row.pickup_month == "2016-01"
    assert row.avg_speed_mph == pytest.approx(12.0)
    assert row.vendor_id == 1 and row.ratecode_id == 1 and row.payment_type == 1


@pytest.mark.parametrize(
    "column",
    [
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
        "total_amount",
    ],
)
def test_required_values(spark, column):
    assert outcomes(spark, [{column: None}]) == {0: "required"}


def test_bounding_box_is_inclusive_and_drops_zero(spark):
    kept = [
        {"pickup_latitude": "40.40"},
        {"pickup_latitude": "41.10"},
        {"dropoff_longitude": "-74.40"},
        {"dropoff_longitude": "-73.50"},
    ]
    dropped = [
        {"pickup_latitude": "40.3999"},
        {"dropoff_latitude": "41.1001"},
        {"pickup_longitude": "-74.4001"},
        {"dropoff_longitude": "-73.4999"},
        {"pickup_latitude": "0"},
        {"dropoff_longitude": "0"},
    ]
    result = outcomes(spark, kept + dropped)
    assert [result[i] for i in range(len(kept))] == ["kept"] * len(kept)
    assert [result[len(kept) + i] for i in range(len(dropped))] == ["bounding_box"] * len(dropped)


def test_distance_has_no_upper_limit(spark):
    got = outcomes(spark, [{"trip_distance": "0"}, {"trip_distance": "-1"}, {"trip_distance": "0.01"}, {"trip_distance": "5000"}])
    assert got == {0: "distance", 1: "distance", 2: "kept", 3: "kept"}


def test_duration_bounds(spark):
    def drop_at(seconds):
        end = dt.datetime(2016, 1, 3, 8, 0, 0) + dt.timedelta(seconds=seconds)
        return {"tpep_dropoff_datetime": end.strftime("%Y-%m-%d %H:%M:%S"), "total_amount": f"{14.80 + seconds / 1e6:.6f}"}

    got = outcomes(spark, [drop_at(0), drop_at(-60), drop_at(1), drop_at(14400), drop_at(14401)])
    assert got == {0: "duration", 1: "duration", 2: "kept", 3: "kept", 4: "duration"}


def test_speed_is_null_unless_duration_positive(spark):
    rows = typed_trips(frame(spark, [{"tpep_dropoff_datetime": "2016-01-03 08:00:00"}])).collect()
    assert rows[0].avg_speed_mph is None


def test_passenger_bounds_and_decimal_text(spark):
    got = outcomes(
        spark,
        [
            {"passenger_count": "0"},
            {"passenger_count": "7"},
            {"passenger_count": None},
            {"passenger_count": "6", "total_amount": "14.81"},
            {"passenger_count": "2.0", "total_amount": "14.82"},
        ],
    )
    assert got == {0: "passengers", 1: "passengers", 2: "passengers", 3: "kept", 4: "kept"}


def test_amount_rules_ignore_tolls(spark):
    got = outcomes(
        spark,
        [
            {"fare_amount": "-0.01"},
            {"tip_amount": "-0.01"},
            {"total_amount": "-0.01"},
            {"fare_amount": None},
            {"tip_amount": None},
            {"fare_amount": "0", "tip_amount": "0", "total_amount": "0"},
            {"tolls_amount": "-5.54", "total_amount": "14.83"},
            {"tolls_amount": None, "total_amount": "14.84"},
        ],
    )
    assert got == {0: "amounts", 1: "amounts", 2: "amounts", 3: "amounts", 4: "amounts", 5: "kept", 6: "kept", 7: "kept"}


def test_unparsable_text_becomes_null(spark):
    # Made-up dirty values as they occur in deliveries.
    values = {
        "trip_distance": ["abc", "NaN", "Infinity", "1e5", " 2.50 ", "+.5", "1.2.3", "--1"],
        "passenger_count": ["2.0", "-3.7", ".5", "x", "99999999999", " 4 "],
        "tpep_pickup_datetime": [
            "2016-01-03T08:00:00",
            "2016-01-03 08:00:00.250",
            "01/03/2016 08:00",
            "2016-02-30 08:00:00",
            " 2016-01-03 08:00:00 ",
        ],
    }
    rows = []
    for column, texts in values.items():
        rows += [{column: t} for t in texts]
    typed = cast_types(normalize_schema(frame(spark, rows))).orderBy("line_no").collect()
    dist = [r.trip_distance for r in typed[:8]]
    assert dist == [None, None, None, None, 2.5, 0.5, None, None]
    pax = [r.passenger_count for r in typed[8:14]]
    assert pax == [2, -3, 0, None, None, 4]
    times = [r.tpep_pickup_datetime for r in typed[14:]]
    assert times == [
        dt.datetime(2016, 1, 3, 8, 0, 0),
        dt.datetime(2016, 1, 3, 8, 0, 0, 250000),
        None,
        None,
        dt.datetime(2016, 1, 3, 8, 0, 0),
    ]


def test_rate_code_spellings_normalize(spark):
    df = frame(spark, [{}]).withColumnRenamed("RatecodeID", "RateCodeID")
    assert "ratecode_id" in normalize_schema(df).columns
    assert "vendor_id" in normalize_schema(df).columns
    # A frame without the aliases passes through unchanged.
    bare = df.drop("RateCodeID", "VendorID")
    assert normalize_schema(bare).columns == bare.columns


def test_duplicates_keep_smallest_line_and_valid_copy(spark):
    variants = [
        {"payment_type": "2"},  # line 2: survivor of the pair below
        {"payment_type": "1"},  # line 3: same trip key, later line
        {"VendorID": None, "total_amount": "20.00"},  # line 4: NULL vendors compare equal
        {"VendorID": None, "total_amount": "20.00"},  # line 5
        {"passenger_count": "0", "total_amount": "30.00"},  # line 6: invalid copy
        {"total_amount": "30.00"},  # line 7: valid copy wins
    ]
    got = outcomes(spark, variants, distinct=False)
    assert got == {0: "kept", 1: "duplicate", 2: "kept", 3: "duplicate", 4: "passengers", 5: "kept"}
    silver = silver_trips(frame(spark, variants, distinct=False)).orderBy("line_no").collect()
    assert [r.line_no for r in silver] == [2, 4, 7]
    assert silver[0].payment_type == 2


def test_grid_rounds_halves_away_from_zero(spark):
    df = typed_trips(frame(spark, [{"pickup_latitude": "40.745", "pickup_longitude": "-73.985"}]))
    row = with_grid_cell(df, 2).collect()[0]
    assert (row.pickup_lat_grid, row.pickup_lon_grid) == (40.75, -73.99)


def test_outcomes_partition_every_line_once(spark):
    variants = [{}, {"payment_type": "3"}, {"trip_distance": "0"}, {"fare_amount": "abc"}]
    df = frame(spark, variants)
    out = line_outcomes(df)
    assert out.count() == df.count()
    kept = out.where("outcome = 'kept'").count()
    assert kept == silver_trips(df).count()


def test_hot_trip_key_keeps_one_survivor(spark):
    # Made-up delivery where one trip is repeated in a third of all lines,
    # spread over several files and partitions.
    hot = [{"payment_type": str(1 + i % 6)} for i in range(300)]
    cold = [{"total_amount": f"{20 + i / 100:.2f}"} for i in range(600)]
    rows = []
    schema = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in TRIP_VALUE_COLUMNS)
    for i, change in enumerate(hot + cold):
        row = dict(BASE)
        row.update(change)
        rows.append((f"cab_trips_2016-01_{i % 7:03d}.csv", 2 + i, *[row[c] for c in TRIP_VALUE_COLUMNS]))
    df = spark.createDataFrame(rows, schema).repartition(12)
    silver = silver_trips(df)
    assert silver.count() == 601
    survivor = silver.where("total_amount = 14.80").collect()
    assert [(r.source_file, r.line_no) for r in survivor] == [("cab_trips_2016-01_000.csv", 2)]
    counts = {r.outcome: r["count"] for r in line_outcomes(df).groupBy("outcome").count().collect()}
    assert counts == {"kept": 601, "duplicate": 299}
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
