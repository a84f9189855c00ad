"""Fleet reports, delivery corrections and the robust fare fit on a few hand-computed trips, made up for the test."""

from __future__ import annotations

from cablake.operators.cleaning import silver_trips
from cablake.operators.corrections import delivery_corrections
from cablake.operators.fleet import shared_ride_potential, trips_in_progress
from cablake.operators.modeling import robust_fare_model
from tests.test_files_and_jobs import _lines, _manifest, _values


def _trips(spark, *times, **values):
    rows = [
        ("t_2016-01.csv", i, *_values(tpep_pickup_datetime=f"2016-01-03 {a}", tpep_dropoff_datetime=f"2016-01-03 {b}", **values))
        for i, (a, b) in enumerate(times, start=2)
    ]
    return silver_trips(_lines(spark, rows))


def test_trips_in_progress_by_hour(spark):
    silver = _trips(spark, ("08:30:00", "09:30:00"), ("08:45:00", "09:00:00"), ("09:00:00", "09:15:00"), ("09:15:00", "09:45:00"), ("09:50:00", "10:00:00"))
    rows = {r.hour_start.hour: (r.peak_trips, r.avg_trips) for r in trips_in_progress(silver).collect()}
    assert rows == {8: (2, 0.75), 9: (2, (30 + 15 + 30 + 10) / 60)}


def test_shared_rides_look_across_slots_and_hours(spark):
    # 08:59:59 and 09:09:59 are exactly ten minutes apart; the last trip is one second too late.
    silver = _trips(spark, ("08:59:59", "09:05:00"), ("09:09:59", "09:20:00"), ("09:20:00", "09:30:00"))
    rows = {r.pickup_hour: (r.trip_count, r.shareable_trips, r.shareable_share) for r in shared_ride_potential(silver).collect()}
    assert rows == {8: (1, 1, 1.0), 9: (2, 1, 0.5)}
    assert sum(r.shareable_trips for r in shared_ride_potential(silver, window=601).collect()) == 3
    assert sum(r.shareable_trips for r in shared_ride_potential(silver, window=0).collect()) == 0


def test_shared_rides_look_across_midnight_and_compare_each_trip_once(spark):
    # Slots are compared in blocks that end at midnight; the third trip has no partner.
    times = [("2016-01-03 23:59:00", "2016-01-04 00:05:00"), ("2016-01-04 00:08:00", "2016-01-04 00:20:00"), ("2016-01-04 00:30:00", "2016-01-04 00:40:00")]
    silver = silver_trips(_lines(spark, [("t_2016-01.csv", i, *_values(tpep_pickup_datetime=a, tpep_dropoff_datetime=b)) for i, (a, b) in enumerate(times, start=2)]))
    shared = shared_ride_potential(silver)
    assert {r.pickup_hour: (r.trip_count, r.shareable_trips) for r in shared.collect()} == {23: (1, 1), 0: (2, 1)}
    # Trips are neither multiplied for their neighbours nor matched with them by a join.
    assert "Join" not in shared._jdf.queryExecution().optimizedPlan().toString()


def test_corrections_compare_kept_line_with_latest_copy(spark):
    lines = _lines(
        spark,
        [
            ("a_2016-01.csv", 2, *_values(passenger_count="1")),
            ("b_2016-01.csv", 2, *_values(passenger_count="3")),
            ("c_2016-01.csv", 2, *_values(passenger_count=" 1.0 ", payment_type="2")),
            ("c_2016-01.csv", 3, *_values(total_amount="99.00")),
            # An invalid copy never counts as the latest.
            ("c_2016-01.csv", 4, *_values(passenger_count="0")),
        ],
    )
    found = delivery_corrections(lines, _manifest(spark, ["a_2016-01.csv", "b_2016-01.csv", "c_2016-01.csv"])).collect()
    assert [tuple(r) for r in found] == [("a_2016-01.csv", 2, "payment_type", "1", "2", "c_2016-01.csv", 2)]
    # A file that the manifest lacks counts as landed last.
    found = delivery_corrections(lines, _manifest(spark, ["a_2016-01.csv", "c_2016-01.csv"])).collect()
    assert [tuple(r) for r in found] == [("a_2016-01.csv", 2, "passenger_count", "1", "3", "b_2016-01.csv", 2)]


def test_corrections_shuffle_each_value_in_one_form(spark):
    lines = _lines(spark, [("a_2016-01.csv", 2, *_values())])
    plan = delivery_corrections(lines, _manifest(spark, ["a_2016-01.csv"]))._jdf.queryExecution().optimizedPlan().toString()
    (gathered,) = [line for line in plan.splitlines() if "Aggregate [vendor_id" in line]
    assert "_raw" in gathered and "passenger_count" not in gathered


def test_robust_fare_fit_recovers_rates_despite_absurd_trips(spark):
    trips = [("2016-01", 1, 2.5 + 2.5 * (i % 12 + 1) + 0.5 * (i % 17 + 3), float(i % 12 + 1), float(i % 17 + 3)) for i in range(300)]
    trips += [("2016-01", 1, 10.0, 1e6 * k, 9.0) for k in (1, 2, 3)] + [("2016-01", 1, 4000.0, 2.0, 8.0)]
    silver = spark.createDataFrame(trips, "pickup_month string, ratecode_id int, fare_amount double, trip_distance double, trip_duration_min double")
    fit = robust_fare_model(silver).first()
    assert fit.n == len(trips)
    assert abs(fit.per_mile - 2.5) < 0.02 and abs(fit.per_minute - 0.5) < 0.02 and abs(fit.intercept - 2.5) < 0.2
