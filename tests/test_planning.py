"""Planning reports against plain computations over small trips made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from math import hypot, sqrt

import numpy as np
import pytest

from cablake.operators.areas import adaptive_demand_areas, demand_hotspot_significance
from cablake.operators.demand_forecast import hourly_demand_forecast
from cablake.operators.near_copies import near_duplicate_trips
from cablake.operators.tariffs import best_cuts, daily_fare_per_mile, tariff_change_dates
from cablake.operators.travel import balanced_od_matrix, cell_travel_times

TRIP = (
    "source_file string, line_no long, vendor_id int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, pickup_date date, pickup_month string, trip_duration_min double,"
    " pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double, trip_distance double, total_amount double, fare_amount double, tip_amount double, ratecode_id int, passenger_count int"
)
START = datetime(2016, 3, 1, tzinfo=timezone.utc)


def trip(line, begin=0.0, minutes=10.0, start=(40.75, -73.98), end=(40.76, -73.97), miles=1.0, total=10.0, vendor=1, fare=8.0, ratecode=1):
    """A clean trip `begin` seconds after the first of March."""
    at = START + timedelta(seconds=begin)
    return ("a.csv", line, vendor, at, at + timedelta(minutes=minutes), at.date(), at.strftime("%Y-%m"), float(minutes), *start, *end, miles, total, fare, 0.0, ratecode, 1)


@pytest.fixture(scope="module")
def trips(spark):
    draw = random.Random(11)
    place = lambda: (round(draw.gauss(40.75, 0.02), 6), round(draw.gauss(-73.98, 0.02), 6))
    rows = [trip(i, draw.uniform(0, 3 * 86_400), draw.randint(1, 40) / 2, place(), place()) for i in range(400)]
    rows += [trip(1000 + i, start=point) for i, point in enumerate([(40.75, -73.95), (41.1, -73.5), (40.4, -74.4), (40.575, -74.175)])]
    return rows, spark.createDataFrame(rows, TRIP).cache()


def test_areas_are_cut_until_they_are_small(trips):
    rows, silver = trips
    found = {row.area: row for row in adaptive_demand_areas(silver, share=0.05, cuts=5).collect()}
    points = [(Fraction(str(row[8])), Fraction(str(row[9]))) for row in rows]
    want = {}

    def cut(area, south, west, height, width, inside):
        if len(inside) > 0.05 * len(points) and len(area) < 5:
            for digit in range(4):
                y, x = south + height / 2 * (digit // 2), west + width / 2 * (digit % 2)
                part = [p for p in inside if (p[0] >= south + height / 2) == (digit > 1) and (p[1] >= west + width / 2) == (digit % 2)]
                cut(f"{area}{digit}", y, x, height / 2, width / 2, part)
        elif inside:
            want[area] = (float(south), float(south + height), float(west), float(west + width), len(inside))

    cut("", Fraction("40.4"), Fraction("-74.4"), Fraction("0.7"), Fraction("0.9"), points)
    assert {area: (r.south, r.north, r.west, r.east, r.trip_count) for area, r in found.items()} == want
    assert [(r.area, r.trip_count) for r in adaptive_demand_areas(silver.limit(1), share=1.0).collect()] == [("", 1)]
    assert adaptive_demand_areas(silver.limit(0)).collect() == []


def test_hotspots_match_the_formula(trips):
    rows, silver = trips
    cell = lambda value: int((Decimal(str(value)) * 100).to_integral_value("ROUND_HALF_UP"))
    counts = Counter((cell(row[8]), cell(row[9])) for row in rows)
    size = 71 * 91
    mean = len(rows) / size
    deviation = sqrt(sum(n * n for n in counts.values()) / size - mean**2)
    want = {}
    for y in range(4040, 4111):
        for x in range(-7440, -7349):
            near = [(a, b) for a in (y - 1, y, y + 1) for b in (x - 1, x, x + 1) if 4040 <= a <= 4110 and -7440 <= b <= -7350]
            w = len(near)
            z = (sum(counts[c] for c in near) - mean * w) / (deviation * sqrt((size * w - w * w) / (size - 1)))
            if z >= 2.58:
                want[y / 100, x / 100] = (counts[y, x], pytest.approx(z))
    assert {(r.pickup_lat_grid, r.pickup_lon_grid): (r.trip_count, r.z) for r in demand_hotspot_significance(silver).collect()} == want


def test_near_copies_are_direct_pairs(spark):
    draw = random.Random(2)
    rows = [trip(i, draw.randint(0, 900), draw.randint(5, 9), total=draw.randint(0, 500) / 100, vendor=draw.choice([1, None]), miles=draw.choice([1.0, 2.0])) for i in range(200)]
    rows += [trip(900, 5000), trip(901, 5120, 10, total=11.0), trip(902, 5241), trip(903, 5120, 10, total=12.01)]
    want = {}
    for later, earlier in ((b, a) for a, b in combinations(rows, 2)):
        gaps = [abs((later[i] - earlier[i]).total_seconds()) for i in (3, 4)]
        if (later[2], later[12]) == (earlier[2], earlier[12]) and max(gaps) <= 120 and abs(Decimal(str(later[13])) - Decimal(str(earlier[13]))) <= 1:
            want.setdefault(later[1], (earlier[1], (later[3] - earlier[3]).total_seconds(), pytest.approx(later[13] - earlier[13])))
    found = {r.line_no: (r.first_line_no, r.pickup_shift_sec, r.total_change) for r in near_duplicate_trips(spark.createDataFrame(rows, TRIP)).collect()}
    assert found == want
    assert found[901] == (900, 120, 1.0) and 902 not in found and 903 not in found


def plain_fleet(rows):
    """Largest matching of trips to later ones by single augmenting paths."""
    reach = lambda a, b: hypot((b[8] - a[10]) * 69, (b[9] - a[11]) * 52.3) <= (b[3] - a[4]).total_seconds() * 12 / 3600
    after = {i: [j for j, b in enumerate(rows) if reach(a, b)] for i, a in enumerate(rows)}
    before = {}

    def place(i, seen):
        for j in after[i]:
            if j not in seen:
                seen.add(j)
                if j not in before or place(before[j], seen):
                    before[j] = i
                    return True
        return False

    return len(rows) - sum(place(i, set()) for i in after)


def test_chains_of_routes_fill_missing_times(spark):
    points = {name: (round(40.70 + i / 100, 2), -74.0) for i, name in enumerate("abcde")}
    routes = {"ab": 5, "bc": 5, "ac": 20, "cd": 4, "bd": 30, "aa": 3, "de": 2}
    rows = [trip(i, minutes=minutes + extra, start=points[a], end=points[b]) for i, ((a, b), minutes) in enumerate(routes.items()) for extra in (-1, 0, 1, 1)[: 2 if b == "e" else 4]]
    names = {point[0]: name for name, point in points.items()}
    found = {names[r.pickup_lat_grid] + names[r.dropoff_lat_grid]: (r.direct, r.travel_min) for r in cell_travel_times(spark.createDataFrame(rows, TRIP)).collect()}
    assert found == {"ab": (True, 5), "bc": (True, 5), "ac": (True, 20), "cd": (True, 4), "bd": (True, 30), "aa": (True, 3), "ad": (False, 14)}
    assert cell_travel_times(spark.createDataFrame([], TRIP)).collect() == []


def test_flows_match_the_totals_of_cells(spark):
    a, b, lost = (40.70, -74.0), (40.80, -74.0), (0.0, 0.0)
    ends = [(a, a)] * 6 + [(a, b)] * 2 + [(b, a)] * 3 + [(b, b)] * 5 + [(a, lost)] * 4 + [(lost, b)] * 3 + [(lost, lost)] * 9
    rows = [trip(i, i * 60, start=start, end=end) for i, (start, end) in enumerate(ends)]
    found = balanced_od_matrix(spark.createDataFrame(rows, TRIP), rounds=40).collect()
    flow = {(r.pickup_lat_grid, r.dropoff_lat_grid): r.estimated_trips for r in found}
    assert {(r.pickup_lat_grid, r.dropoff_lat_grid): r.trip_count for r in found} == {(40.7, 40.7): 6, (40.7, 40.8): 2, (40.8, 40.7): 3, (40.8, 40.8): 5}
    assert flow[40.7, 40.7] + flow[40.7, 40.8] == pytest.approx(12 * 23 / 20)
    assert flow[40.7, 40.8] + flow[40.8, 40.8] == pytest.approx(10 * 23 / 19)
    # Scaling keeps the odds ratio of the starting flows.
    assert flow[40.7, 40.7] * flow[40.8, 40.8] / (flow[40.7, 40.8] * flow[40.8, 40.7]) == pytest.approx(6 * 5 / (2 * 3))


def test_cuts_are_the_cheapest():
    draw = random.Random(6)
    for size in range(1, 9):
        levels = np.array([draw.choice([1.0, 1.1, 3.0]) for _ in range(size)])
        choices = [list(cuts) for n in range(size) for cuts in combinations(range(1, size), n)]
        cost = lambda cuts: round(sum(float(((part - part.mean()) ** 2).sum()) for part in np.split(levels, cuts)) + 0.5 * len(cuts), 9)
        assert best_cuts(levels, 0.5) == min(choices, key=lambda cuts: (cost(cuts), len(cuts), cuts))
    assert best_cuts(np.zeros(0), 0.5) == []


def test_tariff_jump_is_dated(spark):
    fares = lambda day: [(2.0 if day < 6 else 4.0) + extra for extra in (-0.011, 0.0, 0.001, 0.009, 7.0)]
    rows = [trip(i, day * 86_400, fare=fare) for day in range(12) if day != 6 for i, fare in enumerate(fares(day))]
    silver = spark.createDataFrame(rows + [trip(99, 6 * 86_400, fare=50.0), trip(98, 0, fare=90.0, ratecode=2)], TRIP)
    assert {round(r.level, 6) for r in daily_fare_per_mile(silver, 5).collect()} == {2.001, 4.001}
    assert [(str(r.change_date), r.old_fare_per_mile, r.new_fare_per_mile) for r in tariff_change_dates(silver, min_trips=5).collect()] == [("2016-03-08", pytest.approx(2.001), pytest.approx(4.001))]
    assert tariff_change_dates(silver).collect() == []


def test_demand_follows_each_cell_and_hour(spark):
    busy, calm = (40.75, -73.98), (40.60, -73.90)
    rows = [trip(i, week * 604_800 + hour * 3600 + i, start=busy) for week in range(4) for hour in (8, 30) for i in range(20)]
    rows += [trip(500 + week, week * 604_800 + 8 * 3600, start=calm) for week in range(3)] + [trip(600, 3 * 604_800 + 5, start=(40.5, -73.9))]
    silver = spark.createDataFrame(rows, TRIP)
    start = str((START + timedelta(weeks=3)).replace(tzinfo=None))
    found = {(r.pickup_lat_grid, (r.hour_start.replace(tzinfo=timezone.utc) - START).total_seconds() // 3600 - 504): r for r in hourly_demand_forecast(silver, start).collect()}
    assert len(found) == 2 * 168  # the cell first seen later is not predicted
    assert found[40.75, 8].predicted_trips == pytest.approx(20, rel=0.1) and found[40.75, 8].trip_count == 20
    assert found[40.75, 9].predicted_trips == pytest.approx(0, abs=0.1) and 0 < found[40.6, 8].predicted_trips < 1.1
    earlier = hourly_demand_forecast(silver.where(f"tpep_pickup_datetime < '{start}'"), start).collect()
    assert sorted((r[0], r[2], r[3]) for r in earlier) == sorted((r[0], r[2], r[3]) for r in found.values())
