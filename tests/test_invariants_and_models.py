"""Invariants between reports, approximations against exact answers, models against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cablake import queries
from cablake.operators import analytics, distributions, indicators, modeling
from cablake.operators.cleaning import line_outcomes, silver_trips
from cablake.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def silver(spark, folder):
    return silver_trips(tables.trip_records(spark, folder)).cache()


def test_indicator_counts_add_up_to_silver(spark, silver):
    n = silver.count()
    m = indicators.trip_measures(silver)
    for build in (
        indicators.trips_by_hour,
        indicators.trips_by_weekday,
        indicators.revenue_by_period,
        indicators.demand_by_region,
        indicators.payment_type_distribution,
        analytics.hour_weekday_matrix,
        analytics.vendor_monthly_summary,
        analytics.ratecode_summary,
        analytics.distance_bands,
    ):
        assert build(m).agg(F.sum("trip_count")).first()[0] == n, build.__name__


def test_gold_cube_gives_the_same_tables_as_trips(spark, silver):
    from tests.compare import assert_same_rows

    cube = indicators.gold_cube(silver)
    trips = indicators.trip_measures(silver)
    for name, build in indicators.GOLD_BUILDERS.items():
        assert_same_rows(build(cube).toPandas(), build(trips).toPandas(), label=name)


def test_read_equals_kept_plus_discarded(spark, folder):
    raw = tables.trip_records(spark, folder)
    audit = queries.cleaning_audit(spark, folder).first()
    assert audit.rows_read == raw.count()
    assert audit.rows_kept + audit.rows_discarded == audit.rows_read
    per_file = queries.rule_failure_counts(spark, folder).groupBy("source_file").agg(F.sum("rows").alias("n"))
    lines = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    assert per_file.exceptAll(lines).count() == 0


def test_cleaning_is_idempotent_and_order_free(spark, folder):
    raw = tables.trip_records(spark, folder)
    once = silver_trips(raw).select("source_file", "line_no")
    shuffled = silver_trips(raw.repartition(5, "line_no").orderBy(F.rand(3))).select("source_file", "line_no")
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    outcomes = line_outcomes(raw).where("outcome = 'kept'").select("source_file", "line_no")
    assert outcomes.exceptAll(once).count() == 0


def test_approximate_quantiles_are_within_rank_error(spark, silver):
    exact = {r.pickup_month: r for r in distributions.duration_percentiles(silver).collect()}
    durations = silver.groupBy("pickup_month").agg(F.sort_array(F.collect_list("trip_duration_min")).alias("d"))
    sorted_by_month = {r.pickup_month: r.d for r in durations.collect()}
    for row in distributions.approx_duration_quantiles(silver).collect():
        values = sorted_by_month[row.pickup_month]
        n = len(values)
        assert row.trip_count == exact[row.pickup_month].trip_count == n
        for p, got in ((0.5, row.p50_duration_min), (0.9, row.p90_duration_min), (0.99, row.p99_duration_min)):
            target = int(np.ceil(p * n))  # nearest-rank position, 1-based
            lo = values[max(0, int(np.floor(target - 0.01 * n)) - 1)]
            hi = values[min(n - 1, int(np.ceil(target + 0.01 * n)) - 1)]
            assert lo <= got <= hi


def test_exact_percentiles_are_nearest_rank(spark, silver):
    durations = silver.groupBy("pickup_month").agg(F.sort_array(F.collect_list("trip_duration_min")).alias("d"))
    sorted_by_month = {r.pickup_month: r.d for r in durations.collect()}
    for row in distributions.duration_percentiles(silver).collect():
        values = sorted_by_month[row.pickup_month]
        for p, got in ((50, row.p50_duration_min), (90, row.p90_duration_min), (99, row.p99_duration_min)):
            rank = -(-p * len(values) // 100)
            assert got == values[rank - 1]


def test_distinct_cells_within_five_percent(spark, silver):
    exact = (
        silver.groupBy("pickup_month")
        .agg(F.count_distinct(F.round("pickup_latitude", 2), F.round("pickup_longitude", 2)).alias("e"))
        .collect()
    )
    want = {r.pickup_month: r.e for r in exact}
    for row in distributions.approx_distinct_cells(silver).collect():
        assert abs(row.pickup_cells - want[row.pickup_month]) <= 0.05 * want[row.pickup_month]


def test_heavy_cells_meet_share_bounds(spark, silver):
    cells = silver.groupBy(
        "pickup_month", F.round("pickup_latitude", 2).alias("la"), F.round("pickup_longitude", 2).alias("lo")
    ).agg(F.count(F.lit(1)).alias("c"))
    totals = {r.pickup_month: r.n for r in silver.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    exact = {(r.pickup_month, r.la, r.lo): r.c for r in cells.collect()}
    got = {(r.pickup_month, r.pickup_lat_grid, r.pickup_lon_grid): r.approx_count
           for r in distributions.approx_heavy_cells(silver).collect()}
    for key, c in exact.items():
        n = totals[key[0]]
        if c >= 0.02 * n:
            assert key in got
        if c < 0.01 * n:
            assert key not in got
    for key, c in got.items():
        assert abs(c - exact[key]) <= 0.005 * totals[key[0]]


def test_fare_model_matches_least_squares(spark, silver):
    got = modeling.fare_model(silver).first()
    data = silver.where("ratecode_id = 1").select("fare_amount", "trip_distance", "trip_duration_min").toPandas()
    x = np.column_stack([np.ones(len(data)), data.trip_distance, data.trip_duration_min])
    coef, *_ = np.linalg.lstsq(x, data.fare_amount.to_numpy(), rcond=None)
    residual = data.fare_amount.to_numpy() - x @ coef
    r2 = 1 - (residual @ residual) / ((data.fare_amount - data.fare_amount.mean()) ** 2).sum()
    assert got.n == len(data)
    assert got.intercept == pytest.approx(coef[0], rel=1e-6)
    assert got.per_mile == pytest.approx(coef[1], rel=1e-6, abs=1e-9)
    assert got.per_minute == pytest.approx(coef[2], rel=1e-6)
    assert got.r2 == pytest.approx(r2, rel=1e-6)


def test_hotspots_cover_every_pickup_with_nearest_centre(spark, silver):
    spots = modeling.pickup_hotspot_clusters(silver, k=5, seed=3).collect()
    assert len(spots) == 5
    assert sum(s.trip_count for s in spots) == silver.count()
    centres = np.array([[s.centre_lat, s.centre_lon] for s in spots])
    points = silver.select("pickup_latitude", "pickup_longitude").toPandas().to_numpy()
    nearest = np.argmin(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    counts = np.bincount(nearest, minlength=5)
    assert sorted(counts.tolist()) == sorted(s.trip_count for s in spots)


def test_rolling_window_counts_missing_days_as_zero(spark):
    rows = [("2016-01-01", 1.0), ("2016-01-01", 2.0), ("2016-01-05", 4.0), ("2016-01-09", 8.0)]
    df = spark.createDataFrame(rows, "d string, total_amount double").select(
        F.to_date("d").alias("pickup_date"), "total_amount"
    )
    m = df.withColumns({"n": F.lit(1).cast("long"), "s_total": F.col("total_amount"), "c_total": F.lit(1).cast("long")})
    got = {r.pickup_date.isoformat(): (r.trips_7d, r.revenue_7d) for r in analytics.rolling_7day_trips(m).collect()}
    assert got == {"2016-01-01": (2, 3.0), "2016-01-05": (3, 7.0), "2016-01-09": (2, 12.0)}


def test_lineage_stamps_one_load_time_and_the_file_month(spark, folder):
    stamped = queries.lineage_columns(spark, folder)
    assert stamped.select("ingestion_timestamp").distinct().count() == 1
    months = {r.source_file: r.ref_month for r in stamped.select("source_file", "ref_month").distinct().collect()}
    assert months["cab_trips_2016-13_000_0000.csv"] == "2016-13"
    assert months["cab_trips_backfill_000_0000.csv"] == "unknown"
    assert stamped.count() == tables.trip_records(spark, folder).count()
