"""Withdrawn files, drift between deliveries and the public release, against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cablake.config import GOLD_TABLES
from cablake.operators.drift import SUMMARY_SCHEMA, delivery_drift
from cablake.operators.public_release import public_trip_release
from cablake.plans import lake as lake_plan
from cablake.plans.drift import judge_deliveries
from cablake.plans.gold import build_gold, read_gold_table
from cablake.plans.lake import LakeLayout, withdraw_files
from cablake.plans.raw_ingest import read_raw_layer, store_raw_layer, with_lineage
from cablake.plans.silver import build_silver, read_silver

LOADED = dt.datetime(2016, 5, 1)


def build_lake(spark, lines, root) -> LakeLayout:
    lake = LakeLayout(str(root))
    store_raw_layer(spark, with_lineage(lines, LOADED), lake.raw)
    build_silver(spark, read_raw_layer(spark, lake.raw), lake.silver)
    build_gold(spark, read_silver(spark, lake.silver), lake.gold)
    return lake


def assert_same_lake(spark, got: LakeLayout, want: LakeLayout) -> None:
    pairs = [(read(spark, getattr(got, layer)), read(spark, getattr(want, layer))) for read, layer in ((read_raw_layer, "raw"), (read_silver, "silver"))]
    # Averages may differ in their last digit with the order of addition.
    pairs += [tuple(read_gold_table(spark, lake.gold, name) for lake in (got, want)) for name in GOLD_TABLES]
    for left, right in pairs:
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0, left.columns


def names(spark, *files):
    return spark.createDataFrame([(name,) for name in files], "source_file string")


def test_withdrawn_files_leave_no_trace(spark, data_root, tmp_path):
    lines = spark.read.parquet(str(data_root / "sf0.001" / "trip_records.parquet"))
    wrong = F.col("source_file").rlike("2016-0[12]_000_0|backfill")
    lake = build_lake(spark, lines, tmp_path / "lake")
    before = {(r.source_file, r.line_no) for r in read_silver(spark, lake.silver).where(wrong).collect()}
    want = build_lake(spark, lines.where(~wrong), tmp_path / "want")

    report = withdraw_files(spark, read_raw_layer(spark, lake.raw).where(wrong), lake.root).collect()
    assert_same_lake(spark, lake, want)
    assert {(r.source_file, r.line_no) for r in report} == before and len(report) == len(before)
    silver = {(r.source_file, r.line_no) for r in read_silver(spark, lake.silver).collect()}
    assert {(r.new_source_file, r.new_line_no) for r in report} <= silver | {(None, None)}

    again = names(spark, "never_delivered.csv", *{name for name, _ in before})
    assert withdraw_files(spark, again, lake.root).count() == 0
    assert_same_lake(spark, lake, want)
    withdraw_files(spark, read_raw_layer(spark, lake.raw), lake.root)
    assert read_raw_layer(spark, lake.raw).count() == read_silver(spark, lake.silver).count() == 0
    assert all(read_gold_table(spark, lake.gold, name).count() == 0 for name in GOLD_TABLES)


def test_another_copy_takes_over_also_after_a_failure(spark, data_root, tmp_path, monkeypatch):
    lines = spark.read.parquet(str(data_root / "sf0.001" / "trip_records.parquet")).where("source_file like '%2016-01%'")
    copies = lines.withColumn("source_file", F.lit("z_2016-02.csv")).dropDuplicates(["line_no"])
    lake = build_lake(spark, lines.unionByName(copies), tmp_path / "lake")
    with monkeypatch.context() as patch:
        patch.setattr(lake_plan, "gold_tables", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdraw_files(spark, lines, lake.root)
    withdraw_files(spark, lines, lake.root)
    assert_same_lake(spark, lake, build_lake(spark, copies, tmp_path / "want"))

    lake = build_lake(spark, lines.unionByName(copies), tmp_path / "second")
    report = withdraw_files(spark, lines, lake.root)
    assert report.where("new_source_file = 'z_2016-02.csv'").count() == read_silver(spark, lake.silver).count() > 0


def test_drift_is_the_greatest_gap_between_distributions(spark, tmp_path):
    draw = np.random.default_rng(5)
    # Made-up deliveries: long and short, shifted, constant, unreadable, and two that landed together.
    values = {f"f{i:02}.csv": draw.normal(i % 3, 1, size).round(2) for i, size in enumerate([900, 5, 1, 2500, 40, 300, 7, 1200])}
    values |= {"same.csv": np.full(50, 1.0), "far.csv": np.full(3, 1e9), "unlisted.csv": draw.normal(0, 5, 100).round(2)}
    landed = {name: dt.datetime(2016, 1, 1 + min(i, 8)) for i, name in enumerate(values) if name != "unlisted.csv"}
    lines = [(name, i, str(x), "n/a") for name, column in values.items() for i, x in enumerate(column)]
    lines = spark.createDataFrame([*lines, ("empty.csv", 1, "?", None)], "source_file string, line_no long, trip_distance string, fare_amount string")
    manifest = spark.createDataFrame(list(landed.items()), "file_name string, landed_at timestamp")

    early = F.col("source_file") < "f04"
    judge_deliveries(spark, lines.where(early), manifest, str(tmp_path / "summaries"))
    # Stored summaries stand in for the lines of earlier files.
    found = judge_deliveries(spark, lines.where(~early), manifest, str(tmp_path / "summaries")).collect()
    assert len(found) == 2 * (len(values) + 1)
    for row in found:
        own = values.get(row.source_file, np.zeros(0)) if row.column_name == "trip_distance" else np.zeros(0)
        at = landed.get(row.source_file, dt.datetime.max)
        old = [x for name, x in values.items() if landed.get(name, dt.datetime.max) < at] if row.column_name == "trip_distance" else []
        old = np.concatenate([*old, np.zeros(0)])
        assert (row.value_count, row.earlier_count) == (len(own), len(old))
        if not len(own) or not len(old):
            assert row.drift is None
            continue
        points = np.union1d(own, old)
        share = lambda x: np.searchsorted(np.sort(x), points, "right") / len(x)
        assert row.drift == pytest.approx(np.abs(share(own) - share(old)).max(), abs=0.005)


def test_drift_adds_up_equal_values_before_sorting_them(spark):
    summaries = spark.createDataFrame([("a.csv", "fare_amount", 1, [1.0])], SUMMARY_SCHEMA)
    manifest = spark.createDataFrame([("a.csv", dt.datetime(2016, 1, 1))], "file_name string, landed_at timestamp")
    plan = delivery_drift(summaries, manifest)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    windows = [i for i, line in enumerate(plan) if "Window [" in line]
    assert not any("quantiles" in plan[i] for i in windows)
    by_value = [i for i in windows if ", [value#" in plan[i]]
    for i in by_value:
        added_up = next(line for line in plan[i + 1 :] if "Project [" not in line)
        assert "Aggregate [" in added_up and "source_file" not in added_up, plan[i : i + 4]
    assert by_value


def test_released_trips_hide_among_others(spark):
    draw = random.Random(3)
    start = dt.datetime(2016, 3, 1, tzinfo=dt.timezone.utc)
    near = lambda middle: round(middle + draw.choice([0, 0, 0.004, 0.01, 0.03, 0.2]), 6)
    rows = [(start + dt.timedelta(minutes=draw.randrange(60 * 24 * 40)), near(40.71), near(-73.98), near(40.75), near(-73.91), draw.choice([0.5, 2.5, 7.49])) for _ in range(900)]
    rows += [(start, 40.7, -73.9, 40.7, -73.9, 2.5)] * 25_000
    rows += [(start + dt.timedelta(days=50, hours=h * (i % 2)), 40.66 + i / 100, -73.5, 40.7, -73.5, 9.0) for h in (0, 9) for i in range(6)]
    columns = "tpep_pickup_datetime timestamp, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double, total_amount double"
    found = public_trip_release(spark.createDataFrame(rows, columns), k=5)
    found = Counter(tuple(r) for r in found.withColumn("period_start", F.col("period_start").cast("long")).collect())

    away = lambda x, places: float(Decimal(str(x)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))
    periods = [lambda t: t.replace(minute=0), lambda t: t.replace(minute=0), lambda t: t.replace(hour=0, minute=0), lambda t: t.replace(day=1, hour=0, minute=0)]
    want, left = Counter(), rows
    for level, (places, period) in enumerate(zip([2, 1, 1, 1], periods, strict=True), 1):
        group = lambda r: (level, int(period(r[0]).timestamp()), *[away(x, places) for x in r[1:5]])
        sizes = Counter(map(group, left))
        want.update((*group(r), away(r[5], 0)) for r in left if sizes[group(r)] >= 5)
        left = [r for r in left if sizes[group(r)] < 5]
    assert (found - want, want - found) == (Counter(), Counter())
    assert left and {row[0] for row in want} == {1, 2, 3, 4}
