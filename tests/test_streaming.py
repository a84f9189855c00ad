"""Streaming jobs over small landing folders the tests fill file by file.

All trips and file names here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from cablake.config import TRIP_VALUE_COLUMNS
from cablake.operators.cleaning import silver_trips
from cablake.streaming.raw_stream import read_stream_raw_layer, start_raw_ingest_stream
from cablake.streaming.silver_stream import read_stream_silver, start_silver_stream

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
SCHEMA = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in TRIP_VALUE_COLUMNS)


class LandingFolder:
    """A landing folder the test fills one line file at a time, in arrival order."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.dir = os.path.join(root, "landing")
        os.makedirs(self.dir)
        self.arrivals = []
        self.clock = time.time() - 1000

    def land(self, name, lines):
        rows = []
        for line_no, change in lines:
            row = dict(BASE)
            row.update(change)
            rows.append((name, line_no, *[row[c] for c in TRIP_VALUE_COLUMNS]))
        staged = os.path.join(self.root, "staged", name)
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staged)
        part = [p for p in os.listdir(staged) if p.endswith(".parquet")][0]
        target = os.path.join(self.dir, f"{name}.parquet")
        os.replace(os.path.join(staged, part), target)
        self.clock += 10
        os.utime(target, (self.clock, self.clock))
        self.arrivals.append((name, dt.datetime(2016, 4, 5) + dt.timedelta(hours=len(self.arrivals))))

    def manifest(self):
        return self.spark.createDataFrame(self.arrivals, "file_name string, landed_at timestamp")

    def lines(self):
        return self.spark.read.schema(SCHEMA).parquet(self.dir)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path))


def test_raw_stream_stores_every_line_once_across_restarts(spark, landing, tmp_path):
    raw_dir, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    landing.land("t_2016-01_a.csv", [(2, {}), (3, {"trip_distance": "abc"})])
    run(start_raw_ingest_stream(spark, landing.dir, raw_dir, ckpt))
    run(start_raw_ingest_stream(spark, landing.dir, raw_dir, ckpt))  # nothing new: nothing added
    landing.land("t_2016-02_b.csv", [(2, {}), (2, {})])  # a line repeated inside a file is kept
    run(start_raw_ingest_stream(spark, landing.dir, raw_dir, ckpt))
    raw = read_stream_raw_layer(spark, raw_dir)
    got = sorted((r.source_file, r.line_no, r.ref_month) for r in raw.collect())
    assert got == [
        ("t_2016-01_a.csv", 2, "2016-01"),
        ("t_2016-01_a.csv", 3, "2016-01"),
        ("t_2016-02_b.csv", 2, "2016-02"),
        ("t_2016-02_b.csv", 2, "2016-02"),
    ]
    stamps = raw.groupBy("source_file").agg(F.count_distinct("ingestion_timestamp").alias("n")).collect()
    assert all(r.n == 1 for r in stamps)


def test_silver_stream_keeps_first_arrival_and_ignores_late_copies(spark, landing, tmp_path):
    silver_dir, ckpt = str(tmp_path / "silver"), str(tmp_path / "ckpt")
    same_trip = {"total_amount": "20.00"}
    # File names sort opposite to arrival order, so arrival, not the name, decides.
    landing.land("z_2016-01.csv", [(5, {**same_trip, "payment_type": "2"}), (6, {}), (7, {"passenger_count": "0"})])
    landing.land("y_2016-01.csv", [(3, {"total_amount": "30.00"}), (4, {"total_amount": "30.00"})])
    run(start_silver_stream(spark, landing.dir, landing.manifest(), silver_dir, ckpt))
    landing.land("a_2016-01.csv", [(2, {**same_trip, "payment_type": "1"}), (3, {"total_amount": "40.00"})])
    run(start_silver_stream(spark, landing.dir, landing.manifest(), silver_dir, ckpt))
    rows = sorted((r.source_file, r.line_no, r.payment_type) for r in read_stream_silver(spark, silver_dir).collect())
    assert rows == [
        ("a_2016-01.csv", 3, 1),
        ("y_2016-01.csv", 3, 1),
        ("z_2016-01.csv", 5, 2),
        ("z_2016-01.csv", 6, 1),
    ]


def test_a_batch_that_runs_again_replaces_its_own_files(spark, tmp_path, monkeypatch):
    from cablake.sinks import batches

    monkeypatch.setattr(batches, "ROWS_PER_FILE", 10)
    table = str(tmp_path / "table")
    rows = spark.range(40).selectExpr("'a.csv' as source_file", "id as line_no", "if(id < 35, '2016-01', '2016-02') as month")
    for batch_id in (0, 0, 1):
        batches.append_batch(spark, rows, table, "month", batch_id)
    assert spark.read.parquet(table).count() == 80
    assert spark.read.parquet(table).where(batches.of_other_batches(1)).count() == 40
    assert len([name for name in os.listdir(f"{table}/month=2016-01") if name.startswith("batch-")]) > 2


def test_csv_stream_binds_each_header_and_survives_a_rerun(spark, tmp_path):
    from cablake.plans.raw_ingest import read_raw_layer
    from cablake.streaming.raw_stream import start_raw_csv_stream

    header = ",".join(TRIP_VALUE_COLUMNS)
    moved = ",".join([c for c in TRIP_VALUE_COLUMNS if c != "payment_type"][:3] + ["payment_type"]
                     + [c for c in TRIP_VALUE_COLUMNS if c != "payment_type"][3:])
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def line(order, **change):
        row = dict(BASE)
        row.update(change)
        return ",".join(row[c] for c in order.split(","))

    (landing_dir / "t_2016-01.csv").write_text(header + "\n" + line(header) + "\n" + line(header, payment_type="3") + "\n")
    raw_dir, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    run(start_raw_csv_stream(spark, str(landing_dir), raw_dir, ckpt))
    (landing_dir / "t_2016-02.csv").write_text(moved + "\n" + line(moved, payment_type="2") + "\n")
    (landing_dir / "_ignored.csv").write_text(header + "\n" + line(header) + "\n")
    run(start_raw_csv_stream(spark, str(landing_dir), raw_dir, ckpt))
    run(start_raw_csv_stream(spark, str(landing_dir), raw_dir, ckpt))
    rows = sorted((r.source_file, r.line_no, r.payment_type, r.ref_month) for r in read_raw_layer(spark, raw_dir).collect())
    assert rows == [
        ("t_2016-01.csv", 2, "1", "2016-01"),
        ("t_2016-01.csv", 3, "3", "2016-01"),
        ("t_2016-02.csv", 2, "2", "2016-02"),
    ]


def test_silver_stream_matches_first_arrival_reference(spark, landing, tmp_path):
    import duckdb

    from cablake.operators import reference_sql
    from tests.compare import assert_same_rows

    silver_dir, ckpt = str(tmp_path / "silver"), str(tmp_path / "ckpt")
    copy = {"total_amount": "25.00"}
    landing.land("m_2016-01.csv", [(2, {**copy, "payment_type": "2"}), (3, {}), (4, {"fare_amount": "NaN"})])
    landing.land("b_2016-01.csv", [(2, {**copy, "payment_type": "4"}), (3, {"VendorID": None}), (4, {"VendorID": None})])
    run(start_silver_stream(spark, landing.dir, landing.manifest(), silver_dir, ckpt))
    landing.land("a_2016-02.csv", [(2, copy), (3, {"total_amount": "35.00"})])
    run(start_silver_stream(spark, landing.dir, landing.manifest(), silver_dir, ckpt))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    trip_records = landing.lines().toPandas()
    landing_files = landing.manifest().toPandas()
    con.register("trip_records", trip_records)
    con.register("landing_files", landing_files)
    want = con.execute(reference_sql.statement("silver_first_arrival")).df()
    got = read_stream_silver(spark, silver_dir).toPandas()
    assert len(want) == 4
    assert_same_rows(got, want, list(want.columns), label="first arrival")


def batches_of(ckpt, name):
    return len([entry for entry in os.listdir(f"{ckpt}/{name}/offsets") if not entry.startswith(".")])


def test_small_files_share_a_batch_of_the_raw_stream(spark, landing, tmp_path):
    raw_dir, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    for day in "abc":
        landing.land(f"t_2016-01_{day}.csv", [(2, {})])
    run(start_raw_ingest_stream(spark, landing.dir, raw_dir, ckpt))
    assert batches_of(ckpt, "raw") == 1 and read_stream_raw_layer(spark, raw_dir).count() == 3


def test_small_files_share_a_batch_of_the_silver_stream(spark, landing, tmp_path):
    silver_dir, ckpt = str(tmp_path / "silver"), str(tmp_path / "ckpt")
    # File names sort opposite to arrival order.
    for name in "cba":
        landing.land(f"{name}_2016-01.csv", [(2, {}), (3, {"total_amount": f"{ord(name)}.00"})])
    run(start_silver_stream(spark, landing.dir, landing.manifest(), silver_dir, ckpt))
    rows = sorted((r.source_file, r.line_no) for r in read_stream_silver(spark, silver_dir).collect())
    assert rows == [("a_2016-01.csv", 3), ("b_2016-01.csv", 3), ("c_2016-01.csv", 2), ("c_2016-01.csv", 3)]
    assert batches_of(ckpt, "silver") == 1


def many_silver_files(spark, landing, tmp_path):
    """A silver table of ten files, one trip each."""
    trips = landing.land("t_2016-01.csv", [(n, {"total_amount": f"{n}.00"}) for n in range(10)]) or silver_trips(landing.lines())
    trips.repartitionByRange(10, "line_no").write.partitionBy("pickup_month").parquet(str(tmp_path / "silver"))
    return str(tmp_path / "silver")


@pytest.mark.parametrize("start", [start_silver_stream])
def test_line_streams_parse_each_value_once(spark, landing, tmp_path, capsys, start):
    landing.land("t_2016-01.csv", [(2, {})])
    query = start(spark, landing.dir, landing.manifest(), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    run(query)
    query.explain()
    plan = capsys.readouterr().out.splitlines()
    # A rule tested in a filter below the typing would parse its values a second time.
    assert any("Project" in line and "trip_distance" in line for line in plan)
    assert not any("Filter" in line and "trip_distance" in line for line in plan if "FileScan" not in line)
