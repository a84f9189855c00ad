"""File-level behaviour: CSV layouts, raw month replacement, silver and gold jobs, exports.

The CSV files and lines written here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cablake.config import GOLD_TABLES
from cablake.plans.export import export_dashboard
from cablake.plans.gold import build_gold, read_gold_table
from cablake.plans.lake import Delivery, LakeLayout, refresh_lake, upsert_delivery
from cablake.plans.raw_ingest import ingest_lines, read_raw_layer, store_raw_layer
from cablake.plans.silver import build_silver, read_silver
from cablake.sinks.csv_export import read_named_csv, write_named_csv

HEADER_2016 = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,"
    "pickup_latitude,RatecodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,"
    "extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount"
)
HEADER_2015 = HEADER_2016.replace("RatecodeID", "RateCodeID").replace(",improvement_surcharge", "")
# Same columns as 2016, payment_type moved after the drop-off time.
HEADER_REORDERED = HEADER_2016.replace(",payment_type", "").replace(
    "tpep_dropoff_datetime,", "tpep_dropoff_datetime,payment_type,"
)


def trip_line(header: str, **values) -> str:
    base = {
        "vendorid": "1",
        "tpep_pickup_datetime": "2016-01-03 08:00:00",
        "tpep_dropoff_datetime": "2016-01-03 08:15:00",
        "passenger_count": "1",
        "trip_distance": "3.00",
        "pickup_longitude": "-73.99",
        "pickup_latitude": "40.75",
        "ratecodeid": "1",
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
    base.update({k.lower(): v for k, v in values.items()})
    return ",".join(base[h.lower()] for h in header.split(","))


def write_landing(folder: Path) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "trips_2016-01.csv").write_text(
        HEADER_2016 + "\n" + trip_line(HEADER_2016) + "\n" + trip_line(HEADER_2016, total_amount="15.80") + "\n"
    )
    (folder / "trips_2015-01.csv").write_text(
        HEADER_2015
        + "\n"
        + trip_line(HEADER_2015, tpep_pickup_datetime="2015-01-05 10:00:00", tpep_dropoff_datetime="2015-01-05 10:20:00", tolls_amount="5")
        + "\n"
    )
    (folder / "trips_2016-02.csv").write_text(
        HEADER_REORDERED
        + "\n"
        + trip_line(
            HEADER_REORDERED,
            payment_type="2",
            tpep_pickup_datetime="2016-02-01 09:00:00",
            tpep_dropoff_datetime="2016-02-01 09:10:00",
            tolls_amount="5.54",
        )
        + "\n"
    )
    (folder / "trips_2016-03.csv").write_text(HEADER_2016 + "\n")
    (folder / "notes.txt").write_text("delivery notes, not trip data\n")
    (folder / "_SUCCESS").write_text("")


def test_full_refresh_from_landing_csv(spark, tmp_path):
    landing = tmp_path / "landing"
    write_landing(landing)
    lake = tmp_path / "lake"
    revenue = refresh_lake(spark, str(landing), str(lake), str(tmp_path / "out"))
    rows = {r.pickup_month: r for r in revenue.collect()}
    assert set(rows) == {"2015-01", "2016-01", "2016-02"}
    assert rows["2016-01"].trip_count == 2 and rows["2016-01"].total_revenue == 30.6
    assert rows["2016-02"].total_tolls == 5.54
    extracts = sorted(os.listdir(tmp_path / "out"))
    assert extracts == sorted(f"{t}.csv" for t in GOLD_TABLES)
    raw = read_raw_layer(spark, LakeLayout(str(lake)).raw)
    assert {r.ref_month for r in raw.select("ref_month").distinct().collect()} == {"2016-01", "2015-01", "2016-02"}


def _raw_rows(spark, rows):
    schema = (
        "source_file string, line_no bigint, "
        + ", ".join(f"{c} string" for c in HEADER_2016.split(","))
        + ", ingestion_timestamp timestamp, ref_month string"
    )
    return spark.createDataFrame(rows, schema)


def _lines(spark, rows):
    schema = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in HEADER_2016.split(","))
    return spark.createDataFrame(rows, schema)


def _values(**kw):
    return tuple(trip_line(HEADER_2016, **kw).split(","))


def _manifest(spark, names):
    return spark.createDataFrame(
        [(n, dt.datetime(2016, 4, 5, i), 100, HEADER_2016) for i, n in enumerate(names)],
        "file_name string, landed_at timestamp, byte_size bigint, header_line string",
    )


def test_ingest_replaces_only_delivered_months(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    old = dt.datetime(2016, 3, 1)
    store_raw_layer(
        spark,
        _raw_rows(
            spark,
            [
                ("old_2015-12.csv", 2, *_values(), old, "2015-12"),
                ("old_2016-01.csv", 2, *_values(), old, "2016-01"),
            ],
        ),
        raw_dir,
    )
    delivery = _lines(spark, [("a_2016-01.csv", 2, *_values()), ("b_2016-01.csv", 2, *_values())])
    counts = ingest_lines(spark, delivery, _manifest(spark, ["a_2016-01.csv", "b_2016-01.csv"]), raw_dir)
    assert {(r.source_file, r.rows_loaded) for r in counts.collect()} == {("a_2016-01.csv", 1), ("b_2016-01.csv", 1)}
    layer = read_raw_layer(spark, raw_dir)
    files = sorted(r.source_file for r in layer.collect())
    assert files == ["a_2016-01.csv", "b_2016-01.csv", "old_2015-12.csv"]
    # Loading the same delivery again gives the same layer.
    ingest_lines(spark, delivery, _manifest(spark, ["a_2016-01.csv", "b_2016-01.csv"]), raw_dir)
    assert sorted(r.source_file for r in read_raw_layer(spark, raw_dir).collect()) == files


def test_silver_counts_and_header_only_input(spark, tmp_path):
    lines = _lines(spark, [("t_2016-01.csv", 2, *_values()), ("t_2016-01.csv", 3, *_values(passenger_count="0"))])
    report = build_silver(spark, lines, str(tmp_path / "silver"), str(tmp_path / "quarantine"))
    assert (report.rows_read, report.rows_kept, report.rows_discarded) == (2, 1, 1)
    assert report.discarded_share == 0.5
    assert read_silver(spark, str(tmp_path / "silver")).count() == 1
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [(r.line_no, r.reason) for r in quarantined] == [(3, "passengers")]
    empty = build_silver(spark, lines.limit(0), str(tmp_path / "silver2"))
    assert empty.rows_read == 0 and empty.discarded_share is None


def test_gold_build_and_export_skip_missing_tables(spark, tmp_path):
    lines = _lines(
        spark,
        [
            ("t_2016-01.csv", 2, *_values()),
            ("t_2016-01.csv", 3, *_values(payment_type="9", total_amount="20.00")),
        ],
    )
    silver = tmp_path / "silver"
    build_silver(spark, lines, str(silver))
    gold = tmp_path / "gold"
    counts = {r.table_name: r.row_count for r in build_gold(spark, read_silver(spark, str(silver)), str(gold)).collect()}
    assert counts["revenue_by_period"] == 1 and counts["payment_type_distribution"] == 2
    assert (gold / "trips_by_hour_csv").is_dir()
    missing = GOLD_TABLES[-1]
    # The test moves one stored table away to make it missing.
    os.rename(gold / missing, tmp_path / "moved_away")
    report = export_dashboard(spark, str(gold), str(tmp_path / "out"))
    by_name = {r.table_name: r for r in report.collect()}
    assert by_name[missing].exported is False and by_name[missing].row_count is None
    assert all(by_name[t].exported for t in GOLD_TABLES[:-1])
    assert sorted(os.listdir(tmp_path / "out")) == sorted(f"{t}.csv" for t in GOLD_TABLES[:-1])
    text = (tmp_path / "out" / "payment_type_distribution.csv").read_text().splitlines()
    assert text[0] == "pickup_month,payment_type,trip_count,avg_tip,total_revenue,payment_type_label"
    assert text[1].startswith("2016-01,1,") and text[2].startswith("2016-01,9,")


def test_named_csv_round_trip_and_rerun(spark, tmp_path):
    df = spark.createDataFrame(
        [("2016-02", 2, 1.5), ("2016-01", 1, None), (None, 3, 2.25)], "pickup_month string, n bigint, v double"
    )
    out = str(tmp_path / "out")
    path, rows = write_named_csv(df, out, "table", ["pickup_month"])
    assert rows == 3
    assert os.listdir(out) == ["table.csv"]
    back = read_named_csv(spark, path, "pickup_month string, n bigint, v double").collect()
    assert [tuple(r) for r in back] == [(None, 3, 2.25), ("2016-01", 1, None), ("2016-02", 2, 1.5)]
    write_named_csv(df.where(F.col("n") > 1), out, "table", ["pickup_month"])
    assert os.listdir(out) == ["table.csv"]
    assert len(read_named_csv(spark, path, "pickup_month string, n bigint, v double").collect()) == 2


def test_upsert_rewrites_only_touched_months(spark, tmp_path):
    lake = LakeLayout(str(tmp_path / "lake"))
    old = dt.datetime(2016, 3, 1)
    store_raw_layer(
        spark,
        _raw_rows(
            spark,
            [
                ("old_2015-12.csv", 2, *_values(tpep_pickup_datetime="2015-12-03 08:00:00", tpep_dropoff_datetime="2015-12-03 08:15:00"), old, "2015-12"),
                # A stray trip of 2006 delivered with January: it disappears with the redelivery.
                ("old_2016-01.csv", 2, *_values(tpep_pickup_datetime="2006-01-03 08:00:00", tpep_dropoff_datetime="2006-01-03 08:15:00"), old, "2016-01"),
                ("old_2016-01.csv", 3, *_values(), old, "2016-01"),
            ],
        ),
        lake.raw,
    )
    build_silver(spark, read_raw_layer(spark, lake.raw), lake.silver)
    build_gold(spark, read_silver(spark, lake.silver), lake.gold)
    december = sorted((Path(lake.gold) / "revenue_by_period" / "pickup_month=2015-12").glob("*.parquet"))
    before = [p.read_bytes() for p in december]
    delivery = Delivery(
        _lines(spark, [("new_2016-01.csv", 2, *_values(total_amount="16.80"))]),
        _manifest(spark, ["new_2016-01.csv"]),
    )
    touched = upsert_delivery(spark, delivery, lake.root)
    assert sorted(touched) == ["2006-01", "2016-01"]
    revenue = {r.pickup_month: r.total_revenue for r in read_gold_table(spark, lake.gold, "revenue_by_period").collect()}
    assert revenue == {"2015-12": 14.8, "2016-01": 16.8}
    after = sorted((Path(lake.gold) / "revenue_by_period" / "pickup_month=2015-12").glob("*.parquet"))
    assert [p.read_bytes() for p in after] == before
    assert read_silver(spark, lake.silver).count() == 2


def test_upsert_after_a_failed_one_leaves_no_stale_month(spark, tmp_path, monkeypatch):
    from cablake.plans import lake as lake_plan

    lake = LakeLayout(str(tmp_path / "lake"))
    stray = _values(tpep_pickup_datetime="2006-01-03 08:00:00", tpep_dropoff_datetime="2006-01-03 08:15:00")
    old = dt.datetime(2016, 3, 1)
    store_raw_layer(spark, _raw_rows(spark, [("old_2016-01.csv", 2, *stray, old, "2016-01"), ("old_2016-01.csv", 3, *_values(), old, "2016-01")]), lake.raw)
    build_silver(spark, read_raw_layer(spark, lake.raw), lake.silver)
    build_gold(spark, read_silver(spark, lake.silver), lake.gold)
    delivery = Delivery(_lines(spark, [("new_2016-01.csv", 2, *_values(total_amount="16.80"))]), _manifest(spark, ["new_2016-01.csv"]))

    def fail(*args):
        raise OSError("storage is away")

    # The raw layer and silver are replaced, gold is not.
    with monkeypatch.context() as patch:
        patch.setattr(lake_plan, "gold_tables", fail)
        with pytest.raises(OSError):
            upsert_delivery(spark, delivery, lake.root)
    assert upsert_delivery(spark, delivery, lake.root) == ["2006-01", "2016-01"]
    revenue = {r.pickup_month: r.total_revenue for r in read_gold_table(spark, lake.gold, "revenue_by_period").collect()}
    assert revenue == {"2016-01": 16.8}
    assert upsert_delivery(spark, delivery, lake.root) == ["2016-01"]


def test_ingest_landing_reads_csv_folder(spark, tmp_path):
    from cablake.plans.raw_ingest import ingest_landing

    landing = tmp_path / "landing"
    write_landing(landing)
    counts = {r.source_file: r.rows_loaded for r in ingest_landing(spark, str(landing), str(tmp_path / "raw")).collect()}
    assert counts == {"trips_2016-01.csv": 2, "trips_2015-01.csv": 1, "trips_2016-02.csv": 1, "trips_2016-03.csv": 0}
    assert read_raw_layer(spark, str(tmp_path / "raw")).count() == 4


def test_gathered_rows_are_written_where_they_are(spark, tmp_path):
    from cablake.sinks.partitions import replace_partitions

    rows = spark.range(0, 30, 1, 3).selectExpr("id", "'2016-01' month")
    replace_partitions(spark, rows, str(tmp_path / "table"), "month", ["2016-01"], gathered=True)
    assert len(list((tmp_path / "table" / "month=2016-01").glob("*.parquet"))) == 3
    assert spark.read.parquet(str(tmp_path / "table")).count() == 30


def test_replaced_partitions_compute_their_rows_once(spark, tmp_path):
    from cablake.sinks.partitions import replace_partitions

    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    path = str(tmp_path / "table")
    spark.createDataFrame([(1, "2016-01"), (2, "2016-02"), (3, "2016-03")], "id bigint, month string").write.partitionBy("month").parquet(path)
    rows = spark.range(30).selectExpr("id", "'2016-01' month").mapInArrow(count, "id bigint, month string")
    replace_partitions(spark, rows, path, "month", ["2016-01", "2016-02"], gathered=True)
    assert computed.value == 30
    assert {r.month: r["count"] for r in spark.read.parquet(path).groupBy("month").count().collect()} == {"2016-01": 30, "2016-03": 1}
    # Without any row, both months are cleared.
    replace_partitions(spark, rows.where("id < 0"), path, "month", ["2016-01", "2016-02"])
    assert [r.month for r in spark.read.parquet(path).collect()] == ["2016-03"]


def test_touched_months_include_one_of_a_single_stray_line(spark):
    from cablake.plans.lake import touched_months

    lines = [("a_2016-01.csv", i, *_values()) for i in range(2, 70)]
    # Neither line is among the first that are looked at; the second is not valid.
    lines.append(("a_2016-01.csv", 71, *_values(tpep_pickup_datetime=" 2009-05-03 08:00:00", tpep_dropoff_datetime="2009-05-03 08:15:00")))
    lines.append(("a_2016-01.csv", 72, *_values(tpep_pickup_datetime="2010-05-03 08:00:00", tpep_dropoff_datetime="2010-05-03 07:15:00")))
    delivery = Delivery(_lines(spark, lines), _manifest(spark, ["a_2016-01.csv"]))
    assert sorted(touched_months(_raw_rows(spark, []), delivery)) == ["2009-05", "2016-01"]
