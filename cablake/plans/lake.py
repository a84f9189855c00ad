"""The whole flow: landing delivery -> raw -> silver -> gold -> dashboard extracts.

A lake folder holds four layers: `raw/` (partitioned by delivery month),
`silver/` (partitioned by pickup month), `quarantine/` (partitioned by the
reason a line was rejected) and `gold/` (indicator tables partitioned by
pickup month, with `<table>_csv/` copies).  `refresh_lake` runs the stages in
order; a failing stage raises and stops the ones after it.  `upsert_delivery`
is the incremental variant that recomputes only the months a delivery
touches, and `withdraw_files` takes files back out; `upserts/` logs which
months they set out to refresh and whether they finished.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake import session
from cablake.config import DEDUPE_KEY, DEFAULT_CONFIG, LINE_ID_COLUMNS, RAW_COLUMNS, LakeConfig
from cablake.functions.parsing import clean_text
from cablake.operators import indicators
from cablake.operators.cleaning import checked_lines, silver_by_day, typed_trips
from cablake.operators.quality import first_failed_rule
from cablake.plans.export import export_dashboard
from cablake.plans.gold import build_gold, gold_tables, read_gold_table, write_csv_copy
from cablake.plans.raw_ingest import delivered_lines, ingest_lines, read_raw_layer, with_lineage
from cablake.plans.silver import build_silver, read_silver
from cablake.sinks import files
from cablake.sinks.partitions import replace_partitions
from cablake.sources import tables


@dataclass(frozen=True)
class LakeLayout:
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root.rstrip('/')}/raw"

    @property
    def silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def gold(self) -> str:
        return f"{self.root.rstrip('/')}/gold"

    @property
    def upserts(self) -> str:
        return f"{self.root.rstrip('/')}/upserts"


@dataclass(frozen=True)
class Delivery:
    """Delivered trip lines (source_file, line_no, text columns) and the landing manifest."""

    lines: DataFrame
    manifest: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, base_dir: str) -> "Delivery":
        """A delivery kept as tables: trip_records lines and the landing_files manifest."""
        return cls(tables.trip_records(spark, base_dir), tables.landing_files(spark, base_dir))

    @classmethod
    def from_landing(cls, spark: SparkSession, landing_dir: str) -> "Delivery":
        """A delivery as CSV files in a landing folder."""
        from cablake.sources.csv_delivery import read_delivery
        from cablake.sources.landing import list_landing

        manifest = list_landing(spark, landing_dir)
        return cls(read_delivery(spark, landing_dir, manifest), manifest)


def refresh_lake(
    spark: SparkSession,
    delivery: Delivery | str,
    lake_dir: str,
    export_dir: str,
    config: LakeConfig = DEFAULT_CONFIG,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Ingest, rebuild silver, compute gold and export; returns the stored monthly revenue.

    `delivery` is a landing folder of CSV files or a `Delivery` of stored
    tables.  The stages run in order and any failure stops the ones after it.
    """
    session.prepare(spark)
    if isinstance(delivery, str):
        delivery = Delivery.from_landing(spark, delivery)
    lake = LakeLayout(lake_dir)
    ingest_lines(spark, delivery.lines, delivery.manifest, lake.raw, loaded_at)
    build_silver(spark, read_raw_layer(spark, lake.raw), lake.silver, lake.quarantine, config.rules)
    build_gold(spark, read_silver(spark, lake.silver), lake.gold, config)
    export_dashboard(spark, lake.gold, export_dir)
    return read_gold_table(spark, lake.gold, "revenue_by_period")


def touched_months(raw_before: DataFrame, delivery: Delivery, config: LakeConfig = DEFAULT_CONFIG) -> list[str]:
    """Pickup months of valid trips among delivered lines and the lines they replace.

    Must run before the delivery is ingested.  The result has one value per
    calendar month, so it is small enough to bring to the driver.

    One valid line shows that its month is touched.  A few lines of every file
    show most months; after them only lines that may lie in other months are typed.
    """
    lines = delivered_lines(delivery.lines, delivery.manifest)
    stamped = with_lineage(lines, datetime(1970, 1, 1))
    delivered_months = with_lineage(lines.select("source_file").distinct(), datetime(1970, 1, 1)).select("ref_month").distinct()
    replaced = raw_before.join(delivered_months, "ref_month", "left_semi")
    affected = stamped.select(*RAW_COLUMNS).unionByName(replaced.select(*RAW_COLUMNS))

    def months_of(some: DataFrame) -> list[str]:
        # Valid lines are counted, not filtered: Spark would join that filter with the one on raw text, and type every line for it.
        valid = F.count_if(first_failed_rule(config.rules).isNull()).alias("valid")
        return [r[0] for r in typed_trips(some).groupBy("pickup_month").agg(valid).where("valid > 0").collect()]

    shown = months_of(affected.where(F.col("line_no") % 64 == 2))
    return shown + months_of(affected.where(~_pickup_month_text().isin(shown)))


def _pickup_month_text() -> Column:
    """The month that a raw line's pickup time begins with, which is its pickup month if the line is valid."""
    return F.substring(clean_text(F.col("tpep_pickup_datetime")), 1, 7)


UPSERT_LOG = "run string, month string, finished boolean"


def _log_upsert(spark: SparkSession, lake: LakeLayout, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, UPSERT_LOG).coalesce(1).write.mode("append").parquet(lake.upserts)


def _unfinished_upserts(spark: SparkSession, lake: LakeLayout) -> list[tuple[str, str]]:
    """(run, month) of upserts that stopped before all layers were refreshed."""
    if not files.exists(spark, lake.upserts):
        return []
    log = spark.read.schema(UPSERT_LOG).parquet(lake.upserts)
    return [tuple(r) for r in log.where("not finished").join(log.where("finished"), "run", "left_anti").select("run", "month").collect()]


def upsert_delivery(
    spark: SparkSession,
    delivery: Delivery,
    lake_dir: str,
    config: LakeConfig = DEFAULT_CONFIG,
    loaded_at: datetime | None = None,
) -> list[str]:
    """Ingest a delivery and refresh silver and gold only for the months it touches.

    Touched months are recomputed from the whole raw layer after the load (a
    trip's copies may sit in any file) and replaced partition by partition;
    all other months keep their stored files byte for byte.  The months are
    logged before the raw layer changes, so that the next upsert after a failed
    one refreshes its months too.  Returns the refreshed months.
    """
    session.prepare(spark)
    lake = LakeLayout(lake_dir)
    unfinished = _unfinished_upserts(spark, lake)
    months = sorted({month for _, month in unfinished} | set(touched_months(read_raw_layer(spark, lake.raw), delivery, config)))
    run = uuid.uuid4().hex
    if months:
        _log_upsert(spark, lake, [(run, month, False) for month in months])
    ingest_lines(spark, delivery.lines, delivery.manifest, lake.raw, loaded_at)
    if months:
        _refresh_months(spark, lake, months, config)
        _log_upsert(spark, lake, [(done, None, True) for done in sorted({run, *(earlier for earlier, _ in unfinished)})])
    return months


def _refresh_months(spark: SparkSession, lake: LakeLayout, months: list[str], config: LakeConfig) -> None:
    """Recompute silver and gold of some pickup months from the raw layer."""
    # Copies of a trip share its pickup time, hence its month: restricting
    # lines to the touched months before deduplication loses no survivor, and
    # lines of other months need no typing.
    lines = read_raw_layer(spark, lake.raw).where(_pickup_month_text().isin(months))
    replace_partitions(spark, silver_by_day(checked_lines(lines, config.rules)), lake.silver, "pickup_month", months, gathered=True)
    silver = read_silver(spark, lake.silver).where(F.col("pickup_month").isin(months))
    session.checkpoint_root(spark)
    cube = indicators.gold_cube(silver, config.grid_precision).checkpoint(eager=True)

    def refresh(item) -> None:
        name, table = item
        path = f"{lake.gold.rstrip('/')}/{name}"
        replace_partitions(spark, table, path, "pickup_month", months)
        write_csv_copy(read_gold_table(spark, lake.gold, name), f"{path}_csv", indicators.GOLD_KEYS[name])

    # Small, independent tables, as in `build_gold`.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(refresh, gold_tables(cube, config).items()))


def withdraw_files(spark: SparkSession, names: DataFrame, lake_dir: str, config: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Take wrongly delivered files (source_file) out of raw, silver and gold, as if they had never come.

    Returns (source_file, line_no, pickup_month, new_source_file, new_line_no)
    of each silver trip that came from them, with the line that silver now
    keeps for the same trip, null where no valid copy remains.  Only delivery
    months that hold such lines and pickup months that lose such trips are
    written anew.  The months are logged first, so that the next withdrawal or
    upsert completes a failed one.  The quarantine is left to the next refresh.
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    lake = LakeLayout(lake_dir)
    # Kept apart from the layers, which may be where the names were read from.
    names = names.select("source_file").distinct().checkpoint()
    kept = read_silver(spark, lake.silver).select(*LINE_ID_COLUMNS, "pickup_month", *[c for c in DEDUPE_KEY if c not in LINE_ID_COLUMNS])
    lost = kept.join(names, "source_file", "left_semi").checkpoint()
    unfinished = _unfinished_upserts(spark, lake)
    months = sorted({r[0] for r in lost.select("pickup_month").distinct().collect()} | {month for _, month in unfinished})
    run = uuid.uuid4().hex
    if months:
        _log_upsert(spark, lake, [(run, month, False) for month in months])

    raw = read_raw_layer(spark, lake.raw)
    delivered = [r[0] for r in raw.join(names, "source_file", "left_semi").select("ref_month").distinct().collect()]
    if delivered:
        remaining = raw.where(F.col("ref_month").isin(delivered)).join(names, "source_file", "left_anti").checkpoint()
        replace_partitions(spark, remaining, lake.raw, "ref_month", delivered, gathered=True)
    if months:
        _refresh_months(spark, lake, months, config)
        _log_upsert(spark, lake, [(done, None, True) for done in sorted({run, *(earlier for earlier, _ in unfinished)})])

    now = read_silver(spark, lake.silver).where(F.col("pickup_month").isin(months))
    now = now.select(*[F.col(c).alias(f"new_{c}") for c in (*LINE_ID_COLUMNS, *DEDUPE_KEY)])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in DEDUPE_KEY])
    return lost.join(now, same, "left").select(*LINE_ID_COLUMNS, "pickup_month", "new_source_file", "new_line_no")
