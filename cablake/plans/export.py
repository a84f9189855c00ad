"""Publish the indicator tables as named CSV extracts for dashboards."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cablake import session
from cablake.config import GOLD_TABLES
from cablake.operators.indicators import GOLD_KEYS
from cablake.plans.gold import read_gold_table
from cablake.sinks.csv_export import write_named_csv

log = logging.getLogger(__name__)


def export_dashboard(
    spark: SparkSession, gold_dir: str, out_dir: str, tables=GOLD_TABLES
) -> DataFrame:
    """Write `<out_dir>/<table>.csv` for each stored table; report missing ones.

    Returns one row per expected table: table_name, exported and row_count
    (NULL when the table was missing and skipped).  A missing table is a
    warning, not an error.
    """
    session.prepare(spark)
    report = []
    for name in tables:
        try:
            table = read_gold_table(spark, gold_dir, name)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            log.warning("indicator table %s is missing under %s; skipped", name, gold_dir)
            report.append((name, False, None))
            continue
        _, rows = write_named_csv(table, out_dir, name, GOLD_KEYS[name])
        report.append((name, True, rows))
    return spark.createDataFrame(report, "table_name string, exported boolean, row_count bigint")
