"""Nightly refresh: ingest waiting reports, rebuild the mart for the loaded days, refresh daily demand.

``refresh`` works on fact tables stored as day-partitioned Parquet below a
root folder.  It loads payments, then tickets (which read payment times),
then occupancy; rebuilds the train-class mart only for the train dates the
batch touched and stores it by date; and returns those dates' daily demand.
Every step replaces whole days, so rerunning with the same inbox leaves the
tables and the result unchanged.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from railcast.operators import demand, ingest, mart
from railcast.plans import ingest_jobs
from railcast.session import scratch_path
from railcast.sources import reports, sinks
from railcast.sources.tables import RailTables

FACT_PARTITIONS = {
    "payments": ("operation_date_time", "operation_day"),
    "tickets": ("departure_date", "departure_day"),
}
DEFAULT_LOAD_DATE = dt.date(2024, 12, 31)


def store_facts(tables: RailTables, root: str) -> None:
    """Write the fact tables as day-partitioned datasets below ``root``."""
    for name, (day_col, part) in FACT_PARTITIONS.items():
        sinks.replace_days(tables.get(name), os.path.join(root, name), day_col, part)
    sinks.write_snapshot(tables.occupancy_snapshots, os.path.join(root, "occupancy_snapshots"))


def fact_partitions(name: str) -> dict:
    """Partition columns of a stored fact table and how to derive them from a fact row."""
    return {
        "payments": {"operation_day": F.to_date("operation_date_time")},
        "tickets": {"departure_day": F.to_date("departure_date")},
        "occupancy_snapshots": {"data_date": F.col("data_date"), "date": F.col("date")},
    }[name]


def _read_loaded(spark, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stored_tables(tables: RailTables, root: str, overlay: bool = False) -> RailTables:
    """Fact tables as stored below ``root``.

    With ``overlay`` the folders below ``root`` hold only the loaded
    partitions and the current table is copy-on-write: the base tables of
    ``tables`` without the replaced partitions, plus the loaded ones.  The
    replaced-partition list is a distinct over the partition columns (one row
    per day), so the anti-join is broadcastable.
    """
    spark = tables.spark
    frames = {}
    for name in ("payments", "tickets", "occupancy_snapshots"):
        columns = tables.get(name).columns
        loaded = _read_loaded(spark, os.path.join(root, name))
        if not overlay:
            frames[name] = loaded.select(*columns)
            continue
        if loaded is None:
            continue
        derive = fact_partitions(name)
        parts = list(derive)
        replaced = loaded.select(*parts).distinct()
        base = tables.get(name).withColumns(derive)
        kept = base.join(F.broadcast(replaced), parts, "left_anti")
        frames[name] = kept.select(*columns).unionByName(loaded.select(*columns))
    return tables.with_tables(**frames)


def refresh(tables: RailTables, report_cells: DataFrame, root: str, load_date=DEFAULT_LOAD_DATE,
            overlay: bool = False) -> DataFrame:
    spark = tables.spark
    extracts = os.path.join(root, "extracts")
    cells = report_cells.persist()
    detected = reports.detect_report_sheets(cells).persist()

    pay = ingest.ingest_payment_reports(cells, detected)
    ingest_jobs.load_payment_batch(pay, os.path.join(root, "payments"), extracts, tables.payments)
    current = stored_tables(tables, root, overlay)

    tick = ingest.ingest_ticket_reports(cells, current.timetable, current.payments, detected)
    ingest_jobs.load_ticket_batch(tick, os.path.join(root, "tickets"), extracts, tables.tickets)
    occ = ingest.ingest_occupancy_reports(cells, load_date, detected)
    ingest_jobs.load_occupancy_batch(occ, os.path.join(root, "occupancy_snapshots"), extracts,
                                     tables.occupancy_snapshots)
    current = stored_tables(tables, root, overlay)

    touched = tick.kept.select("train_departure_date_short").filter(F.col("train_departure_date_short").isNotNull()).distinct()
    bounds = touched.agg(F.min("train_departure_date_short"), F.max("train_departure_date_short")).first()
    if bounds[0] is None:
        return spark.createDataFrame([], "corridor_name string, train_departure_date_short date, passengers long, revenue decimal(38,2)")
    mart_rows = mart.metrics_class(current, bounds[0], bounds[1]).join(touched, "train_departure_date_short", "left_semi")
    sinks.replace_days(mart_rows, os.path.join(root, "metrics_class"), "train_departure_date_short", "train_day")
    stored_mart = spark.read.parquet(os.path.join(root, "metrics_class")).join(
        touched, "train_departure_date_short", "left_semi"
    )
    daily = demand.daily_series(stored_mart)
    detected.unpersist()
    cells.unpersist()
    return daily.select("corridor_name", "train_departure_date_short", "passengers", "revenue")


def daily_refresh(spark: SparkSession, path: str, load_date=DEFAULT_LOAD_DATE, full_copy: bool = False) -> DataFrame:
    """Refresh copies of the fact tables of ``path`` from its waiting report cells.

    The copies are copy-on-write: only the loaded days are written, and each
    fact table reads as the originals without those days plus the new ones.
    ``full_copy`` writes complete day-partitioned copies first instead.
    """
    tables = RailTables(spark, path)
    root = scratch_path(spark, "refresh")
    if full_copy:
        store_facts(tables, root)
    return refresh(tables, tables.report_cells, root, load_date, overlay=not full_copy)
