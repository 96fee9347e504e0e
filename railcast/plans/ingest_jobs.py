"""Report ingest jobs over a folder of tables.

Each job ingests the waiting report cells, performs the load steps (fact
table day replacement, reject and duplicate extracts, audit rows, date-run
check) below a fresh folder under the shared checkpoint folder, and returns
the ingested rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators import ingest
from railcast.session import scratch_path, stored
from railcast.sources import reports, sinks
from railcast.sources.tables import RailTables

log = logging.getLogger(__name__)

DEFAULT_LOAD_DATE = dt.date(2024, 12, 31)
AUDIT_USER = "railcast"


def _tables(spark: SparkSession, path: str) -> RailTables:
    return RailTables(spark, path)


def detect_report_sheets(spark: SparkSession, path: str) -> DataFrame:
    return reports.detect_report_sheets(_tables(spark, path).report_cells)


def extract_report_rows(spark: SparkSession, path: str) -> DataFrame:
    return reports.extract_report_rows(_tables(spark, path).report_cells)


def coerce_ticket_cells(spark: SparkSession, path: str) -> DataFrame:
    return ingest.coerce_ticket_cells(_tables(spark, path).report_cells)


def quarantine_ticket_rows(spark: SparkSession, path: str) -> DataFrame:
    """Mark clean ticket rows; write the rejects, and the sheets failed for having no clean row, as extracts."""
    parsed = reports.materialized_report(_tables(spark, path).report_cells, reports.TRAIN_LIST)
    root = scratch_path(spark, "quarantine")
    sinks.write_extract(parsed.filter(~F.col("clean")), os.path.join(root, "tickets_rejects"))
    sinks.write_extract(reports.failed_sheets(parsed), os.path.join(root, "tickets_skipped_sheets"))
    return parsed.select("file", "sheet", "row_no", "clean", "missing")


def missing_timetable_trains(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    return ingest.missing_timetable_trains(t.tickets, t.timetable)


def first_operation_per_ticket(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    return ingest.first_operation(t.tickets, t.payments)


def dedupe_tickets(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    marked = stored(ingest.dedupe_tickets(t.tickets, t.payments), "marked-tickets")
    sinks.write_extract(marked.filter(~F.col("kept")), scratch_path(spark, "tickets_duplicates"))
    return marked


def dedupe_occupancy_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return ingest.dedupe_occupancy_snapshots(_tables(spark, path).occupancy_snapshots)


def load_date_runs(spark: SparkSession, path: str) -> DataFrame:
    return ingest.date_runs(_tables(spark, path).tickets, "departure_date")


def warn_on_gaps(df: DataFrame, day_col: str, label: str) -> DataFrame:
    """Log a warning when the loaded days are not one consecutive run; returns the runs."""
    runs = ingest.date_runs(df, day_col)
    found = runs.limit(2).count()
    if found > 1:
        log.warning("%s batch days are not one consecutive run", label)
    return runs


def load_payment_batch(outcome: ingest.IngestOutcome, table: str, extracts: str, like: DataFrame) -> DataFrame:
    """Replace the batch's operation days in the payment table; write rejects and audit rows."""
    rows = ingest.fact_columns(outcome.kept, like)
    sinks.replace_days(rows, table, "operation_date_time", "operation_day")
    sinks.write_extract(outcome.rejects, os.path.join(extracts, "payments_rejects"))
    sinks.append_audit(
        sinks.audit_rows(rows, "operation_date_time", "payments", AUDIT_USER, dt.datetime.now()),
        os.path.join(extracts, "audit"),
    )
    return rows


def load_ticket_batch(outcome: ingest.IngestOutcome, table: str, extracts: str, like: DataFrame) -> DataFrame:
    """Replace the batch's departure days in the ticket table; write extracts, audit and gap check."""
    rows = ingest.fact_columns(outcome.kept, like)
    sinks.replace_days(rows, table, "departure_date", "departure_day")
    sinks.write_extract(outcome.rejects, os.path.join(extracts, "tickets_rejects"))
    sinks.write_extract(outcome.duplicates, os.path.join(extracts, "tickets_duplicates"))
    sinks.write_extract(outcome.skipped_sheets, os.path.join(extracts, "tickets_skipped_sheets"))
    sinks.append_audit(
        sinks.audit_rows(rows, "departure_date", "tickets", AUDIT_USER, dt.datetime.now()),
        os.path.join(extracts, "audit"),
    )
    warn_on_gaps(rows, "departure_date", "ticket")
    return rows


def load_occupancy_batch(outcome: ingest.IngestOutcome, table: str, extracts: str, like: DataFrame) -> DataFrame:
    """Store the batch under its load date, replacing only that date's snapshot of the batch dates."""
    rows = ingest.fact_columns(outcome.kept, like)
    sinks.write_snapshot(rows, table)
    sinks.write_extract(outcome.rejects, os.path.join(extracts, "occupancy_rejects"))
    sinks.write_extract(outcome.duplicates, os.path.join(extracts, "occupancy_duplicates"))
    sinks.append_audit(
        sinks.audit_rows(rows, "date", "occupancy_snapshots", AUDIT_USER, dt.datetime.now()),
        os.path.join(extracts, "audit"),
    )
    return rows


def ingest_payment_reports(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    outcome = ingest.ingest_payment_reports(t.report_cells)
    root = scratch_path(spark, "payments-load")
    load_payment_batch(outcome, os.path.join(root, "payments"), os.path.join(root, "extracts"), t.payments)
    return outcome.kept.select("ticket_number", "operation_date_time", "operation_amount", "detail_type")


def ingest_ticket_reports(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    outcome = ingest.ingest_ticket_reports(t.report_cells, t.timetable, t.payments)
    root = scratch_path(spark, "tickets-load")
    load_ticket_batch(outcome, os.path.join(root, "tickets"), os.path.join(root, "extracts"), t.tickets)
    return outcome.kept.select(*ingest.TICKET_INGEST_COLUMNS)


def ingest_occupancy_reports(spark: SparkSession, path: str, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    t = _tables(spark, path)
    outcome = ingest.ingest_occupancy_reports(t.report_cells, load_date)
    root = scratch_path(spark, "occupancy-load")
    load_occupancy_batch(outcome, os.path.join(root, "occupancy"), os.path.join(root, "extracts"), t.occupancy_snapshots)
    return outcome.kept.select(
        F.col("date"), "od", "train_number", "class", "quota_configuration", "ticket_reserved", "data_date"
    )
