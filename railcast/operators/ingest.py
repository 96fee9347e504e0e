"""Turning report sheets into validated, enriched, deduplicated fact rows.

Each ingest returns its outcome as DataFrames (kept rows, rejects,
duplicates, skipped sheets); ``sources.sinks`` writes them.  Sheet-level
decisions (no clean row, a train with no timetable entry) are aggregates per
sheet joined back to the rows, so a whole inbox is validated in one job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.tickets import pad_train, padded_timetable, with_service_dates
from railcast.session import stored
from railcast.sources import reports
from railcast.sources.reports import OCCUPANCY, PAYMENTS, TRAIN_LIST


@dataclass
class IngestOutcome:
    """What one ingest produced: rows to load and rows and sheets set aside."""

    kept: DataFrame
    rejects: DataFrame
    duplicates: DataFrame | None
    skipped_sheets: DataFrame


def coerce_ticket_cells(cells: DataFrame) -> DataFrame:
    rows = reports.coerce_report(reports.report_rows(cells, TRAIN_LIST), TRAIN_LIST)
    return rows.select("file", "sheet", "row_no", "ticket_number", "departure_date", "base_price", "validating_time")


def missing_timetable_trains(tickets: DataFrame, timetable: DataFrame) -> DataFrame:
    """Padded train numbers of tickets with no timetable row, with their ticket-row counts."""
    known = padded_timetable(timetable).select("_train5")
    counted = tickets.groupBy(pad_train("train_number").alias("_train5")).agg(F.count(F.lit(1)).alias("ticket_rows"))
    return counted.join(known, "_train5", "left_anti").select(F.col("_train5").alias("train_number"), "ticket_rows")


def first_operation(tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Earliest payment operation time and date per distinct ticket number of ``tickets``.

    Payments are first reduced to the batch's ticket numbers (a semi-join that
    adaptive execution broadcasts when the batch is small), then aggregated.
    """
    wanted = tickets.select("ticket_number").distinct()
    firsts = (
        payments.select("ticket_number", "operation_date_time")
        .join(wanted, "ticket_number", "left_semi")
        .groupBy("ticket_number")
        .agg(F.min("operation_date_time").alias("operation_date_time"))
    )
    return wanted.join(firsts, "ticket_number", "left").withColumn("operation_date", F.to_date("operation_date_time"))


def mark_latest_ticket(tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Flag one kept row per ticket: latest departure, then latest first operation, NULLs latest.

    Rows that still tie are ordered by a hash of all their values, so every evaluation keeps the same one.
    """
    ops = first_operation(tickets, payments).select("ticket_number", "operation_date_time")
    with_ops = tickets.join(ops, "ticket_number", "left")
    w = Window.partitionBy("ticket_number").orderBy(
        F.col("departure_date").desc_nulls_first(), F.col("operation_date_time").desc_nulls_first(),
        F.xxhash64(*tickets.columns),
    )
    return with_ops.withColumn("kept", F.row_number().over(w) == 1)


def dedupe_tickets(tickets: DataFrame, payments: DataFrame) -> DataFrame:
    marked = mark_latest_ticket(tickets.select("ticket_number", "departure_date", "status"), payments)
    return marked.select("ticket_number", "departure_date", "status", "kept")


OCCUPANCY_KEY = ("date", "od", "train_number", "class")


def keep_highest_reserved(snapshots: DataFrame, keys) -> DataFrame:
    """Rank the rows of each key: largest ticket_reserved as a number, then largest quota, then a hash of all values."""
    w = Window.partitionBy(*keys).orderBy(
        F.col("ticket_reserved").cast("int").desc_nulls_last(), F.col("quota_configuration").cast("int").desc_nulls_last(),
        F.xxhash64(*snapshots.columns),
    )
    return snapshots.withColumn("_rn", F.row_number().over(w))


def dedupe_occupancy_snapshots(snapshots: DataFrame) -> DataFrame:
    keys = (*OCCUPANCY_KEY, "data_date")
    ranked = keep_highest_reserved(snapshots, keys)
    return ranked.filter(F.col("_rn") == 1).select(*keys, "ticket_reserved", "quota_configuration")


def date_runs(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Runs of consecutive days among the distinct dates of a column.

    Day minus its rank is constant along a run (gaps-and-islands); the
    distinct days are few (one per calendar day), so the single ordered
    window stays small however many rows the batch holds.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    days = df.select(F.to_date(c).alias("day")).filter(F.col("day").isNotNull()).distinct()
    grouped = days.withColumn("_grp", F.date_sub("day", F.row_number().over(Window.orderBy("day")).cast("int")))
    return grouped.groupBy("_grp").agg(
        F.min("day").alias("date_from"), F.max("day").alias("date_to"), F.count(F.lit(1)).cast("int").alias("days")
    ).drop("_grp")


def _split_clean(parsed: DataFrame):
    clean = parsed.filter(F.col("clean"))
    rejects = parsed.filter(~F.col("clean"))
    return clean, rejects


def ingest_ticket_reports(cells: DataFrame, timetable: DataFrame, payments: DataFrame,
                          detected: DataFrame | None = None) -> IngestOutcome:
    """Validated, dated and deduplicated ticket rows from ticket-list sheets.

    A sheet is skipped whole when it has no clean row or when any clean row's
    train has no timetable entry.
    """
    parsed = reports.materialized_report(cells, TRAIN_LIST, detected)
    clean, rejects = _split_clean(parsed)
    known = padded_timetable(timetable).select("_train5", F.lit(True).alias("_known"))
    checked = clean.withColumn("_train5", pad_train("train_number")).join(known, "_train5", "left")
    no_train = (
        checked.filter(F.col("_known").isNull())
        .groupBy("file", "sheet")
        .agg(F.concat(F.lit("trains missing from timetable: "),
                      F.array_join(F.array_sort(F.collect_set("_train5")), ", ")).alias("reason"))
    )
    skipped = reports.failed_sheets(parsed).unionByName(no_train.select("file", "sheet", "reason"))
    usable = checked.drop("_train5", "_known").join(skipped.select("file", "sheet"), ["file", "sheet"], "left_anti")
    dated = with_service_dates(usable, timetable)
    # ranked once: the table, the extracts, the audit rows and the caller all read the same outcome
    marked = stored(mark_latest_ticket(dated, payments), "ranked-tickets")
    kept = marked.filter(F.col("kept")).drop("kept")
    dups = marked.filter(~F.col("kept")).drop("kept")
    return IngestOutcome(kept=kept, rejects=rejects, duplicates=dups, skipped_sheets=skipped)


TICKET_INGEST_COLUMNS = (
    "ticket_number", "departure_date", "train_number", "od", "class", "base_price",
    "train_departure_date_short", "service_date", "operation_date_time",
)


def ingest_payment_reports(cells: DataFrame, detected: DataFrame | None = None) -> IngestOutcome:
    """Validated payment rows; payments are never deduplicated (repeats are real operations)."""
    parsed = reports.materialized_report(cells, PAYMENTS, detected)
    clean, rejects = _split_clean(parsed)
    skipped = reports.failed_sheets(parsed)
    kept = clean.join(skipped.select("file", "sheet"), ["file", "sheet"], "left_anti")
    return IngestOutcome(kept=kept, rejects=rejects, duplicates=None, skipped_sheets=skipped)


def ingest_occupancy_reports(cells: DataFrame, load_date, detected: DataFrame | None = None) -> IngestOutcome:
    """One validated snapshot per (date, OD, train, class), stamped with the load date."""
    parsed = reports.materialized_report(cells, OCCUPANCY, detected)
    clean, rejects = _split_clean(parsed)
    skipped = reports.failed_sheets(parsed)
    usable = clean.join(skipped.select("file", "sheet"), ["file", "sheet"], "left_anti")
    ranked = keep_highest_reserved(usable, OCCUPANCY_KEY).withColumn("data_date", F.lit(load_date).cast("date"))
    ranked = stored(ranked, "ranked-occupancy")
    kept = ranked.filter(F.col("_rn") == 1).drop("_rn")
    dups = ranked.filter(F.col("_rn") > 1).drop("_rn")
    return IngestOutcome(kept=kept, rejects=rejects, duplicates=dups, skipped_sheets=skipped)


def fact_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """Project ingested rows onto a fact table's columns and types (absent columns are NULL)."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in like.schema.fields
        ]
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# --------------------------------------------------------------------------

MISSING_TIMETABLE_TRAINS_SQL = """
SELECT lpad(t.train_number, 5, '0') AS train_number, count(*) AS ticket_rows
FROM tickets t
WHERE lpad(t.train_number, 5, '0') NOT IN (SELECT lpad(train_number, 5, '0') FROM timetable)
GROUP BY 1"""

FIRST_OPERATION_PER_TICKET_SQL = """
SELECT t.ticket_number, min(p.operation_date_time) AS operation_date_time,
       CAST(min(p.operation_date_time) AS DATE) AS operation_date
FROM (SELECT DISTINCT ticket_number FROM tickets) t LEFT JOIN payments p ON p.ticket_number = t.ticket_number
GROUP BY 1"""

DEDUPE_OCCUPANCY_SNAPSHOTS_SQL = """
SELECT date, od, train_number, class, data_date, ticket_reserved, quota_configuration FROM (
    SELECT *, row_number() OVER (PARTITION BY date, od, train_number, class, data_date
                                 ORDER BY ticket_reserved DESC NULLS LAST, quota_configuration DESC NULLS LAST) AS rn
    FROM occupancy_snapshots)
WHERE rn = 1"""

LOAD_DATE_RUNS_SQL = """
SELECT min(day) AS date_from, max(day) AS date_to, CAST(count(*) AS INTEGER) AS days FROM (
    SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp
    FROM (SELECT DISTINCT CAST(departure_date AS DATE) AS day FROM tickets WHERE departure_date IS NOT NULL))
GROUP BY grp"""
