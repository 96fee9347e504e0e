"""Report workbooks as cell rows: detection, extraction, parsing and quarantine.

Workbooks arrive as rows ``(file, sheet, row_no, cells array<string>)``.  A
sheet is a known report when one of its first 50 rows, with empty cells
removed, equals that report's header labels in order.  Everything below the
header is data: cells are taken by header position, blank cells become NULL,
text is parsed with NULL on failure, and rows missing a required field are
rejected with the list of what they lack.

All steps are column expressions over the cell rows plus a join to the
one-row-per-sheet header table, so a batch of any size is processed in
parallel and no sheet is ever read on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.session import shared_dir

HEADER_SCAN_ROWS = 50

# Header labels of the three reports, in sheet order.
TICKET_LIST_LABELS = (
    "Departure Date", "Train Number", "OD", "Origin Station", "Destination Station", "Coach Number",
    "Seat Number", "Class", "Booking Code", "Ticket Number", "Tariff", "Status", "Payment Mode", "Media Type",
    "Sales Channel", "Base Price", "VAT Base Price", "Management Fee", "VAT Management Fee", "Payment Fee",
    "VAT Payment Fee", "Operation Amount", "Penalty Tariff", "Amount Not Refunded", "Compensation Type",
    "Compensation Reason", "Compensation Status", "Nationality", "Gender", "Name", "Surname", "Document",
    "Prefix", "Telephone", "Profile", "Special Needs", "Validation Time", "Group", "Checked On Board",
    "Last Operation Channel", "Last Operation Equipment Code",
)
OCCUPANCY_LABELS = (
    "Date", "OD", "Origin Station", "Destination Station", "Train ID", "Train Number", "Class",
    "Total Seats (Quota + Carer + PRM)", "Quota Configuration", "Total Locks (Quota + Carer + PRM)", "For Sale",
    "Reserved Usual Seats", "Reserved PRM Seats", "Reserved Carer Seats", "Ticket Reserved (Usual + Carer + PRM)",
    "Reserved & Lock Usual Seats", "Reserved & Lock PRM Seats", "Reserved & Lock Carer Seats", "Total Available",
    "Validating", "No Show", "UnBooked", "Passengers Inc. Infants", "Checked On Board",
)
PAYMENT_LABELS = (
    "Booking Code", "Ticket Number", "Operation Date", "Base Price", "VAT Base Price", "Management Fee",
    "VAT Management Fee", "Payment Fee", "VAT Payment Fee", "Operation Amount", "Penalty Tariff",
    "Compensation Type", "Compensation Reason", "Compensation Status", "Card Number", "Authorization Code",
    "Order ID", "Transaction ID", "Status Payment Card", "Card Brand", "Bill Number", "Bill Status",
    "Train Number", "Departure Date", "Arrival Date", "OD", "Origin Station", "Destination Station", "Class",
    "Tariff", "Reserved Number of Seats", "Status", "Card Serial Number", "Card User Name", "Sales Station",
    "Sales Channel", "Sales Equipment Code", "Payment Mode", "Coach Number", "Seat Number", "Nationality", "Name",
    "Surname", "Gender", "Document Type", "Document", "Prefix", "Telephone", "Email", "Profile",
    "Validation Time", "Checked On Board", "Detail Type", "Tipology", "Last Operation Channel",
    "Last Operation Equipment Code",
)

# Stored column names, position by position with the labels above.
TICKET_LIST_COLUMNS = (
    "departure_date", "train_number", "od", "origin_station", "destination_station", "coach_number",
    "seat_number", "class", "booking_code", "ticket_number", "tariff", "status", "payment_mode", "media_type",
    "sales_channel", "base_price", "vat_base_price", "management_fee", "vat_management_fee", "payment_fee",
    "vat_payment_fee", "operation_amount", "penalty_tariff", "amount_not_refunded", "compensation_type",
    "compensation_reason", "compensation_status", "nationality", "gender", "name", "surname", "document",
    "prefix", "telephone", "profile", "special_needs", "validating_time", "groupyn", "checked_on_board",
    "last_operation_channel", "last_operation_equipment_code",
)
OCCUPANCY_COLUMNS = (
    "date", "od", "origin_station", "destination_station", "train_id", "train_number", "class", "total_seats",
    "quota_configuration", "total_locks", "for_sale", "reserved_usual_seats", "reserved_prm_seats",
    "reserved_carer_seats", "ticket_reserved", "reserved_lock_usual_seats", "reserved_lock_prm_seats",
    "reserved_lock_carer_seats", "total_available", "validating", "no_show", "unbooked", "passengers_inc_infant",
    "checked_on_board",
)
PAYMENT_COLUMNS = (
    "booking_code", "ticket_number", "operation_date_time", "base_price", "base_price_vat", "management_fee",
    "management_fee_vat", "payment_fee", "payment_fee_vat", "operation_amount", "penalty_tariff",
    "compensation_type", "compensation_reason", "compensation_status", "card_number", "authorization_code",
    "order_id", "transaction_id", "status_payment_card", "card_brand", "bill_number", "bill_status",
    "train_number", "departure_date_time", "arrival_date_time", "od", "origin_station", "destination_station",
    "class", "tariff", "reserved_number_of_seats", "status", "card_serial_number", "card_user_name",
    "sales_station", "sales_channel", "equipment_code", "payment_mode", "coach_number", "seat_number",
    "country_code", "name", "surname", "gender", "document_type", "document", "prefix", "telephone", "email",
    "profile", "validating_time", "checked_on_board", "detail_type", "tipology", "last_operation_channel",
    "last_operation_equipment_code",
)

TICKET_REQUIRED = (
    "departure_date", "train_number", "od", "origin_station", "destination_station", "class", "booking_code",
    "ticket_number", "tariff", "status", "base_price", "vat_base_price", "management_fee", "vat_management_fee",
    "payment_fee", "vat_payment_fee", "operation_amount",
)
PAYMENT_REQUIRED = (
    "booking_code", "ticket_number", "operation_date_time", "base_price", "base_price_vat", "management_fee",
    "management_fee_vat", "payment_fee", "payment_fee_vat", "operation_amount", "penalty_tariff",
    "train_number", "departure_date_time", "arrival_date_time", "od", "origin_station", "destination_station",
    "class", "tariff", "status", "sales_channel", "payment_mode",
)
OCCUPANCY_REQUIRED = ("date", "od", "train_number", "class", "quota_configuration", "ticket_reserved")

TICKET_TIMESTAMPS = ("departure_date", "validating_time")
TICKET_MONEY = (
    "base_price", "vat_base_price", "management_fee", "vat_management_fee", "payment_fee", "vat_payment_fee",
    "operation_amount", "penalty_tariff", "amount_not_refunded",
)
PAYMENT_TIMESTAMPS = ("operation_date_time", "departure_date_time", "arrival_date_time")
PAYMENT_MONEY = (
    "base_price", "base_price_vat", "management_fee", "management_fee_vat", "payment_fee", "payment_fee_vat",
    "operation_amount", "penalty_tariff",
)
OCCUPANCY_DATES = ("date",)
OCCUPANCY_COUNTS = OCCUPANCY_COLUMNS[7:]


@dataclass(frozen=True)
class ReportKind:
    name: str
    labels: tuple
    columns: tuple
    required: tuple
    timestamps: tuple = ()
    money: tuple = ()
    dates: tuple = ()
    counts: tuple = ()


TRAIN_LIST = ReportKind("train_list", TICKET_LIST_LABELS, TICKET_LIST_COLUMNS, TICKET_REQUIRED,
                        timestamps=TICKET_TIMESTAMPS, money=TICKET_MONEY)
PAYMENTS = ReportKind("payments", PAYMENT_LABELS, PAYMENT_COLUMNS, PAYMENT_REQUIRED,
                      timestamps=PAYMENT_TIMESTAMPS, money=PAYMENT_MONEY)
OCCUPANCY = ReportKind("occupancy", OCCUPANCY_LABELS, OCCUPANCY_COLUMNS, OCCUPANCY_REQUIRED,
                       dates=OCCUPANCY_DATES, counts=OCCUPANCY_COUNTS)
REPORT_KINDS = (TRAIN_LIST, OCCUPANCY, PAYMENTS)


def _label_array(labels) -> Column:
    return F.array(*[F.lit(x) for x in labels])


def detect_report_sheets(cells: DataFrame, kinds=REPORT_KINDS) -> DataFrame:
    """Kind and header row of every sheet ('none' when no header, 'unreadable' for broken files)."""
    compact = F.array_compact("cells")
    kind_expr = None
    for kind in kinds:
        cond = compact == _label_array(kind.labels)
        kind_expr = F.when(cond, F.lit(kind.name)) if kind_expr is None else kind_expr.when(cond, F.lit(kind.name))
    readable = cells.filter(F.col("sheet").isNotNull())
    headers = (
        readable.filter(F.col("row_no").between(0, HEADER_SCAN_ROWS - 1))
        .withColumn("_kind", kind_expr)
        .filter(F.col("_kind").isNotNull())
        .groupBy("file", "sheet")
        .agg(F.min(F.struct("row_no", "_kind")).alias("_h"))
        .select("file", "sheet", F.col("_h._kind").alias("kind"), F.col("_h.row_no").alias("header_row"))
    )
    sheets = readable.select("file", "sheet").distinct()
    found = sheets.join(headers, ["file", "sheet"], "left").select(
        "file", "sheet", F.coalesce("kind", F.lit("none")).alias("kind"), F.col("header_row").cast("int").alias("header_row")
    )
    broken = cells.filter(F.col("sheet").isNull()).select("file").distinct().select(
        "file", F.lit(None).cast("string").alias("sheet"), F.lit("unreadable").alias("kind"),
        F.lit(None).cast("int").alias("header_row"),
    )
    return found.unionByName(broken)


def _header_positions(cells: DataFrame, detected: DataFrame) -> DataFrame:
    """Per detected sheet: 1-based cell indexes of the non-empty header cells, in order."""
    heads = detected.filter(F.col("kind").isin(*[k.name for k in REPORT_KINDS]))
    header_cells = cells.join(
        heads.withColumnRenamed("header_row", "row_no"), ["file", "sheet", "row_no"]
    )
    indexed = F.transform("cells", lambda x, i: F.struct((i + 1).alias("idx"), x.alias("label")))
    kept = F.filter(indexed, lambda s: s["label"].isNotNull())
    return header_cells.select("file", "sheet", "kind", F.col("row_no").alias("header_row"), kept.alias("_header"))


def extract_report_rows(cells: DataFrame, detected: DataFrame | None = None) -> DataFrame:
    """Long form: one row per data row and kept header position, values exactly as stored."""
    detected = detected if detected is not None else detect_report_sheets(cells)
    heads = _header_positions(cells, detected)
    data = cells.join(heads, ["file", "sheet"]).filter(F.col("row_no") > F.col("header_row"))
    return data.select(
        "file", "sheet", "row_no", "kind",
        F.posexplode("_header").alias("_pos", "_h"),
        "cells",
    ).select(
        "file", "sheet", "row_no", "kind",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_h.label").alias("label"),
        F.try_element_at("cells", F.col("_h.idx")).alias("value"),
    )


def report_rows(cells: DataFrame, kind: ReportKind, detected: DataFrame | None = None) -> DataFrame:
    """Wide text rows of one report kind: one column per stored name, taken by header position.

    The data cells under the kept header positions are gathered into one
    array per row first, so each stored column is a plain array lookup and
    the plan stays small for the optimizer however many columns a report has.
    """
    detected = detected if detected is not None else detect_report_sheets(cells)
    heads = _header_positions(cells, detected.filter(F.col("kind") == kind.name))
    data = cells.join(heads, ["file", "sheet"]).filter(F.col("row_no") > F.col("header_row"))
    values = data.select(
        "file", "sheet", "row_no", F.transform("_header", lambda h: F.try_element_at("cells", h["idx"])).alias("_v")
    )
    return values.select(
        "file", "sheet", "row_no",
        *[F.try_element_at("_v", F.lit(i + 1)).alias(name) for i, name in enumerate(kind.columns)],
    )


def blank_to_null(col: Column) -> Column:
    """Cells holding '' or a single space are empty."""
    return F.when(col.isin("", " "), F.lit(None)).otherwise(col)


# Timestamps are written as yyyy-MM-dd HH:mm:ss, optionally with fractional seconds.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?$"


def parse_minute(col: Column) -> Column:
    """Timestamp text to a minute-truncated naive timestamp; NULL when not in the expected form."""
    exists = F.substring(col, 1, 19).try_cast("timestamp_ntz").isNotNull()
    minute = F.concat(F.substring(col, 1, 16), F.lit(":00")).try_cast("timestamp_ntz")
    return F.when(col.rlike(TIMESTAMP_TEXT) & exists, minute)


def parse_day(col: Column) -> Column:
    """Date text (a time part is dropped) to a date; NULL when not in the expected form."""
    exists = F.substring(col, 1, 19).try_cast("timestamp_ntz").isNotNull()
    return F.when(col.rlike(DATE_TEXT) & exists, F.substring(col, 1, 10).try_cast("date"))


def parse_money(col: Column) -> Column:
    return col.try_cast("decimal(18,2)")


def parse_count(col: Column) -> Column:
    return col.try_cast("int")


def coerce_report(rows: DataFrame, kind: ReportKind) -> DataFrame:
    """Blank cells to NULL, then typed values with NULL on any parse failure."""
    out = {}
    for name in kind.columns:
        c = blank_to_null(F.col(name))
        if name in kind.timestamps:
            c = parse_minute(c)
        elif name in kind.money:
            c = parse_money(c)
        elif name in kind.dates:
            c = parse_day(c)
        elif name in kind.counts:
            c = parse_count(c)
        out[name] = c
    return rows.select("file", "sheet", "row_no", *[c.alias(n) for n, c in out.items()])


def with_missing(df: DataFrame, required) -> DataFrame:
    """Add ``missing`` (required fields that are NULL, in order) and ``clean``."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return df.withColumn("missing", missing).withColumn("clean", F.size("missing") == 0)


def parsed_report(cells: DataFrame, kind: ReportKind, detected: DataFrame | None = None) -> DataFrame:
    return with_missing(coerce_report(report_rows(cells, kind, detected), kind), kind.required)


def materialized_report(cells: DataFrame, kind: ReportKind, detected: DataFrame | None = None) -> DataFrame:
    """Parsed rows written once to the shared checkpoint folder.

    A load reads the parsed batch four times (kept rows, rejects, duplicates,
    failed sheets); a reliable checkpoint parses each sheet once, survives
    executor loss, and keeps the wide per-column parse expressions out of the
    plans of the joins that follow.
    """
    shared_dir(cells.sparkSession)
    return parsed_report(cells, kind, detected).checkpoint(eager=True)


def failed_sheets(parsed: DataFrame) -> DataFrame:
    """Sheets of a batch that have no clean row."""
    return (
        parsed.groupBy("file", "sheet")
        .agg(F.count(F.when(F.col("clean"), 1)).alias("clean_rows"))
        .filter(F.col("clean_rows") == 0)
        .select("file", "sheet", F.lit("no clean row").alias("reason"))
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw cell rows.
# --------------------------------------------------------------------------

def _sql_list(labels) -> str:
    return "[" + ", ".join("'" + x.replace("'", "''") + "'" for x in labels) + "]"


DETECTED_CTE_SQL = f"""
matches AS (
    SELECT file, sheet, row_no,
           CASE WHEN list_filter(cells, lambda x: x IS NOT NULL) = {_sql_list(TICKET_LIST_LABELS)} THEN 'train_list'
                WHEN list_filter(cells, lambda x: x IS NOT NULL) = {_sql_list(OCCUPANCY_LABELS)} THEN 'occupancy'
                WHEN list_filter(cells, lambda x: x IS NOT NULL) = {_sql_list(PAYMENT_LABELS)} THEN 'payments' END AS kind
    FROM report_cells WHERE sheet IS NOT NULL AND row_no BETWEEN 0 AND {HEADER_SCAN_ROWS - 1}
),
firsts AS (SELECT file, sheet, arg_min(kind, row_no) AS kind, min(row_no) AS header_row
           FROM matches WHERE kind IS NOT NULL GROUP BY 1, 2),
detected AS (
    SELECT s.file, s.sheet, coalesce(f.kind, 'none') AS kind, CAST(f.header_row AS INTEGER) AS header_row
    FROM (SELECT DISTINCT file, sheet FROM report_cells WHERE sheet IS NOT NULL) s
    LEFT JOIN firsts f ON f.file = s.file AND f.sheet = s.sheet
    UNION ALL
    SELECT DISTINCT file, CAST(NULL AS VARCHAR), 'unreadable', CAST(NULL AS INTEGER) FROM report_cells WHERE sheet IS NULL
),
heads AS (
    SELECT d.file, d.sheet, d.kind, d.header_row,
           list_filter(range(1, len(c.cells) + 1), lambda i: c.cells[i] IS NOT NULL) AS idxs,
           list_filter(c.cells, lambda x: x IS NOT NULL) AS labels
    FROM detected d JOIN report_cells c ON c.file = d.file AND c.sheet = d.sheet AND c.row_no = d.header_row
    WHERE d.kind IN ('train_list', 'occupancy', 'payments')
),
data_rows AS (
    SELECT h.file, h.sheet, c.row_no, h.kind, h.idxs, h.labels, c.cells
    FROM heads h JOIN report_cells c ON c.file = h.file AND c.sheet = h.sheet AND c.row_no > h.header_row
)"""

DETECT_REPORT_SHEETS_SQL = "WITH " + DETECTED_CTE_SQL + " SELECT * FROM detected"

EXTRACT_REPORT_ROWS_SQL = "WITH " + DETECTED_CTE_SQL + """
SELECT file, sheet, row_no, kind, CAST(pos AS INTEGER) AS position, labels[pos] AS label, cells[idxs[pos]] AS value
FROM (SELECT *, unnest(range(1, len(idxs) + 1)) AS pos FROM data_rows)"""


def _blank_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('', ' ') THEN NULL ELSE {expr} END"


def _minute_sql(expr: str) -> str:
    v = _blank_sql(expr)
    return (f"CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') "
            f"THEN try_strptime(substr({v}, 1, 16), '%Y-%m-%d %H:%M') END")


def _cell_sql(i: int) -> str:
    return f"cells[idxs[{i}]]"


TICKET_PARSED_CTE_SQL = DETECTED_CTE_SQL + ",\nticket_parsed AS (\n    SELECT file, sheet, row_no,\n" + ",\n".join(
    f"        {_minute_sql(_cell_sql(i + 1))} AS {name}" if name in TICKET_TIMESTAMPS else
    f"        TRY_CAST({_blank_sql(_cell_sql(i + 1))} AS DECIMAL(18,2)) AS {name}" if name in TICKET_MONEY else
    f"        {_blank_sql(_cell_sql(i + 1))} AS {name}"
    for i, name in enumerate(TICKET_LIST_COLUMNS)
) + "\n    FROM data_rows WHERE kind = 'train_list'\n)"

COERCE_TICKET_CELLS_SQL = "WITH " + TICKET_PARSED_CTE_SQL + """
SELECT file, sheet, row_no, ticket_number, departure_date, base_price, validating_time FROM ticket_parsed"""

QUARANTINE_TICKET_ROWS_SQL = "WITH " + TICKET_PARSED_CTE_SQL + """
SELECT file, sheet, row_no, len(missing) = 0 AS clean, missing FROM (
    SELECT file, sheet, row_no,
           list_filter([""" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in TICKET_REQUIRED) + """],
                       lambda x: x IS NOT NULL) AS missing
    FROM ticket_parsed)"""


def _day_sql(expr: str) -> str:
    v = _blank_sql(expr)
    return (f"CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)?') "
            f"THEN CAST(try_strptime(substr({v}, 1, 10), '%Y-%m-%d') AS DATE) END")


def parsed_report_sql(kind: ReportKind) -> str:
    """CTE ``<kind>_parsed``: typed rows of one report kind with ``missing`` and ``clean``."""
    cols = []
    for i, name in enumerate(kind.columns):
        cell = _cell_sql(i + 1)
        if name in kind.timestamps:
            cols.append(f"{_minute_sql(cell)} AS {name}")
        elif name in kind.money:
            cols.append(f"TRY_CAST({_blank_sql(cell)} AS DECIMAL(18,2)) AS {name}")
        elif name in kind.dates:
            cols.append(f"{_day_sql(cell)} AS {name}")
        elif name in kind.counts:
            cols.append(f"TRY_CAST({_blank_sql(cell)} AS INTEGER) AS {name}")
        else:
            cols.append(f"{_blank_sql(cell)} AS {name}")
    missing = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in kind.required)
    return f""",
{kind.name}_typed AS (
    SELECT file, sheet, row_no, {", ".join(cols)} FROM data_rows WHERE kind = '{kind.name}'
),
{kind.name}_parsed AS (
    SELECT *, len(list_filter([{missing}], lambda x: x IS NOT NULL)) = 0 AS clean FROM {kind.name}_typed
),
{kind.name}_usable AS (
    SELECT * FROM {kind.name}_parsed p
    WHERE clean AND EXISTS (SELECT 1 FROM {kind.name}_parsed q
                            WHERE q.file = p.file AND q.sheet = p.sheet AND q.clean)
)"""


INGEST_PAYMENT_REPORTS_SQL = "WITH " + DETECTED_CTE_SQL + parsed_report_sql(PAYMENTS) + """
SELECT ticket_number, operation_date_time, operation_amount, detail_type FROM payments_usable"""

INGEST_OCCUPANCY_REPORTS_SQL = "WITH " + DETECTED_CTE_SQL + parsed_report_sql(OCCUPANCY) + """
SELECT date, od, train_number, class, quota_configuration, ticket_reserved, DATE '2024-12-31' AS data_date FROM (
    SELECT *, row_number() OVER (PARTITION BY date, od, train_number, class
                                 ORDER BY ticket_reserved DESC NULLS LAST, quota_configuration DESC NULLS LAST) AS rn
    FROM occupancy_usable)
WHERE rn = 1"""
