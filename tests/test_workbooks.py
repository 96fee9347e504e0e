"""Workbook decoding: a small workbook written here round-trips to cell rows."""

from __future__ import annotations

import os
import re
import uuid
import zipfile

from railcast.session import shared_dir
from railcast.sources import reports
from railcast.sources.workbooks import scan_workbooks, workbook_cells

CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
</Types>"""
WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Report" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
 Target="worksheets/sheet1.xml"/></Relationships>"""
STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>"""


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def _write_workbook(path, labels, data_row):
    cols = [chr(65 + i) if i < 26 else "A" + chr(65 + i - 26) for i in range(len(labels))]
    header = "".join(_inline(f"{c}3", lab.replace("&", "&amp;")) for c, lab in zip(cols, labels))
    cells = []
    for c, value in zip(cols, data_row):
        if value is None:
            continue
        if isinstance(value, float):
            cells.append(f'<c r="{c}4" s="1"><v>{value}</v></c>')
        else:
            cells.append(_inline(f"{c}4", value))
    sheet = ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             f'<sheetData><row r="1">{_inline("A1", "Occupancy report")}</row><row r="3">{header}</row>'
             f'<row r="4">{"".join(cells)}</row></sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", CONTENT_TYPES)
        zf.writestr("xl/workbook.xml", WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/styles.xml", STYLES)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)


def test_workbooks_to_cell_rows(spark):
    folder = os.path.join(shared_dir(spark), f"workbooks-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    labels = list(reports.OCCUPANCY_LABELS)
    # 45656.0 is the Excel serial day of 2024-12-30.
    row = [45656.0, "A-B", "A", "B", "T1", "01001", "Economy"] + ["5"] * 17
    _write_workbook(os.path.join(folder, "Occupancy_1.xlsx"), labels, row)
    with open(os.path.join(folder, "broken.xlsx"), "wb") as f:
        f.write(b"made-up bytes that are not a zip archive")
    cells = scan_workbooks(spark, folder)
    detected = {os.path.basename(r.file): (r.kind, r.header_row) for r in reports.detect_report_sheets(cells).collect()}
    assert detected == {"Occupancy_1.xlsx": ("occupancy", 2), "broken.xlsx": ("unreadable", None)}
    parsed = reports.parsed_report(cells, reports.OCCUPANCY).collect()
    assert len(parsed) == 1 and parsed[0].clean
    assert str(parsed[0].date) == "2024-12-30" and parsed[0].ticket_reserved == 5


def test_inbox_stream_reads_workbooks(spark, small_dir):
    from railcast.sources.tables import RailTables
    from railcast.streaming.inbox import run_inbox_stream, waiting_files

    root = os.path.join(shared_dir(spark), f"inbox-xlsx-{uuid.uuid4().hex[:8]}")
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    labels = list(reports.OCCUPANCY_LABELS)
    # 45656.0 is the Excel serial day of 2024-12-30; the row is made up for the test.
    row = [45656.0, "A-B", "A", "B", "T1", "01001", "Economy"] + ["7"] * 17
    _write_workbook(os.path.join(inbox, "Occupancy_2.xlsx"), labels, row)
    with open(os.path.join(inbox, "damaged.xlsx"), "wb") as f:
        f.write(b"made-up bytes that are not a zip archive")
    tables = RailTables(spark, small_dir)
    args = (spark, inbox, None, tables, os.path.join(root, "tables"), os.path.join(root, "checkpoint"))
    log = run_inbox_stream(*args, archive=os.path.join(root, "archive"), workbooks=True).collect()
    assert sorted((os.path.basename(r.file), r.kind, r.rows_kept) for r in log) == [
        ("Occupancy_2.xlsx", "occupancy", 1), ("damaged.xlsx", "none", 0)]
    assert waiting_files(spark, inbox) == []
    archived = waiting_files(spark, os.path.join(root, "archive"))
    assert sorted(map(os.path.basename, archived)) == ["Occupancy_2.xlsx", "damaged.xlsx"]
    stored = spark.read.parquet(os.path.join(root, "tables", "occupancy_snapshots")).collect()
    assert len(stored) == 1 and stored[0].ticket_reserved == 7


def test_cells_without_positions_follow_each_other(tmp_path):
    path = tmp_path / "book.xlsx"
    _write_workbook(path, ["a", "b"], ["1", "2"])
    with zipfile.ZipFile(path) as source:
        parts = {name: source.read(name).decode() for name in source.namelist()}
    with zipfile.ZipFile(path, "w") as target:
        for name, text in parts.items():
            target.writestr(name, re.sub(r' r="[A-Z]*[0-9]+"', "", text))
    rows = workbook_cells("book", path.read_bytes())
    assert rows == [("book", "Report", i, cells) for i, cells in enumerate([["Occupancy report"], ["a", "b"], ["1", "2"]])]
