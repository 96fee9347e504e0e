"""Excel workbooks to cell rows.

``scan_workbooks`` reads every ``.xlsx`` file of a folder with Spark's
``binaryFile`` source and decodes each workbook inside the executors
(``mapInPandas``): an ``.xlsx`` file is a zip of XML parts, so the standard
library's ``zipfile`` and ``xml.etree`` are enough.  Workbooks are decoded in
parallel, one task per file split, and a file that cannot be read yields one
row with NULL sheet, row and cells instead of failing the job.

Output rows are ``(file, sheet, row_no, cells)``, the form the report
detection in ``railcast.sources.reports`` works on.  Cells keep their text;
numbers keep the text Excel stored, and date-formatted numbers become
``yyyy-MM-dd HH:mm:ss`` text.
"""

from __future__ import annotations

import datetime as dt
import io
import logging
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

ROWS_AT_ONCE = 10_000
CELL_ROWS_SCHEMA = "file string, sheet string, row_no int, cells array<string>"
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format is a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", NS):
        code = fmt.get("formatCode", "").lower()
        custom[int(fmt.get("numFmtId"))] = any(tok in code for tok in ("yy", "dd", "hh", "mm:"))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid):
            out.add(i)
    return out


def _sheet_paths(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{{{REL_NS}}}Relationship")}
    out = []
    for sheet in book.findall("m:sheets/m:sheet", NS):
        target = targets[sheet.get(f"{{{NS['r']}}}id")]
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        out.append((sheet.get("name"), path))
    return out


def _cell_text(cell, strings: list[str], date_styles: set[int]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{NS['m']}}}t"))
    v = cell.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in (None, "n") and int(cell.get("s", "0")) in date_styles:
        stamp = EXCEL_EPOCH + dt.timedelta(days=float(v.text))
        return stamp.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    return v.text


def workbook_cells(name: str, content: bytes) -> list[tuple]:
    """All sheets of one workbook as (file, sheet, row_no, cells) rows; sparse cells become NULL."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        date_styles = _date_styles(zf)
        rows = []
        for sheet_name, path in _sheet_paths(zf):
            root = ET.fromstring(zf.read(path))
            r_idx = -1
            for row in root.iter(f"{{{NS['m']}}}row"):
                # positions are optional; without one, a row or cell follows the one before it
                r_idx = int(row.get("r")) - 1 if row.get("r") else r_idx + 1
                values, column = {}, -1
                for cell in row.findall("m:c", NS):
                    column = _column_index(cell.get("r")) if cell.get("r") else column + 1
                    values[column] = _cell_text(cell, strings, date_styles)
                width = max(values) + 1 if values else 0
                rows.append((name, sheet_name, r_idx, [values.get(i) for i in range(width)]))
        return rows


def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cell rows of each workbook in turn; one that fails in any way gives a single row with its name only."""
    for batch in batches:
        for name, content in zip(batch["path"], batch["content"]):
            try:
                rows = workbook_cells(name, bytes(content))
            except Exception as damage:  # damaged files fail in many ways: zip, compression, XML, missing parts
                log.warning("workbook %s cannot be read: %s", name, damage)
                rows = [(name, None, None, None)]
            for at in range(0, len(rows), ROWS_AT_ONCE):
                yield pd.DataFrame(rows[at : at + ROWS_AT_ONCE], columns=["file", "sheet", "row_no", "cells"])


def scan_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Cell rows of every workbook below ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInPandas(decode, CELL_ROWS_SCHEMA)
