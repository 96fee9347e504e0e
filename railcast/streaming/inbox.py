"""Incremental ingest of report workbooks arriving in an inbox folder.

Each file in the inbox holds the cell rows of one workbook.  The stream's
checkpoint remembers which files were processed, so a stop and restart never
loads a file twice; once all are loaded they are moved to an archive folder.  Every
trigger takes all waiting files as one micro-batch, because a load replaces
whole days and a day's reports must arrive together.  Per batch, payments
load first (ticket rows read payment times), then tickets, then occupancy.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators import ingest
from railcast.plans import ingest_jobs
from railcast.plans.refresh import stored_tables
from railcast.sources import reports
from railcast.sources import workbooks as workbooks_source
from railcast.sources.tables import RailTables
from railcast.sources.workbooks import CELL_ROWS_SCHEMA

LOG_COLUMNS = ("file", "kind", "rows_kept")
# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _kept_per_file(outcome: ingest.IngestOutcome) -> DataFrame:
    return outcome.kept.groupBy("file").agg(F.count(F.lit(1)).alias("rows_kept"))


def process_inbox_batch(batch: DataFrame, batch_id: int, tables: RailTables, target: str, load_date) -> None:
    """Load one micro-batch of workbooks into the fact tables and log each file's outcome."""
    cells = batch.persist()
    detected = reports.detect_report_sheets(cells).persist()
    extracts = os.path.join(target, "extracts", f"batch={batch_id}")

    pay = ingest.ingest_payment_reports(cells, detected)
    ingest_jobs.load_payment_batch(pay, os.path.join(target, "payments"), extracts, tables.payments)
    payments = stored_tables(tables, target, overlay=True).payments  # with the days that any batch has loaded so far

    tick = ingest.ingest_ticket_reports(cells, tables.timetable, payments, detected)
    ingest_jobs.load_ticket_batch(tick, os.path.join(target, "tickets"), extracts, tables.tickets)

    occ = ingest.ingest_occupancy_reports(cells, load_date, detected)
    ingest_jobs.load_occupancy_batch(occ, os.path.join(target, "occupancy_snapshots"), extracts,
                                     tables.occupancy_snapshots)

    kinds = detected.groupBy("file").agg(
        F.coalesce(
            F.min(F.when(F.col("kind").isin("train_list", "occupancy", "payments"), F.col("kind"))), F.lit("none")
        ).alias("kind")
    )
    kept = _kept_per_file(pay).unionByName(_kept_per_file(tick)).unionByName(_kept_per_file(occ))
    kept = kept.groupBy("file").agg(F.sum("rows_kept").alias("rows_kept"))
    log = kinds.join(kept, "file", "left").select(
        "file", "kind", F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"),
        F.lit(batch_id).alias("batch"),
    )
    log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
        os.path.join(target, "inbox_log")
    )
    detected.unpersist()
    cells.unpersist()


def _folder(spark: SparkSession, path: str):
    """A folder's file system and full path; any store that Spark reads will do."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(folder)


def waiting_files(spark: SparkSession, inbox: str) -> list[str]:
    """Files below the inbox, as paths relative to it; hidden files (``_`` or ``.`` first) are not reports."""
    files, root = _folder(spark, inbox)
    found, listing = [], files.listFiles(root, True)
    while listing.hasNext():
        path = listing.next().getPath()
        if path.getName()[0] not in "_.":
            found.append(path.toString().removeprefix(root.toString()).lstrip("/"))
    return found


def retire_files(spark: SparkSession, names: list[str], inbox: str, archive: str) -> None:
    """Move processed files to a new folder of the archive, keeping their sub-folders."""
    files, root = _folder(spark, inbox)
    path = spark._jvm.org.apache.hadoop.fs.Path
    kept = os.path.join(archive, dt.datetime.now().strftime("%Y%m%dT%H%M%S%f"))
    for name in names:
        target = path(os.path.join(kept, name))
        files.mkdirs(target.getParent())
        if not files.rename(path(root, name), target):
            raise OSError(f"cannot move {name} from {inbox} to {kept}")


def run_inbox_stream(spark: SparkSession, inbox: str, schema, tables: RailTables, target: str, checkpoint: str,
                     archive: str | None = None, load_date=None, workbooks: bool = False) -> DataFrame:
    """Process all workbooks waiting in ``inbox`` and return the log of processed files.

    With ``workbooks`` the inbox holds ``.xlsx`` files, decoded in the
    executors; otherwise it holds cell rows already extracted (``schema``).
    With ``archive`` (on the same file system) the files waiting at the start
    are moved there after their load is complete; a file that arrives meanwhile
    is moved by the next run.
    """
    waiting = waiting_files(spark, inbox) if archive else []
    load_date = load_date or dt.date.today()
    if workbooks:
        reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.xlsx")
    else:
        reader = spark.readStream.schema(schema)
    # a report is loaded however old its file is
    reader = reader.option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if workbooks:
        cells = reader.load(inbox).select("path", "content").mapInPandas(workbooks_source.decode, CELL_ROWS_SCHEMA)
    else:
        cells = reader.parquet(inbox)
    query = (
        cells.writeStream.foreachBatch(lambda b, i: process_inbox_batch(b, i, tables, target, load_date))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if waiting:
        retire_files(spark, waiting, inbox, archive)
    return spark.read.parquet(os.path.join(target, "inbox_log")).select(*LOG_COLUMNS)
