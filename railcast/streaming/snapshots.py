"""Latest positive quota per (date, OD, train, class) from a stream of occupancy snapshots.

The streaming aggregate keeps, per key, the maximum of (data_date, quota)
over snapshots with a positive quota.  The maximum is order-independent, so
any arrival order or batching gives the same result, and a late snapshot for
an old date simply updates its key.  State lives in the checkpoint folder and
survives restarts; each micro-batch upserts its updated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.streaming.upsert import read_result, upsert_by_key

KEYS = ("date", "od", "train_number", "class")
RESULT_COLUMNS = (*KEYS, "quota", "data_date")


def latest_quota_updates(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.filter(F.col("quota_configuration") > 0)
        .groupBy(*KEYS)
        .agg(F.max(F.struct("data_date", "quota_configuration")).alias("_best"))
        .select(*KEYS, F.col("_best.quota_configuration").alias("quota"), F.col("_best.data_date").alias("data_date"))
    )


def run_snapshot_stream(spark: SparkSession, source: str, schema, result: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process every snapshot file waiting at ``source`` and return the result table."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    updates = latest_quota_updates(reader.parquet(source))
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _id: upsert_by_key(batch, result, KEYS, "date"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_result(spark, result, RESULT_COLUMNS)


# Reference SQL (DuckDB dialect): the stream's final result over the whole table.
OCCUPANCY_SNAPSHOT_STREAM_SQL = """
SELECT date, od, train_number, class, quota_configuration AS quota, data_date FROM (
    SELECT *, row_number() OVER (PARTITION BY date, od, train_number, class
                                 ORDER BY data_date DESC, quota_configuration DESC) AS rn
    FROM occupancy_snapshots WHERE quota_configuration > 0)
WHERE rn = 1"""
