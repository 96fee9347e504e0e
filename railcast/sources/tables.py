"""Access to the rail fact and dimension tables.

Every table is one Parquet dataset below a base folder.  Reads are lazy, so
filters and column selections downstream reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

FACT_TABLES = ("tickets", "payments", "occupancy_snapshots", "report_cells")
GROWING_DIMENSIONS = ("compositions", "timetable")
# Fixed-size dimensions: their row counts do not grow with the facts, so they
# are safe to broadcast.
FIXED_DIMENSIONS = (
    "corridor_ods",
    "tariffs",
    "fare_prices",
    "passenger_profiles",
    "residency_rules",
    "service_calendar",
)
TABLE_NAMES = FACT_TABLES + GROWING_DIMENSIONS + FIXED_DIMENSIONS


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, where: str | Column | None = None) -> DataFrame:
    """Read one table, optionally with a predicate that is pushed to the scan."""
    df = spark.read.parquet(table_path(base, name))
    if where is not None:
        df = df.filter(where)
    return df


class RailTables:
    """Lazy handle on the rail tables of one folder.

    ``overrides`` replaces named tables with DataFrames built elsewhere (for
    example freshly ingested facts), so every operator can run on either.
    """

    def __init__(self, spark: SparkSession, base: str | None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None:
                raise KeyError(f"table {name} has no source")
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "RailTables":
        merged = dict(self._frames)
        merged.update(frames)
        return RailTables(self.spark, self.base, merged)
