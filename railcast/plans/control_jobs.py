"""Control jobs: agreement of tickets, payments, trains and lookup tables, and changes since last year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railcast.operators import controls, demand
from railcast.session import stored
from railcast.sources.tables import RailTables


def payment_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    tables = RailTables(spark, path)
    return controls.payment_reconciliation(tables.tickets, tables.payments)


def booking_pace(spark: SparkSession, path: str) -> DataFrame:
    return controls.booking_pace(RailTables(spark, path))


def leg_load_profile(spark: SparkSession, path: str) -> DataFrame:
    return controls.leg_load_profile(RailTables(spark, path))


def cancelled_trains(spark: SparkSession, path: str) -> DataFrame:
    tables = RailTables(spark, path)
    return controls.cancelled_trains(tables.tickets, tables.payments, tables.timetable)


def lookup_gaps(spark: SparkSession, path: str) -> DataFrame:
    return controls.lookup_gaps(RailTables(spark, path))


def revenue_change_drivers(spark: SparkSession, path: str) -> DataFrame:
    """Reads the stored daily series twice, as itself and as last year's."""
    tables = RailTables(spark, path)
    return controls.revenue_change_drivers(stored(demand.daily_demand(tables), "daily"), tables.service_calendar)
